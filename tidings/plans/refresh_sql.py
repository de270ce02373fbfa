"""Reference SQL (DuckDB dialect) for the refresh decision.

The default run refreshes at the newest upload hour, one day after the
last ingested hour and three hours (10,800 s) after the last full build.
"""

REFRESH_ON_NEW_INPUT_SQL = """
WITH a AS (SELECT max(batch_hour) AS as_of FROM crawl_docs),
n AS (
    SELECT count(DISTINCT c.batch_hour) AS n FROM crawl_docs c, a
    WHERE c.batch_hour > a.as_of - INTERVAL 1 DAY AND c.batch_hour <= a.as_of
)
SELECT a.as_of, n.n AS new_batches, CAST(10800 AS BIGINT) AS full_age_s,
       CASE WHEN n.n = 0 THEN 'skip' WHEN 10800 > 7200 THEN 'fresh_and_full' ELSE 'fresh' END AS action
FROM a, n"""

"""Reference SQL (DuckDB dialect) for the dataset monitoring queries."""

from tidings.operators.quality import DEFAULT_LIMITS, FRESHNESS_LIMITS

_LIMITS = ", ".join(f"('{k}', {v})" for k, v in FRESHNESS_LIMITS.items())
_EXPECTED = ", ".join(f"('{k}', {a}, {r}, {b})" for k, (a, r, b) in DEFAULT_LIMITS.items())

GROWTH_CHECK_SQL = """
WITH r AS (SELECT DISTINCT * FROM dataset_readings),
p AS (
    SELECT dataset, read_at, row_count,
           last(row_count IGNORE NULLS) OVER (PARTITION BY dataset ORDER BY read_at, row_count ASC NULLS FIRST, byte_count ASC NULLS FIRST, newest_at ASC NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_count
    FROM r
)
SELECT dataset, read_at, row_count, prev_count,
       CASE WHEN row_count IS NULL THEN NULL WHEN prev_count IS NULL THEN false
            ELSE row_count = prev_count END AS stalled
FROM p"""

FRESHNESS_CHECK_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM dataset_readings),
l AS (SELECT * FROM (VALUES {_LIMITS}) AS t(dataset, limit_s))
SELECT r.dataset, r.read_at, date_diff('second', r.newest_at, r.read_at) AS age_s, l.limit_s::BIGINT AS limit_s,
       date_diff('second', r.newest_at, r.read_at) > l.limit_s AS stale
FROM r JOIN l USING (dataset)"""

VOLUME_CHECK_SQL = f"""
WITH r AS (
    SELECT DISTINCT * FROM dataset_readings
    WHERE read_at >= date_trunc('day', (SELECT max(read_at) FROM dataset_readings))
      AND read_at < date_trunc('day', (SELECT max(read_at) FROM dataset_readings)) + INTERVAL 1 DAY
),
e AS (SELECT * FROM (VALUES {_EXPECTED}) AS t(dataset, max_age, min_rows, min_bytes))
SELECT r.dataset, r.read_at, false AS missing,
       coalesce(r.row_count < e.min_rows OR r.byte_count < e.min_bytes, true) AS low,
       r.dataset = 'feature_dict' AND coalesce(r.row_count < 10, false) AS warn
FROM r JOIN e USING (dataset)
UNION ALL
SELECT e.dataset, NULL::TIMESTAMPTZ, true, true, false FROM e WHERE e.dataset NOT IN (SELECT dataset FROM r)"""

MONITOR_DATASETS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM dataset_readings),
p AS (
    SELECT *, last(row_count IGNORE NULLS) OVER (PARTITION BY dataset ORDER BY read_at, row_count ASC NULLS FIRST, byte_count ASC NULLS FIRST, newest_at ASC NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_count
    FROM r
),
e AS (SELECT * FROM (VALUES {_EXPECTED}) AS t(dataset, max_age, min_rows, min_bytes)),
v AS (
    SELECT p.dataset, p.read_at,
           CASE WHEN row_count IS NULL THEN NULL WHEN prev_count IS NULL THEN false
                ELSE row_count = prev_count END AS stalled,
           date_diff('second', newest_at, read_at) > e.max_age AS stale,
           CASE WHEN row_count IS NULL OR byte_count IS NULL THEN NULL
                ELSE row_count < e.min_rows OR byte_count < e.min_bytes END AS low
    FROM p LEFT JOIN e USING (dataset)
)
SELECT dataset, read_at, stalled, stale, low,
       coalesce(stalled = false AND stale = false AND low = false, false) AS ok
FROM v"""

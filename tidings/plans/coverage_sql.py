"""Reference SQL (DuckDB dialect) for the editors' reports."""

from tidings.plans.corpus_sql import CORPUS_CTE, STORE_DOCS_CTE, STORY_CLUSTERS_SQL
from tidings.plans.ingest_sql import CONVERT_CRAWL_DOCS_SQL

_WHITE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _lists(as_of: str) -> str:
    return f"""
entries AS (
    SELECT list, trim(line, {_WHITE}) AS entry, min(line_no) AS line_no
    FROM hot_list_lines AS h
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM hot_list_lines AS o WHERE o.list = h.list AND o.snapshot_at <= {as_of})
    GROUP BY ALL
),
lists AS (
    SELECT list, row_number() OVER (PARTITION BY list ORDER BY line_no, entry) AS rank, entry FROM entries WHERE entry <> ''
)"""


LOAD_HOT_LISTS_SQL = f"WITH {_lists('(SELECT max(snapshot_at) FROM hot_list_lines)')} SELECT list, rank, entry FROM lists"

HOT_LIST_ARTICLES_SQL = f"""WITH {CORPUS_CTE}, {_lists('(SELECT max(fetched_at) FROM crawl_docs)')},
phrases AS (
    SELECT DISTINCT entry, flatten(list_transform(regexp_extract_all(entry, '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+'),
        lambda r: flatten(list_transform(regexp_extract_all(lower(r), '\\p{{Han}}+|\\P{{Han}}+'),
            lambda s: CASE WHEN regexp_matches(s, '^\\p{{Han}}') AND length(s) > 1
                      THEN list_transform(range(1, length(s)), lambda i: substring(s, i, 2)) ELSE [s] END)))) AS words
    FROM lists
),
found AS (
    SELECT entry, url, fetched_at, count(*) OVER (PARTITION BY entry) AS n_articles,
           row_number() OVER (PARTITION BY entry ORDER BY fetched_at DESC, url) AS doc_rank
    FROM phrases JOIN corpus ON len(words) > 0
        AND contains(' ' || array_to_string(tokens, ' ') || ' ', ' ' || array_to_string(words, ' ') || ' ')
    JOIN docs USING (url)
)
SELECT list, rank, entry, coalesce(n_articles, 0) AS n_articles, coalesce(doc_rank, 0) AS doc_rank, url, fetched_at
FROM lists LEFT JOIN (SELECT * FROM found WHERE doc_rank <= 10) USING (entry)"""

STORY_COVERAGE_SQL = f"""WITH {STORE_DOCS_CTE},
members AS (
    SELECT cluster_id, s.url, seen, publisher
    FROM ({STORY_CLUSTERS_SQL}) AS s
    JOIN (SELECT url, min(fetched_at) AS seen FROM good GROUP BY url) USING (url)
    LEFT JOIN (SELECT DISTINCT url, publisher FROM ({CONVERT_CRAWL_DOCS_SQL})) USING (url)
),
stories AS (
    SELECT cluster_id, arg_min(struct_pack(u := url, p := publisher), struct_pack(s := seen, u := url)) AS lead,
           min(seen) AS first_seen, max(seen) AS last_seen, count(*) AS n_articles,
           coalesce(list_sort(list(DISTINCT publisher) FILTER (WHERE publisher IS NOT NULL)), []) AS names
    FROM members GROUP BY cluster_id
)
SELECT cluster_id, lead.u AS lead_url, lead.p AS lead_publisher, first_seen, last_seen, n_articles, len(names) AS n_publishers,
       list_filter(names, lambda n: n IS DISTINCT FROM lead.p) AS other_publishers
FROM stories"""

RELATED_VIDEOS_SQL = """WITH
clicks AS (SELECT DISTINCT user_id, item_id, event_ts FROM session_log WHERE event_type = 'click'),
viewers AS (SELECT item_id, count(DISTINCT user_id) AS n FROM clicks GROUP BY item_id),
pairs AS (
    SELECT a.item_id, b.item_id AS related_item_id, count(DISTINCT a.user_id) AS n_users
    FROM clicks AS a JOIN clicks AS b ON a.user_id = b.user_id AND a.item_id <> b.item_id
        AND abs(epoch_us(a.event_ts) - epoch_us(b.event_ts)) <= 1800000000
    GROUP BY ALL
),
scored AS (
    SELECT p.*, n_users / sqrt(v.n * w.n) AS score
    FROM pairs AS p JOIN viewers AS v USING (item_id) JOIN viewers AS w ON w.item_id = p.related_item_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(score, 6) DESC, related_item_id) AS rank,
       related_item_id, n_users, score
FROM scored QUALIFY rank <= 10"""

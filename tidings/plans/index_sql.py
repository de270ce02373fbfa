"""Reference SQL (DuckDB dialect) for the feature index, its scorers, stats and detail table.

All of them index every stored document and score at the newest fetch
time of the crawl, as the Spark jobs do by default.
"""

from tidings.plans.corpus_sql import CORPUS_CTE, FORWARD_INDEX_SQL, RELATED_ARTICLES_SQL, STORE_DOCS_CTE
from tidings.plans.ingest_sql import (
    ENRICH_CTE,
    PREDICTIONS_CTE,
    _EXPAND_TAIL,
    _WS,
    _lower_url_host,
    _select_tags,
    _url_host,
)

AS_OF = "(SELECT max(fetched_at) FROM crawl_docs)"


def index_cte(window: str = "TRUE", as_of: str = AS_OF, min_list: int = 20) -> str:
    """Enriched documents (``idocs``), feature keys (``keys``) and signals (``sig``)."""
    return (
        f"WITH {CORPUS_CTE}, "
        + ENRICH_CTE.split(STORE_DOCS_CTE + ", ", 1)[1]
        + _EXPAND_TAIL
        + f""", {PREDICTIONS_CTE},
titles AS (SELECT global_id, arg_max(title, url) AS title FROM docs WHERE global_id IS NOT NULL GROUP BY global_id),
tagged AS (
    SELECT p.global_id, flatten(list({_select_tags('p.tags', 't.title')})) AS tags
    FROM parsed p LEFT JOIN titles t USING (global_id) GROUP BY p.global_id
),
dom AS (
    SELECT d.url, arg_max(r.value[1], length(r.key1)) AS publisher
    FROM docs d JOIN rules r ON r.file = 'publisher_domain'
         AND ({_url_host('d.url')} = r.key1 OR {_url_host('d.url')} LIKE '%.' || r.key1)
    GROUP BY d.url
),
pre AS (
    SELECT d.url, arg_max(r.value[1], length(r.key1)) AS publisher
    FROM docs d JOIN rules r ON r.file = 'publisher_prefix' AND starts_with({_lower_url_host('d.url')}, r.key1)
    GROUP BY d.url
),
idocs AS (
    SELECT d.url, d.fetched_at, d.paragraphs, d.global_id,
           CASE WHEN pre.url IS NOT NULL THEN pre.publisher ELSE dom.publisher END AS publisher,
           c.category_path, coalesce(a.extra, []) AS extra, tg.tags
    FROM docs d
    LEFT JOIN pre USING (url) LEFT JOIN dom USING (url)
    LEFT JOIN cats c USING (url) LEFT JOIN applied a USING (url)
    LEFT JOIN tagged tg ON tg.global_id = d.global_id
    WHERE {window}
),
cat_keys AS (
    SELECT url, 'category:' || array_to_string(category_path[1:i], ':') AS k
    FROM (SELECT url, category_path, unnest(range(1, len(category_path) + 1)) AS i
          FROM idocs WHERE category_path IS NOT NULL)
),
extra_keys AS (
    SELECT url, 'category:' || array_to_string(parts[1:i], ':') AS k
    FROM (SELECT url, parts, unnest(range(1, len(parts) + 1)) AS i
          FROM (SELECT url, string_split(unnest(extra), ':') AS parts FROM idocs))
),
keys AS (
    SELECT DISTINCT url, lower(k) AS feature FROM (
        SELECT * FROM cat_keys UNION ALL SELECT * FROM extra_keys
        UNION ALL SELECT url, 'publisher:' || publisher FROM idocs WHERE publisher IS NOT NULL
        UNION ALL SELECT url, 'tag:' || unnest(tags) FROM idocs WHERE tags IS NOT NULL)
),
kept AS (
    SELECT * FROM keys WHERE feature IN (SELECT feature FROM keys GROUP BY feature HAVING count(*) >= {min_list})
),
sig AS (
    SELECT url, greatest(epoch_us({as_of}) - epoch_us(fetched_at), 0) / 1e6 AS age_s,
           len(list_filter(coalesce(paragraphs, []), lambda p: p IS NOT NULL AND trim(p, {_WS}) <> '')) AS n_par,
           CASE WHEN publisher IS NOT NULL THEN 1.0 ELSE 0.0 END AS has_pub
    FROM idocs
),
srules AS (
    SELECT CASE WHEN key1 = 'DEFAULT' THEN 'DEFAULT' ELSE 'category:' || lower(substr(key1, 10)) END AS rule_feature,
           TRY_CAST(value[len(value) - 3] AS DOUBLE) AS w1, TRY_CAST(value[len(value) - 2] AS DOUBLE) AS w2,
           TRY_CAST(value[len(value) - 1] AS DOUBLE) AS w3, TRY_CAST(value[len(value)] AS DOUBLE) AS w4
    FROM rules WHERE file = 'index_scoring' AND (key1 = 'DEFAULT' OR starts_with(key1, 'CATEGORY_'))
),
scored AS (
    SELECT k.feature, k.url,
           coalesce(r.w1, d.w1) + coalesce(r.w2, d.w2) * pow(0.5, s.age_s / 3600.0 / 24.0)
           + coalesce(r.w3, d.w3) * ln(1 + s.n_par) + coalesce(r.w4, d.w4) * s.has_pub AS score,
           pow(0.5, s.age_s / 86400.0) AS fresh_score
    FROM kept k JOIN sig s USING (url)
    LEFT JOIN srules r ON r.rule_feature = k.feature
    LEFT JOIN (SELECT * FROM srules WHERE rule_feature = 'DEFAULT') d ON TRUE
),
index_rows AS (
    SELECT feature, url, score, row_number() OVER (PARTITION BY feature ORDER BY score DESC, url) AS rank
    FROM scored
)"""
    )


FEATURE_INDEX_SQL = index_cte() + " SELECT feature, url, score, rank FROM index_rows"
SCORE_BY_RULES_SQL = index_cte() + " SELECT feature, url, score FROM scored"
SCORE_BY_FRESHNESS_SQL = index_cte() + " SELECT feature, url, fresh_score AS score FROM scored"
INDEX_STATS_SQL = index_cte() + """,
sizes AS (SELECT feature, split_part(feature, ':', 1) AS feature_type, count(*) AS size FROM index_rows GROUP BY feature)
SELECT feature_type, count(*) AS n_keys, sum(size)::BIGINT AS n_postings,
       quantile_disc(size, 0.5)::BIGINT AS p50, quantile_disc(size, 0.9)::BIGINT AS p90, max(size)::BIGINT AS max
FROM sizes GROUP BY feature_type"""
DETAIL_TABLES_SQL = (
    f"WITH {CORPUS_CTE}, "
    + ENRICH_CTE.split(STORE_DOCS_CTE + ", ", 1)[1]
    + f""",
dom AS (
    SELECT d.url, arg_max(r.value[1], length(r.key1)) AS publisher
    FROM docs d JOIN rules r ON r.file = 'publisher_domain'
         AND ({_url_host('d.url')} = r.key1 OR {_url_host('d.url')} LIKE '%.' || r.key1)
    GROUP BY d.url
),
pre AS (
    SELECT d.url, arg_max(r.value[1], length(r.key1)) AS publisher
    FROM docs d JOIN rules r ON r.file = 'publisher_prefix' AND starts_with({_lower_url_host('d.url')}, r.key1)
    GROUP BY d.url
)
SELECT d.url, coalesce(h.doc_key, 'dk' || substr(md5(d.url), 1, 14)) AS doc_key,
       trim(d.title, {_WS}) AS title,
       CASE WHEN pre.url IS NOT NULL THEN pre.publisher ELSE dom.publisher END AS publisher,
       array_to_string(c.category_path, ':') AS category, d.lang, d.fetched_at,
       substr(trim(list_filter(coalesce(d.paragraphs, []), lambda p: p IS NOT NULL AND trim(p, {_WS}) <> '')[1], {_WS}), 1, 200)
           AS summary
FROM docs d LEFT JOIN content_hashes h USING (url)
LEFT JOIN pre USING (url) LEFT JOIN dom USING (url) LEFT JOIN cats c USING (url)
WHERE d.fetched_at <= {AS_OF} AND d.fetched_at > {AS_OF} - INTERVAL 180 DAY"""
)

FULL_AS_OF = f"({AS_OF} - INTERVAL 1 DAY)"
_FULL_WINDOW = f"d.fetched_at <= {FULL_AS_OF} AND d.fetched_at > {FULL_AS_OF} - INTERVAL 180 DAY"
_FRESH_WINDOW = f"d.fetched_at <= {AS_OF} AND d.fetched_at > {AS_OF} - INTERVAL 86400 SECOND"

# The full snapshot a day before the newest fetch, merged with the last day's postings.
MERGE_FULL_AND_FRESH_SQL = f"""
WITH full_rows AS ({index_cte(_FULL_WINDOW, FULL_AS_OF, 20)} SELECT feature, url, score FROM scored),
fresh_rows AS ({index_cte(_FRESH_WINDOW, AS_OF, 1)} SELECT feature, url, score FROM scored),
merged AS (
    SELECT feature, url, score, 'full' AS source FROM full_rows WHERE url NOT IN (
        WITH {STORE_DOCS_CTE} SELECT url FROM docs AS d WHERE {_FRESH_WINDOW})
    UNION ALL
    SELECT feature, url, score, 'fresh' AS source FROM fresh_rows
),
sized AS (SELECT * FROM merged WHERE feature IN (SELECT feature FROM merged GROUP BY feature HAVING count(*) >= 20))
SELECT feature, url, score, row_number() OVER (PARTITION BY feature ORDER BY score DESC, url) AS rank, source
FROM sized"""

BUILD_FRESH_INDEX_SQL = f"SELECT feature, url, score, rank FROM ({MERGE_FULL_AND_FRESH_SQL})"

# The published table sizes: feature index, detail, forward index and related lists of the store.
PUBLISH_SNAPSHOT_SQL = f"""
WITH counts AS (
    SELECT 'feature_index' AS name, (SELECT count(*) FROM ({FEATURE_INDEX_SQL})) AS row_count
    UNION ALL SELECT 'detail', (SELECT count(*) FROM ({DETAIL_TABLES_SQL}))
    UNION ALL SELECT 'forward_index', (SELECT count(*) FROM ({FORWARD_INDEX_SQL}))
    UNION ALL SELECT 'related', (SELECT count(*) FROM ({RELATED_ARTICLES_SQL}))
)
SELECT name, strftime({AS_OF}, '%Y%m%d%H%M%S') AS version, row_count,
       (SELECT min(row_count) FROM counts) > 0 AS published
FROM counts"""

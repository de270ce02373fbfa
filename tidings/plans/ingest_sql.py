"""Reference SQL (DuckDB dialect) for the ingest-side queries: decoding, store, rules, enrichment, tagging."""

from tidings.plans.corpus_sql import CORPUS_CTE, STORE_DOCS_CTE

_WS = "' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)"


def _lower_url_host(u: str) -> str:
    scheme = f"regexp_extract({u}, '^([^:/]*://)', 1)"
    rest = f"substr({u}, length({scheme}) + 1)"
    host = f"regexp_extract({rest}, '^([^/:]*)', 1)"
    return f"concat({scheme}, lower({host}), substr({rest}, length({host}) + 1))"


def _lower_prefix_host(p: str) -> str:
    host = f"regexp_extract({p}, '^([^/]*)', 1)"
    return f"concat(lower({host}), substr({p}, length({host}) + 1))"


def _url_host(u: str) -> str:
    return f"lower(regexp_replace(regexp_extract({u}, '^[^:/]*://([^/]*)', 1), ':[^:]*$', ''))"


_VALID = """(payload <> '' AND length(payload) % 4 = 0
      AND regexp_full_match(payload, '[A-Za-z0-9+/]*={0,2}')
      AND try(decode(from_base64(payload))) IS NOT NULL)"""

DECODE_CRAWL_PAYLOADS_SQL = f"""
SELECT url, batch_hour, fetched_at,
       CASE WHEN {_VALID} THEN decode(from_base64(payload)) END AS html,
       CASE WHEN payload IS NULL OR payload = '' THEN 'empty_input'
            WHEN NOT {_VALID} THEN 'decode_failed' END AS reason
FROM crawl_docs"""

WRITE_ROUTED_OUTPUTS_SQL = f"""
SELECT CASE WHEN payload IS NULL OR payload = '' THEN 'empty_input'
            WHEN NOT {_VALID} THEN 'decode_failed' ELSE 'good' END AS route,
       url, batch_hour
FROM crawl_docs"""

READ_UPLOAD_HOURS_SQL = """
SELECT url, batch_hour, fetched_at, global_id, title, paragraphs, lang, inlink_url, breadcrumbs, site_label, payload
FROM crawl_docs
WHERE batch_hour BETWEEN (SELECT min(batch_hour) FROM crawl_docs) AND (SELECT max(batch_hour) FROM crawl_docs)"""

_HAS_TEXT = "(title IS NOT NULL AND title <> '' AND paragraphs IS NOT NULL AND len(paragraphs) > 0)"

CRAWL_TEXT_SQL = f"""
SELECT url, global_id, title || chr(9) || array_to_string(paragraphs, ' ') AS text
FROM crawl_docs WHERE {_HAS_TEXT}"""

REJECT_COUNTS_SQL = f"""
WITH r AS (
    SELECT CASE WHEN payload IS NULL OR payload = '' THEN 'empty_input'
                WHEN NOT {_VALID} THEN 'decode_failed'
                WHEN NOT {_HAS_TEXT} THEN 'empty_input' END AS reason
    FROM crawl_docs
)
SELECT k.reason, count(r.reason) AS n
FROM (VALUES ('decode_failed'), ('empty_input')) AS k(reason) LEFT JOIN r USING (reason)
GROUP BY k.reason"""

UPSERT_DOCS_SQL = f"""WITH {STORE_DOCS_CTE}
SELECT url, fetched_at, global_id, title, paragraphs, lang, content_md5 FROM docs"""

SCAN_RECENT_DOCS_SQL = f"""WITH {STORE_DOCS_CTE}
SELECT url, fetched_at, global_id, title, paragraphs, lang FROM docs
WHERE fetched_at <= (SELECT max(fetched_at) FROM crawl_docs)
  AND fetched_at > (SELECT max(fetched_at) FROM crawl_docs) - INTERVAL 86400 SECOND"""

CHANGED_DOCS_SQL = f"""
WITH pairs AS (
    SELECT url, md5(payload) AS content_md5, max(fetched_at) AS fetched_at
    FROM crawl_docs WHERE {_VALID} GROUP BY ALL
)
SELECT p.url, p.content_md5, h.url IS NULL AS is_new, p.fetched_at
FROM pairs p LEFT JOIN content_hashes h ON h.url = p.url
WHERE h.url IS NULL OR h.content_md5 <> p.content_md5"""

MAP_KEYS_SQL = """
SELECT c.url, coalesce(h.doc_key, 'dk' || substr(md5(c.url), 1, 14)) AS doc_key, h.url IS NULL AS is_new
FROM (SELECT DISTINCT url FROM crawl_docs) c LEFT JOIN content_hashes h ON h.url = c.url"""

_F = "list_transform(string_split(line, chr(9)), lambda x: trim(x, ' '))"

RULES_CTE = f"""
rl AS (
    SELECT file, line_no, trim(line, {_WS}) AS line FROM rule_lines
),
rf AS (
    SELECT file, line_no, {_F} AS f FROM rl WHERE line <> '' AND NOT starts_with(line, '#')
),
typed AS (
    SELECT file, lower(f[1]) AS key1, NULL::VARCHAR AS key2, [f[2], f[3], f[4]] AS value, line_no
      FROM rf WHERE file = 'publisher_domain' AND len(f) >= 4
    UNION ALL SELECT file, {_lower_url_host('f[1]')}, NULL, [f[2], f[3], f[4]], line_no
      FROM rf WHERE file = 'publisher_prefix' AND len(f) >= 4
    UNION ALL SELECT file, lower(f[1]), {_lower_url_host('f[2]')}, [f[3], f[4]], line_no
      FROM rf WHERE file = 'category_inlink' AND len(f) >= 4
    UNION ALL SELECT file, lower(f[1]), f[2], [f[3]], line_no
      FROM rf WHERE file = 'category_site_label' AND len(f) >= 3
    UNION ALL SELECT file, lower(f[1]), f[2], [f[3]], line_no
      FROM rf WHERE file = 'category_crumbs' AND len(f) >= 3
    UNION ALL SELECT file, {_lower_prefix_host('f[1]')}, NULL, [f[2]], line_no
      FROM rf WHERE file = 'category_url_prefix' AND len(f) >= 2
    UNION ALL SELECT file, f[1], f[2], [f[3]], line_no
      FROM rf WHERE file = 'category_expand' AND len(f) >= 3
    UNION ALL SELECT file, f[2], NULL, [f[1], f[3], f[4], f[5], f[6], f[7]], line_no
      FROM rf WHERE file = 'index_scoring' AND len(f) >= 7
),
rules AS (
    SELECT file, key1, key2, arg_max(value, line_no) AS value, max(line_no) AS line_no, count(*) AS n_lines
    FROM typed GROUP BY file, key1, key2
)"""

LOAD_RULES_SQL = f"WITH {RULES_CTE} SELECT file, key1, key2, value, line_no, n_lines FROM rules"

_PATH = "list_transform(string_split({}, ':'), lambda x: trim(x))"

PUBLISHER_BY_DOMAIN_SQL = f"""WITH {RULES_CTE},
u AS (SELECT DISTINCT url, {_url_host('url')} AS host FROM crawl_docs),
hits AS (
    SELECT u.url, arg_max(r.key1, length(r.key1)) AS rule_domain
    FROM u JOIN rules r ON r.file = 'publisher_domain' AND (u.host = r.key1 OR u.host LIKE '%.' || r.key1)
    GROUP BY u.url
)
SELECT u.url, u.host, h.rule_domain, r.value[1] AS publisher, TRY_CAST(r.value[3] AS INTEGER) AS level
FROM u LEFT JOIN hits h USING (url)
LEFT JOIN rules r ON r.file = 'publisher_domain' AND r.key1 = h.rule_domain"""

PUBLISHER_BY_PREFIX_SQL = f"""WITH {RULES_CTE},
u AS (SELECT DISTINCT url, {_lower_url_host('url')} AS low FROM crawl_docs),
hits AS (
    SELECT u.url, arg_max(r.key1, length(r.key1)) AS rule_prefix
    FROM u JOIN rules r ON r.file = 'publisher_prefix' AND starts_with(u.low, r.key1)
    GROUP BY u.url
)
SELECT u.url, h.rule_prefix, r.value[1] AS publisher, TRY_CAST(r.value[3] AS INTEGER) AS level
FROM u LEFT JOIN hits h USING (url)
LEFT JOIN rules r ON r.file = 'publisher_prefix' AND r.key1 = h.rule_prefix"""

CATEGORY_BY_URL_PREFIX_SQL = f"""WITH {RULES_CTE},
u AS (SELECT DISTINCT url, regexp_replace({_lower_url_host('url')}, '^[^:/]*://', '') AS low FROM crawl_docs),
hits AS (
    SELECT u.url, arg_max(r.key1, length(r.key1)) AS rule_prefix
    FROM u JOIN rules r ON r.file = 'category_url_prefix' AND starts_with(u.low, r.key1)
    GROUP BY u.url
)
SELECT u.url, h.rule_prefix, {_PATH.format('r.value[1]')} AS category_path
FROM u LEFT JOIN hits h USING (url)
LEFT JOIN rules r ON r.file = 'category_url_prefix' AND r.key1 = h.rule_prefix"""

CATEGORY_BY_INLINK_SQL = f"""WITH {STORE_DOCS_CTE}, {RULES_CTE}
SELECT d.url, d.inlink_url, {_PATH.format('r.value[1]')} AS category_path
FROM docs d LEFT JOIN rules r ON r.file = 'category_inlink' AND r.key1 = {_url_host('d.url')}
     AND r.key2 = {_lower_url_host('d.inlink_url')}
WHERE d.inlink_url IS NOT NULL"""

CATEGORY_BY_SITE_LABEL_SQL = f"""WITH {STORE_DOCS_CTE}, {RULES_CTE}
SELECT d.url, d.site_label, {_PATH.format('r.value[1]')} AS category_path
FROM docs d LEFT JOIN rules r ON r.file = 'category_site_label' AND r.key1 = {_url_host('d.url')}
     AND r.key2 = trim(d.site_label, {_WS})
WHERE d.site_label IS NOT NULL"""

CATEGORY_BY_BREADCRUMB_SQL = f"""WITH {STORE_DOCS_CTE}, {RULES_CTE},
trails AS (
    SELECT url, {_url_host('url')} AS host,
           list_transform(breadcrumbs, lambda c: trim(c, {_WS})) AS trail
    FROM docs WHERE breadcrumbs IS NOT NULL AND len(breadcrumbs) > 0
),
cands AS (
    SELECT url, host, k, array_to_string(trail[1:k], ',') AS crumbs
    FROM (SELECT *, unnest(range(1, len(trail) + 1)) AS k FROM trails)
),
hits AS (
    SELECT c.url, arg_max(c.crumbs, c.k) AS matched_crumbs, arg_max(r.value[1], c.k) AS path
    FROM cands c JOIN rules r ON r.file = 'category_crumbs' AND r.key1 = c.host AND r.key2 = c.crumbs
    GROUP BY c.url
)
SELECT t.url, h.matched_crumbs, {_PATH.format('h.path')} AS category_path
FROM trails t LEFT JOIN hits h USING (url)"""

# Rule categories of every stored document: first handler that matches.
ENRICH_CTE = f"""{STORE_DOCS_CTE}, {RULES_CTE},
c_inlink AS ({CATEGORY_BY_INLINK_SQL.split(f'WITH {STORE_DOCS_CTE}, {RULES_CTE}')[1]}),
c_label AS ({CATEGORY_BY_SITE_LABEL_SQL.split(f'WITH {STORE_DOCS_CTE}, {RULES_CTE}')[1]}),
trails AS (
    SELECT url, {_url_host('url')} AS host,
           list_transform(breadcrumbs, lambda c: trim(c, {_WS})) AS trail
    FROM docs WHERE breadcrumbs IS NOT NULL AND len(breadcrumbs) > 0
),
cands AS (
    SELECT url, host, k, array_to_string(trail[1:k], ',') AS crumbs
    FROM (SELECT *, unnest(range(1, len(trail) + 1)) AS k FROM trails)
),
c_crumbs AS (
    SELECT c.url, {_PATH.format('arg_max(r.value[1], c.k)')} AS category_path
    FROM cands c JOIN rules r ON r.file = 'category_crumbs' AND r.key1 = c.host AND r.key2 = c.crumbs
    GROUP BY c.url
),
up AS (SELECT url, regexp_replace({_lower_url_host('url')}, '^[^:/]*://', '') AS low FROM docs),
c_prefix AS (
    SELECT up.url, {_PATH.format('arg_max(r.value[1], length(r.key1))')} AS category_path
    FROM up JOIN rules r ON r.file = 'category_url_prefix' AND starts_with(up.low, r.key1)
    GROUP BY up.url
),
cats AS (
    SELECT d.url,
           coalesce(a.category_path, b.category_path, c.category_path, e.category_path) AS category_path,
           CASE WHEN a.category_path IS NOT NULL THEN 'inlink'
                WHEN b.category_path IS NOT NULL THEN 'site_label'
                WHEN c.category_path IS NOT NULL THEN 'crumbs'
                WHEN e.category_path IS NOT NULL THEN 'url_prefix' END AS category_origin
    FROM docs d
    LEFT JOIN c_inlink a USING (url) LEFT JOIN c_label b USING (url)
    LEFT JOIN c_crumbs c USING (url) LEFT JOIN c_prefix e USING (url)
)"""

_EXPAND_TAIL = """,
applied AS (
    SELECT c.url, list_sort(list_distinct(flatten(list(
        list_transform(string_split(r.value[1], ','), lambda x: trim(x)))))) AS extra
    FROM cats c
    JOIN terms t ON t.url = c.url
    JOIN rules r ON r.file = 'category_expand' AND r.key1 = array_to_string(c.category_path, ':')
                AND lower(r.key2) = t.term
    GROUP BY c.url
)"""

EXPAND_CATEGORIES_SQL = (
    f"WITH {CORPUS_CTE}, "
    + ENRICH_CTE.split(STORE_DOCS_CTE + ", ", 1)[1]
    + _EXPAND_TAIL
    + """
SELECT c.url, coalesce(a.extra, []) AS extra_categories
FROM cats c LEFT JOIN applied a USING (url) WHERE c.category_path IS NOT NULL"""
)

ENRICH_DOCUMENTS_SQL = (
    f"WITH {CORPUS_CTE}, "
    + ENRICH_CTE.split(STORE_DOCS_CTE + ", ", 1)[1]
    + _EXPAND_TAIL
    + """
SELECT c.url, c.category_path, c.category_origin, coalesce(a.extra, []) AS extra_categories,
       []::VARCHAR[] AS model_categories
FROM cats c LEFT JOIN applied a USING (url)"""
)

CRAWLER_HOST_REPORT_SQL = f"""
WITH p AS (
    SELECT split_part(url, '/', 3) AS host, {_VALID} AS ok FROM crawl_docs
    WHERE batch_hour >= date_trunc('day', (SELECT max(batch_hour) FROM crawl_docs))
      AND batch_hour < date_trunc('day', (SELECT max(batch_hour) FROM crawl_docs)) + INTERVAL 1 DAY
)
SELECT host, count(*) AS uploaded, count(*) FILTER (WHERE ok) AS parsed FROM p GROUP BY host"""

_PARSE = """list_filter(list_transform(
    list_filter(string_split(coalesce({col}, ''), ';'), lambda p: p <> ''),
    lambda p: CASE WHEN contains(p, ':')
                    AND TRY_CAST(split_part(p, ':', -1) AS DOUBLE) IS NOT NULL
               THEN struct_pack(
                    label := substr(substr(p, 1, length(p) - length(split_part(p, ':', -1)) - 1), 10),
                    prob := TRY_CAST(split_part(p, ':', -1) AS DOUBLE)) END),
    lambda e: e IS NOT NULL)"""

PREDICTIONS_CTE = f"""
parsed AS (
    SELECT global_id, {_PARSE.format(col='category_pred')} AS categories,
           {_PARSE.format(col='tag_pred')} AS tags
    FROM tag_predictions
)"""


def _select_categories(col: str) -> str:
    top = f"{col}[1:5]"
    return (
        f"list_transform(list_filter({top}, lambda e, i: i = 1 OR (e.prob > 0.1 AND e.prob > {top}[1].prob / 3)),"
        " lambda e: e.label)"
    )


def _select_tags(col: str, title: str) -> str:
    top = f"{col}[1:200]"
    anchor_pos = f"coalesce(list_position(list_transform({top}, lambda e: e.prob > 0.001), true), 0)"
    anchor = f"{top}[{anchor_pos}].prob"
    return (
        f"list_transform(list_filter({top}, lambda e, i: i = {anchor_pos}"
        f" OR ({anchor_pos} > 0 AND i - 1 < 5 AND e.prob > 0.01 AND e.prob > {anchor} / 10)"
        f" OR contains(coalesce({title}, ''), e.label)), lambda e: e.label)"
    )


PARSE_SCORED_LABELS_SQL = f"WITH {PREDICTIONS_CTE} SELECT global_id, categories, tags FROM parsed"

SELECT_CATEGORIES_SQL = f"""WITH {PREDICTIONS_CTE}
SELECT global_id, {_select_categories('categories')} AS categories FROM parsed"""

SELECT_TAGS_SQL = f"""WITH {STORE_DOCS_CTE}, {PREDICTIONS_CTE},
titles AS (SELECT global_id, arg_max(title, url) AS title FROM docs WHERE global_id IS NOT NULL GROUP BY global_id)
SELECT p.global_id, {_select_tags('p.tags', 't.title')} AS tags
FROM parsed p LEFT JOIN titles t USING (global_id)"""

TAG_CRAWL_DOCUMENTS_SQL = f"""WITH {PREDICTIONS_CTE},
kept AS (
    SELECT global_id, title FROM crawl_docs
    WHERE {_VALID} AND global_id IS NOT NULL AND {_HAS_TEXT}
)
SELECT DISTINCT k.global_id, {_select_categories('p.categories')} AS categories,
       {_select_tags('p.tags', 'k.title')} AS tags
FROM kept k JOIN parsed p USING (global_id)"""

CONVERT_CRAWL_DOCS_SQL = f"""WITH {RULES_CTE},
c AS (SELECT * FROM crawl_docs WHERE {_VALID}),
dom AS (
    SELECT u.url, arg_max(r.value[1], length(r.key1)) AS publisher,
           arg_max(TRY_CAST(r.value[3] AS INTEGER), length(r.key1)) AS level
    FROM (SELECT DISTINCT url, {_url_host('url')} AS host FROM c) u
    JOIN rules r ON r.file = 'publisher_domain' AND (u.host = r.key1 OR u.host LIKE '%.' || r.key1)
    GROUP BY u.url
),
pre AS (
    SELECT u.url, arg_max(r.value[1], length(r.key1)) AS publisher,
           arg_max(TRY_CAST(r.value[3] AS INTEGER), length(r.key1)) AS level
    FROM (SELECT DISTINCT url, {_lower_url_host('url')} AS low FROM c) u
    JOIN rules r ON r.file = 'publisher_prefix' AND starts_with(u.low, r.key1)
    GROUP BY u.url
)
SELECT c.url, {_url_host('c.url')} AS host, c.global_id, trim(c.title, {_WS}) AS title,
       list_filter(coalesce(c.paragraphs, []), lambda p: p IS NOT NULL AND trim(p, {_WS}) <> '') AS paragraphs,
       c.lang,
       CASE WHEN pre.url IS NOT NULL THEN pre.publisher ELSE dom.publisher END AS publisher,
       CASE WHEN pre.url IS NOT NULL THEN pre.level ELSE dom.level END AS publisher_level,
       c.fetched_at
FROM c LEFT JOIN dom USING (url) LEFT JOIN pre USING (url)"""

# Ingest of every upload hour into a store holding only the stored hashes: changed rows,
# newest per url, cleaned and enriched; classifier labels are not attached (empty).
_INGEST_DOCS_CTE = f"""
good AS (SELECT * FROM crawl_docs WHERE {_VALID}),
changed AS (
    SELECT g.* FROM good g
    WHERE NOT EXISTS (SELECT 1 FROM content_hashes h WHERE h.url = g.url AND h.content_md5 = md5(g.payload))
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY url ORDER BY fetched_at DESC, batch_hour DESC, payload DESC, title DESC NULLS LAST,
            global_id DESC NULLS LAST, lang DESC NULLS LAST, site_label DESC NULLS LAST,
            inlink_url DESC NULLS LAST, paragraphs DESC NULLS LAST, breadcrumbs DESC NULLS LAST) AS rn
    FROM changed
),
docs AS (
    SELECT url, fetched_at, global_id, title, paragraphs, lang, inlink_url, breadcrumbs, site_label,
           md5(payload) AS content_md5
    FROM ranked WHERE rn = 1
)"""

def _enriched_docs_sql(docs_cte: str) -> str:
    """The ingest columns of every document of ``docs_cte``: cleaned, with publisher and rule category."""
    return (
    f"WITH {docs_cte}, "
    + ENRICH_CTE.split(STORE_DOCS_CTE + ", ", 1)[1]
    + f""",
dom AS (
    SELECT d.url, arg_max(r.value[1], length(r.key1)) AS publisher,
           arg_max(TRY_CAST(r.value[3] AS INTEGER), length(r.key1)) AS level
    FROM docs d JOIN rules r ON r.file = 'publisher_domain'
         AND ({_url_host('d.url')} = r.key1 OR {_url_host('d.url')} LIKE '%.' || r.key1)
    GROUP BY d.url
),
pre AS (
    SELECT d.url, arg_max(r.value[1], length(r.key1)) AS publisher,
           arg_max(TRY_CAST(r.value[3] AS INTEGER), length(r.key1)) AS level
    FROM docs d JOIN rules r ON r.file = 'publisher_prefix' AND starts_with({_lower_url_host('d.url')}, r.key1)
    GROUP BY d.url
)
SELECT d.url, d.global_id, trim(d.title, {_WS}) AS title,
       list_filter(coalesce(d.paragraphs, []), lambda p: p IS NOT NULL AND trim(p, {_WS}) <> '') AS paragraphs,
       d.lang,
       CASE WHEN pre.url IS NOT NULL THEN pre.publisher ELSE dom.publisher END AS publisher,
       CASE WHEN pre.url IS NOT NULL THEN pre.level ELSE dom.level END AS publisher_level,
       c.category_path, c.category_origin, []::VARCHAR[] AS model_categories, d.content_md5, d.fetched_at
FROM docs d LEFT JOIN pre USING (url) LEFT JOIN dom USING (url) LEFT JOIN cats c USING (url)"""
    )


INGEST_CRAWL_SQL = _enriched_docs_sql(_INGEST_DOCS_CTE)

# Stored documents fetched in the last 86,400 seconds, enriched again with the current rules.
REPROCESS_STORE_SQL = _enriched_docs_sql(
    STORE_DOCS_CTE.replace(
        "FROM ranked WHERE rn = 1",
        "FROM ranked WHERE rn = 1 AND fetched_at <= (SELECT max(fetched_at) FROM crawl_docs)"
        " AND fetched_at > (SELECT max(fetched_at) FROM crawl_docs) - INTERVAL 86400 SECOND",
    )
)

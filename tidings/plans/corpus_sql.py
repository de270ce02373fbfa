"""Reference SQL (DuckDB dialect) for the corpus-analysis queries.

Each constant states, over the raw tables registered as views, what one
query returns.  The tests run these in DuckDB and compare them with the
Spark jobs.  They are written for clarity and small inputs, not for scale.
"""

# Current version of every URL whose payload is strict base64 of UTF-8 text.
STORE_DOCS_CTE = r"""
good AS (
    SELECT * FROM crawl_docs
    WHERE payload <> '' AND length(payload) % 4 = 0
      AND regexp_full_match(payload, '[A-Za-z0-9+/]*={0,2}')
      AND try(decode(from_base64(payload))) IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY url ORDER BY fetched_at DESC, batch_hour DESC, payload DESC, title DESC NULLS LAST,
            global_id DESC NULLS LAST, lang DESC NULLS LAST, site_label DESC NULLS LAST,
            inlink_url DESC NULLS LAST, paragraphs DESC NULLS LAST, breadcrumbs DESC NULLS LAST) AS rn
    FROM good
),
docs AS (
    SELECT url, fetched_at, global_id, title, paragraphs, lang, inlink_url, breadcrumbs, site_label,
           md5(payload) AS content_md5
    FROM ranked WHERE rn = 1
)"""

# Tokens: runs of letters, marks and digits, lower-cased, Han stretches as bigrams.
CORPUS_CTE = STORE_DOCS_CTE + r""",
corpus AS (
    SELECT url, lang, flatten(list_transform(
        regexp_extract_all(
            concat_ws(chr(10), coalesce(title, ''),
                      array_to_string(list_filter(coalesce(paragraphs, []), lambda p: p IS NOT NULL), chr(10))),
            '[\p{L}\p{M}\p{Nd}]+'),
        lambda r: flatten(list_transform(
            regexp_extract_all(lower(r), '\p{Han}+|\P{Han}+'),
            lambda s: CASE WHEN regexp_matches(s, '^\p{Han}') AND length(s) > 1
                      THEN list_transform(range(1, length(s)), lambda i: substring(s, i, 2))
                      ELSE [s] END)))) AS tokens
    FROM docs
),
terms AS (
    SELECT url, term, count(*) AS tf, any_value(n_tokens) AS n_tokens
    FROM (SELECT url, len(tokens) AS n_tokens, unnest(tokens) AS term FROM corpus)
    GROUP BY url, term
),
idf AS (
    SELECT term, count(*) AS df,
           ln(((SELECT count(*) FROM corpus) + 1.0) / (count(*) + 1.0)) AS idf
    FROM terms GROUP BY term
),
fwd AS (
    SELECT t.url, t.term, t.tf, t.tf * i.idf AS weight, i.df
    FROM terms t JOIN idf i USING (term)
),
weights AS (
    SELECT url, count(*) AS n_terms, sqrt(sum(weight * weight)) AS norm FROM fwd GROUP BY url
),
probes AS (
    SELECT url, term FROM (
        SELECT url, term, row_number() OVER (PARTITION BY url ORDER BY weight DESC, term) AS r
        FROM fwd WHERE df BETWEEN 2 AND 50)
    WHERE r <= 20
),
pairs AS (
    SELECT DISTINCT p.url, f.url AS candidate_url
    FROM probes p JOIN fwd f ON f.term = p.term AND f.df BETWEEN 2 AND 50
    WHERE f.url <> p.url
),
cosines AS (
    SELECT p.url, p.candidate_url,
           sum(a.weight * b.weight) / (any_value(wa.norm) * any_value(wb.norm)) AS cosine
    FROM pairs p
    JOIN fwd a ON a.url = p.url
    JOIN fwd b ON b.url = p.candidate_url AND b.term = a.term
    JOIN weights wa ON wa.url = p.url
    JOIN weights wb ON wb.url = p.candidate_url
    GROUP BY p.url, p.candidate_url
),
related AS (
    SELECT url, pos, candidate_url AS related_url, cosine AS score FROM (
        SELECT *, row_number() OVER (
            PARTITION BY url ORDER BY round(cosine, 6) DESC, candidate_url) AS pos
        FROM cosines WHERE cosine > 0)
    WHERE pos <= 10
),
reranked AS (
    SELECT url, related_url, pos, value AS score, row_number() OVER (
        PARTITION BY url ORDER BY round(value, 6) DESC, pos) AS rank
    FROM (SELECT *, CASE WHEN round(score, 6) >= 0.7 THEN -score ELSE score END AS value FROM related)
)"""

ARTICLE_CORPUS_SQL = f"WITH {CORPUS_CTE} SELECT url, lang, tokens FROM corpus"
ANNOTATE_TERMS_SQL = f"WITH {CORPUS_CTE} SELECT url, term, tf, n_tokens FROM terms"
TERM_IDF_SQL = f"WITH {CORPUS_CTE} SELECT term, df, idf FROM idf"
FORWARD_INDEX_SQL = f"WITH {CORPUS_CTE} SELECT url, term, tf, weight FROM fwd"
DOC_WEIGHTS_SQL = f"WITH {CORPUS_CTE} SELECT url, n_terms, norm FROM weights"
CANDIDATE_PAIRS_SQL = f"WITH {CORPUS_CTE} SELECT url, candidate_url FROM pairs"
PAIR_COSINE_SQL = f"WITH {CORPUS_CTE} SELECT url, candidate_url, cosine FROM cosines"
RELATED_DOCS_SQL = f"WITH {CORPUS_CTE} SELECT url, pos, related_url, score FROM related"
RERANK_RELATED_SQL = f"WITH {CORPUS_CTE} SELECT url, rank, related_url, score, pos FROM reranked"
RELATED_ARTICLES_SQL = f"WITH {CORPUS_CTE} SELECT url, rank, related_url, score FROM reranked"
SIMILARITY_EDGES_SQL = f"""WITH {CORPUS_CTE}
SELECT t.threshold, r.url, r.related_url, r.score
FROM related r JOIN (VALUES (0.95::DOUBLE), (0.9::DOUBLE)) AS t(threshold) ON r.score > t.threshold"""
PACK_RELATED_SQL = f"""WITH {CORPUS_CTE}
SELECT url, list(struct_pack(related_url := related_url,
                             score := CAST(trunc(round(score, 6) * 1000) AS INTEGER)) ORDER BY rank) AS neighbours
FROM reranked GROUP BY url"""
INVERTED_INDEX_SQL = f"""WITH {CORPUS_CTE},
posted AS (
    SELECT term, url, weight, count(*) OVER (PARTITION BY term) AS df,
           row_number() OVER (PARTITION BY term ORDER BY weight DESC, url) AS pos
    FROM fwd
)
SELECT term, CAST((pos - 1) // 1000 AS INTEGER) AS block, any_value(df) AS df,
       list(struct_pack(url := url, weight := weight) ORDER BY pos) AS postings
FROM posted GROUP BY term, (pos - 1) // 1000"""

# Connected components by recursive label propagation (small inputs only).
_COMPONENTS = r"""
und AS (SELECT u, v FROM edges UNION SELECT v, u FROM edges),
walk(node, reach) AS (
    SELECT u, u FROM und
    UNION
    SELECT w.node, e.v FROM walk w JOIN und e ON e.u = w.reach
),
comp AS (SELECT node, min(reach) AS cluster_id FROM walk GROUP BY node),
sized AS (SELECT node, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp)"""

NEAR_DUPLICATE_CLUSTERS_SQL = f"""WITH RECURSIVE {CORPUS_CTE},
levels AS (SELECT * FROM (VALUES (0.95::DOUBLE), (0.9::DOUBLE)) AS t(threshold)),
edges_l AS (SELECT l.threshold, r.url AS u, r.related_url AS v FROM related r JOIN levels l ON r.score > l.threshold),
und AS (SELECT threshold, u, v FROM edges_l UNION SELECT threshold, v, u FROM edges_l),
walk(threshold, node, reach) AS (
    SELECT threshold, u, u FROM und
    UNION
    SELECT w.threshold, w.node, e.v FROM walk w JOIN und e ON e.threshold = w.threshold AND e.u = w.reach
),
comp AS (SELECT threshold, node, min(reach) AS cluster_id FROM walk GROUP BY threshold, node)
SELECT threshold, node AS url, cluster_id,
       count(*) OVER (PARTITION BY threshold, cluster_id) AS cluster_size
FROM comp"""

STORY_CLUSTERS_SQL = f"""WITH RECURSIVE {CORPUS_CTE},
edges AS (SELECT url AS u, candidate_url AS v FROM cosines WHERE cosine > 0.8),
{_COMPONENTS}
SELECT node AS url, cluster_id, cluster_size FROM sized"""

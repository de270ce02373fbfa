"""Reference SQL (DuckDB dialect) for the hot-spot and incremental related-list queries."""

from tidings.plans.corpus_sql import CORPUS_CTE, STORE_DOCS_CTE

# Tokens of a document set's title and paragraphs, as the corpus tokenizer makes them.
_TOKENS = r"""flatten(list_transform(
        regexp_extract_all(
            concat_ws(chr(10), coalesce(title, ''),
                      array_to_string(list_filter(coalesce(paragraphs, []), lambda p: p IS NOT NULL), chr(10))),
            '[\p{L}\p{M}\p{Nd}]+'),
        lambda r: flatten(list_transform(
            regexp_extract_all(lower(r), '\p{Han}+|\P{Han}+'),
            lambda s: CASE WHEN regexp_matches(s, '^\p{Han}') AND length(s) > 1
                      THEN list_transform(range(1, length(s)), lambda i: substring(s, i, 2))
                      ELSE [s] END))))"""

INCREMENTAL_RELATED_SQL = f"""WITH {STORE_DOCS_CTE},
t AS (SELECT max(fetched_at) AS as_of FROM crawl_docs),
full_docs AS (
    SELECT d.* FROM docs d, t
    WHERE d.fetched_at <= t.as_of - INTERVAL 1 DAY AND d.fetched_at > t.as_of - INTERVAL 1 DAY - INTERVAL 180 DAY
),
fresh_docs AS (
    SELECT d.* FROM docs d, t WHERE d.fetched_at <= t.as_of AND d.fetched_at > t.as_of - INTERVAL 86400 SECOND
),
full_terms AS (
    SELECT url, term, count(*) AS tf FROM (SELECT url, unnest({_TOKENS}) AS term FROM full_docs) GROUP BY url, term
),
fresh_terms AS (
    SELECT url, term, count(*) AS tf FROM (SELECT url, unnest({_TOKENS}) AS term FROM fresh_docs) GROUP BY url, term
),
full_idf AS (
    SELECT term, count(*) AS df, ln(((SELECT count(*) FROM full_docs) + 1.0) / (count(*) + 1.0)) AS idf
    FROM full_terms GROUP BY term
),
full_fwd AS (SELECT f.url, f.term, f.tf * i.idf AS weight, i.df FROM full_terms f JOIN full_idf i USING (term)),
fresh_fwd AS (SELECT f.url, f.term, f.tf * i.idf AS weight, i.df FROM fresh_terms f JOIN full_idf i USING (term)),
probes AS (
    SELECT url, term FROM (
        SELECT url, term, row_number() OVER (PARTITION BY url ORDER BY weight DESC, term) AS r
        FROM fresh_fwd WHERE df BETWEEN 2 AND 50)
    WHERE r <= 20
),
pairs AS (
    SELECT DISTINCT p.url, f.url AS candidate_url
    FROM probes p JOIN full_fwd f ON f.term = p.term AND f.df BETWEEN 2 AND 50
    WHERE f.url <> p.url
),
na AS (SELECT url, sqrt(sum(weight * weight)) AS n FROM fresh_fwd GROUP BY url),
nb AS (SELECT url, sqrt(sum(weight * weight)) AS n FROM full_fwd GROUP BY url),
cosines AS (
    SELECT p.url, p.candidate_url, sum(a.weight * b.weight) / (any_value(na.n) * any_value(nb.n)) AS cosine
    FROM pairs p
    JOIN fresh_fwd a ON a.url = p.url
    JOIN full_fwd b ON b.url = p.candidate_url AND b.term = a.term
    JOIN na ON na.url = p.url JOIN nb ON nb.url = p.candidate_url
    GROUP BY p.url, p.candidate_url
),
related AS (
    SELECT url, pos, candidate_url AS related_url, cosine AS score FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY round(cosine, 6) DESC, candidate_url) AS pos
        FROM cosines WHERE cosine > 0)
    WHERE pos <= 10
),
reranked AS (
    SELECT url, related_url, value AS score,
           row_number() OVER (PARTITION BY url ORDER BY round(value, 6) DESC, pos) AS rank
    FROM (SELECT *, CASE WHEN round(score, 6) >= 0.7 THEN -score ELSE score END AS value FROM related)
)
SELECT url, rank, related_url, score FROM reranked"""

HOT_SPOTS_SQL = f"""WITH {CORPUS_CTE},
t AS (SELECT max(fetched_at) AS as_of FROM crawl_docs),
p AS (
    SELECT d.url,
           d.fetched_at > t.as_of - INTERVAL 5 DAY AND d.fetched_at <= t.as_of AS in_r,
           d.fetched_at > t.as_of - INTERVAL 35 DAY AND d.fetched_at <= t.as_of - INTERVAL 5 DAY AS in_b
    FROM docs d, t
),
sz AS (SELECT count(*) FILTER (WHERE in_r) AS nr, count(*) FILTER (WHERE in_b) AS nb FROM p),
pt AS (
    SELECT x.term, count(*) FILTER (WHERE p.in_r) AS r, count(*) FILTER (WHERE p.in_b) AS b
    FROM terms x JOIN p USING (url) GROUP BY x.term
),
hot AS (SELECT term, ((r + 1.0) / (sz.nr + 1)) / ((b + 1.0) / (sz.nb + 1)) AS rate FROM pt, sz WHERE r >= 10),
hot_ranked AS (
    SELECT term, rate, row_number() OVER (ORDER BY rate DESC, term) AS term_rank FROM hot QUALIFY term_rank <= 100
),
docs_ranked AS (
    SELECT f.term, f.url, row_number() OVER (PARTITION BY f.term ORDER BY f.weight DESC, f.url) AS doc_rank
    FROM fwd f JOIN p USING (url) JOIN hot_ranked USING (term) WHERE p.in_r
)
SELECT r.term, CAST(r.term_rank AS INTEGER) AS term_rank, r.rate, d.url, CAST(d.doc_rank AS INTEGER) AS doc_rank
FROM hot_ranked r JOIN docs_ranked d USING (term) WHERE d.doc_rank <= 10"""

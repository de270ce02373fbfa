"""Reference SQL (DuckDB dialect) for the exact nearest-neighbour query (all pairs; small inputs only)."""

TOPIC_NEIGHBOURS_SQL = """
WITH v AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings WHERE embedding IS NOT NULL
),
n AS (SELECT vec_id, e, sqrt(list_sum(list_transform(e, lambda x: x * x))) AS norm FROM v),
p AS (
    SELECT a.vec_id, b.vec_id AS neighbour_id, list_dot_product(a.e, b.e) / (a.norm * b.norm) AS cosine
    FROM n a JOIN n b ON a.vec_id <> b.vec_id
    WHERE a.norm > 0 AND b.norm > 0
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY round(cosine, 6) DESC, neighbour_id) AS rank FROM p
)
SELECT vec_id, CAST(rank AS INTEGER) AS rank, neighbour_id, cosine FROM r WHERE rank <= 10"""

"""Approximate nearest neighbours with a permutation index.

Each vector is represented by the order in which it sees its nearest pivots.  Vectors
close to each other see them in nearly the same order.  Pivots are ordered by angle, but
neighbours by inner product, which favours long vectors.  So each stored vector gets one more
component that makes all of them equally long, and a query gets 0 there: then both orders agree.  The vectors are dealt
into shards, and each shard posts its vectors in an inverted file: for
each pivot, who has it and at which place.  A query walks the postings of its own
pivots, which ranks a shard's vectors by the footrule distance between the two orders; the
best ranked share is then scored exactly by inner product.

Queries are dealt into blocks, and one task handles one block on one shard, so memory
is bounded by the sizes of the two.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.session import saved
from tidings.tables import read_table

#: Pivots taken from the vectors, and how many of the nearest ones represent a vector.
PIVOTS, SEEN = 256, 64
#: Share of a shard that is scored exactly for a query, and the least number of vectors.
SHARE, LEAST_SCORED = 0.25, 200
#: Vectors in a shard and queries in a block, about.
SHARD_VECTORS, BLOCK_QUERIES = 16_384, 2_048


def usable(vectors: DataFrame, vector_id: str, vector: str) -> DataFrame:
    """(id, vector) of the rows that can be compared: finite, not all zero, and of the most common length."""
    v = F.col("vector")
    rows = vectors.select(F.col(vector_id).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0) & F.col("id").isNotNull()
    )
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (common["size"] if common else 0))


def greatest_length(vectors: DataFrame) -> float:
    """The length of the longest vector, 0 without any."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return math.sqrt(vectors.agg(F.max(square)).first()[0] or 0.0)


def lifted(vectors: np.ndarray, length: float) -> np.ndarray:
    """Vectors with one more component, which brings them all to this length."""
    missing = np.maximum(length**2 - (vectors**2).sum(1), 0)
    missing[missing < 1e-9 * length**2] = 0  # rounding
    return np.column_stack([vectors, np.sqrt(missing)])


def choose_pivots(vectors: DataFrame, length: float, count: int = PIVOTS) -> np.ndarray:
    """Different lifted vectors, picked by a hash of their components."""
    rows = vectors.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(count).collect()
    return lifted(np.array([r["vector"] for r in rows]), length) if rows else np.zeros((0, 1))


def with_orders(vectors: DataFrame, pivots: np.ndarray, length: float | None, seen: int = SEEN) -> DataFrame:
    """Adds ``order``: the numbers of a vector's nearest pivots, nearest first, by angle.

    Stored vectors are lifted to ``length``; queries have none and stay level.
    """
    units = pivots / np.linalg.norm(pivots, axis=1, keepdims=True)

    @F.pandas_udf("array<short>")
    def order(values: pd.Series) -> pd.Series:
        if not len(values):
            return pd.Series([], dtype=object)
        level = np.stack(values).astype(np.float64)
        near = np.argsort(-(level @ units[:, :-1].T if length is None else lifted(level, length) @ units.T), axis=1, kind="stable")
        return pd.Series([row[:seen].astype(np.int16) for row in near], dtype=object)

    return vectors.withColumn("order", order("vector"))


def _search(queries: pd.DataFrame, shard: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest of a shard for each query of a block, with exact scores; ties go to the smaller id."""
    if not len(queries) or not len(shard):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
    ids, exact, orders = shard["id"].to_numpy(), np.stack(shard["vector"]), np.stack(shard["order"])
    rough = exact.astype(np.float32)
    seen = orders.shape[1]
    by_pivot = np.argsort(orders, axis=None, kind="stable")
    members, places = by_pivot // seen, (by_pivot % seen).astype(np.int16)
    bounds = np.searchsorted(orders.ravel()[by_pivot], np.arange(orders.max() + 2))
    scored = min(len(ids), max(LEAST_SCORED, 2 * k, math.ceil(SHARE * len(ids))))
    out = []
    for query, vector, order in zip(queries["id"], queries["vector"], queries["order"], strict=True):
        # The footrule distance falls by 2 * (seen - later place) for each pivot in both orders.
        shared = np.zeros(len(ids), np.int16)
        for place, pivot in enumerate(order):
            if pivot + 1 < len(bounds):
                posted = slice(bounds[pivot], bounds[pivot + 1])
                shared[members[posted]] += seen - np.maximum(places[posted], place)
        chosen = np.flatnonzero(shared >= np.partition(shared, -scored)[-scored])
        chosen = chosen[ids[chosen] != query]
        first = rough[chosen] @ vector.astype(np.float32)
        if len(chosen) > k:  # single precision only narrows down; the margin is far above its error
            least = np.partition(first, -k)[-k]
            chosen = chosen[first >= least - 1e-4 * (1 + abs(least)) * max(1.0, np.linalg.norm(vector))]
        score = np.add.reduce((exact[chosen] * vector).T.copy(), axis=0)  # one fixed order of additions for every row
        best = np.lexsort((ids[chosen], -score))[:k]
        out.append(pd.DataFrame({"query_id": query, "vec_id": ids[chosen][best], "score": score[best]}))
    return pd.concat(out)


def nearest(vectors: DataFrame, is_query: str, k: int, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other vectors found for each query, by inner product.

    ``is_query`` is an SQL condition on ``id``.  Vectors that are null, zero, or hold null or
    non-finite components take no part, neither do those of an unusual length.
    """
    rows = usable(vectors, vector_id, vector)
    length = greatest_length(rows)
    pivots = choose_pivots(rows, length)
    schema = "query_id long, vec_id long, score double"
    if not len(pivots):
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    indexed = saved(with_orders(rows, pivots, length), "orders")
    shards = max(1, math.ceil(indexed.count() / SHARD_VECTORS))
    queries = saved(with_orders(indexed.drop("order").where(is_query), pivots, None), "queries")
    blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))

    def dealt(column: str, parts: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(column)

    def every(column: str, parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias(column)

    asked = queries.select("*", dealt("block", blocks), every("shard", shards)).groupBy("block", "shard")
    held = indexed.select("*", dealt("shard", shards), every("block", blocks)).groupBy("block", "shard")
    found = asked.cogroup(held).applyInPandas(lambda q, s: _search(q, s, k), schema)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, searched among all."""
    return nearest(read_table(spark, folder, "embeddings"), "id % 20 = 0", 20)

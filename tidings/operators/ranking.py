"""Positions within groups without putting a whole group in one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of
a group to one task; a feature key or a common term can hold a large share
of all rows.  Here rows are range-partitioned on (g, o), so a hot group is
spread over several partitions in order; each partition's rows get local
positions, and a small per-(partition, group) count table gives the offset
of each partition within its group.  The ordered rows are checkpointed to
the shared checkpoint folder so the positions survive recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidings.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def partitions_of(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def positions_in_groups(
    df: DataFrame, group_cols: list[str], order: list[Column], out: str = "pos", partitions: int | None = None
) -> DataFrame:
    """Adds ``out``: the 1-based position of each row within its group, by ``order``.

    ``order`` must make rows of a group distinct (end it with a key), so
    positions are deterministic across runs and recomputation.
    """
    n = partitions or partitions_of(df)
    keys = [F.col(c) for c in group_cols]
    ordered = df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)
    tagged = (
        ordered.withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
    )
    # Range bounds are sampled from the input, whose row order after a shuffle
    # is not fixed; materialise once so the counts and the rows agree.
    checkpoint_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    spans = tagged.groupBy("_part", *group_cols).agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    # A group spans at most a few partitions, so this window is small per group.
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = _join_null_safe(tagged, spans.select("_part", *group_cols, "_first", "_offset"), ["_part", *group_cols])
    pos = (F.col("_offset") + F.col("_idx") - F.col("_first") + 1)
    return joined.withColumn(out, pos).drop("_mid", "_part", "_idx", "_first", "_offset")


def running_totals(df: DataFrame, group_cols: list[str], order_col: str, value_col: str, out: str = "before") -> DataFrame:
    """Adds ``out``: the sum of ``value_col`` over earlier rows of the group, by ``order_col``.

    ``order_col`` must be distinct within a group.  Rows are range-partitioned,
    each range is summed by a window of its own, and per-(range, group) totals
    give each range's offset, so a large group is spread over tasks.
    """
    keys = [F.col(c) for c in group_cols]
    ordered = df.repartitionByRange(partitions_of(df), *keys, F.col(order_col))
    checkpoint_root(df.sparkSession)
    # Range bounds are sampled, so the rows are saved before their range number is used twice.
    tagged = ordered.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    value = F.col(value_col).cast("double")
    earlier = (Window.unboundedPreceding, -1)
    within = Window.partitionBy("_part", *group_cols).orderBy(order_col).rowsBetween(*earlier)
    locals_ = tagged.withColumn("_local", F.coalesce(F.sum(value).over(within), F.lit(0.0)))
    totals = tagged.groupBy("_part", *group_cols).agg(F.sum(value).alias("_t"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(*earlier)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_t").over(before), F.lit(0.0))).drop("_t")
    joined = _join_null_safe(locals_, offsets, ["_part", *group_cols])
    return joined.withColumn(out, F.col("_off") + F.col("_local")).drop("_part", "_local", "_off")


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where null keys match each other (a null group is still a group)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond).drop(*[f"_r_{k}" for k in keys])


def top_k_per_group(
    df: DataFrame, group_cols: list[str], order: list[Column], k: int, out: str = "pos", salt_buckets: int = 16
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with their 1-based position.

    Two phases: the top ``k`` within each (group, salt) bucket, then the top
    ``k`` of at most ``k * salt_buckets`` survivors per group, so a hot
    group never sorts all of its rows in one task.
    """
    salt = F.abs(F.xxhash64(*df.columns)) % salt_buckets
    salted = df.withColumn("_salt", salt)
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return survivors.withColumn(out, F.row_number().over(final)).where(F.col(out) <= k)

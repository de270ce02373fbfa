"""As-of lookups: for each left row, the latest right row at or before its time, per key.

Spark has no as-of join.  A window over each key would put a hot key (one
video holds a tenth of all events) in one task, and an inequality join
would pair every event with every earlier one.  Instead time is cut into
buckets:

1. inside each (key, bucket) the left and right rows are ordered together
   and each left row takes the last right row before it;
2. left rows with nothing earlier in their own bucket take the latest
   right row of the nearest earlier bucket, found over one aggregate row
   per (key, bucket), so that window holds a handful of rows per key.

``earliest_after`` is the same lookup on negated time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
_PAYLOAD = "struct<_t:bigint,_tie:bigint,_rid:bigint>"


def _latest(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    inclusive: bool,
    bucket_us: int,
) -> DataFrame:
    """left(keys, _lid, _t) and right(keys, _t, _tie, _rid) -> (_lid, match struct<_t, _tie, _rid>)."""
    lb = left.withColumn("_b", F.floor(F.col("_t") / bucket_us))
    rb = right.withColumn("_b", F.floor(F.col("_t") / bucket_us))
    # At equal times an inclusive lookup orders the right row first.
    l_kind, r_kind = (1, 0) if inclusive else (0, 1)
    payload = F.struct(F.col("_t"), F.col("_tie"), F.col("_rid"))
    both = lb.select(*keys, "_b", "_t", F.lit(l_kind).alias("_k"), F.lit(None).cast("long").alias("_tie"), "_lid",
                     F.lit(None).cast(_PAYLOAD).alias("_p")).unionByName(
        rb.select(*keys, "_b", "_t", F.lit(r_kind).alias("_k"), "_tie", F.lit(None).cast("long").alias("_lid"),
                  payload.alias("_p")),
        allowMissingColumns=False,
    )
    inside = Window.partitionBy(*keys, "_b").orderBy("_t", "_k", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    same_bucket = (
        both.withColumn("_m", F.last("_p", ignorenulls=True).over(inside))
        .where(F.col("_lid").isNotNull())
        .select(*keys, "_b", "_lid", F.col("_m").alias("_inside"))
    )
    per_bucket = rb.groupBy(*keys, "_b").agg(F.max_by(payload, F.struct("_t", "_tie")).alias("_p"))
    marks = lb.select(*keys, "_b").distinct()
    # Right aggregates of a bucket sort after the left marks of the same bucket: only earlier buckets count.
    steps = marks.select(*keys, "_b", F.lit(0).alias("_k"), F.lit(None).cast(_PAYLOAD).alias("_p")).unionByName(
        per_bucket.select(*keys, "_b", F.lit(1).alias("_k"), "_p")
    )
    before = Window.partitionBy(*keys).orderBy("_b", "_k").rowsBetween(Window.unboundedPreceding, 0)
    earlier = (
        steps.withColumn("_e", F.last("_p", ignorenulls=True).over(before))
        .where(F.col("_k") == 0)
        .select(*keys, "_b", "_e")
    )
    found = same_bucket.join(earlier, [*keys, "_b"], "left")
    return found.select("_lid", F.coalesce("_inside", "_e").alias("match"))


def latest_before(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_id: str,
    left_ts: str,
    right_id: str,
    right_ts: str,
    tie: str,
    inclusive: bool = True,
    bucket_us: int = HOUR_US,
) -> DataFrame:
    """(left_id, right_id, right_ts) of the latest right row with time <= (or <) the left time.

    Ties in time go to the greatest ``tie``.  Left rows without a match get nulls.
    """
    lt = left.select(*keys, F.col(left_id).alias("_lid"), F.unix_micros(F.col(left_ts)).alias("_t"))
    rt = right.select(
        *keys, F.unix_micros(F.col(right_ts)).alias("_t"), F.col(tie).cast("long").alias("_tie"),
        F.col(right_id).cast("long").alias("_rid"),
    )
    m = _latest(lt, rt, keys, inclusive, bucket_us)
    return m.select(
        F.col("_lid").alias(left_id),
        F.col("match._rid").alias(right_id),
        F.timestamp_micros(F.col("match._t")).alias(right_ts),
    )


def earliest_after(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_id: str,
    left_ts: str,
    right_ts: str,
    strict: bool = True,
    bucket_us: int = HOUR_US,
) -> DataFrame:
    """(left_id, right_ts) of the earliest right row after (or at) the left time, per key."""
    lt = left.select(*keys, F.col(left_id).alias("_lid"), (-F.unix_micros(F.col(left_ts))).alias("_t"))
    rt = right.select(
        *keys, (-F.unix_micros(F.col(right_ts))).alias("_t"), F.lit(0).cast("long").alias("_tie"),
        F.lit(0).cast("long").alias("_rid"),
    )
    m = _latest(lt, rt, keys, not strict, bucket_us)
    return m.select(F.col("_lid").alias(left_id), F.timestamp_micros(-F.col("match._t")).alias(right_ts))

"""Videos that the same viewers click close together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.operators.ranking import top_k_per_group

RELATED = 10
WITHIN_S = 1800


def clicked_together(clicks: DataFrame, within_s: int = WITHIN_S) -> DataFrame:
    """(item_a, item_b, n_users), item_a < item_b: viewers who clicked both at most ``within_s`` seconds apart.

    Clicks meet by viewer and time slot, each with those of its own and the next slot, so even a viewer
    with very many clicks only pairs those that lie close together.
    """
    micros = within_s * 1_000_000
    at = F.unix_micros("event_ts")
    timed = clicks.select("user_id", "item_id", at.alias("at"), F.floor(at / micros).alias("slot"))
    first = timed.select("user_id", F.col("item_id").alias("item"), F.col("at").alias("since"), F.explode(F.array(F.col("slot"), F.col("slot") + 1)).alias("slot"))
    near = (F.col("at") >= F.col("since")) & (F.col("at") <= F.col("since") + micros) & (F.col("item") != F.col("item_id"))
    pairs = first.join(timed, ["user_id", "slot"]).where(near)
    by_user = pairs.select("user_id", F.least("item", "item_id").alias("item_a"), F.greatest("item", "item_id").alias("item_b")).distinct()
    return by_user.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n_users"))


def related_videos(log: DataFrame, k: int = RELATED, within_s: int = WITHIN_S) -> DataFrame:
    """Each video's ``k`` closest others: viewers in common over the geometric mean of both videos' viewers."""
    clicks = log.where(F.col("event_type") == "click").select("user_id", "item_id", "event_ts").distinct()
    viewers = clicks.groupBy("item_id").agg(F.count_distinct("user_id").alias("viewers"))
    pairs = clicked_together(clicks, within_s)
    for side in ("a", "b"):
        pairs = pairs.join(viewers.select(F.col("item_id").alias(f"item_{side}"), F.col("viewers").alias(f"viewers_{side}")), f"item_{side}")
    scored = pairs.withColumn("score", F.col("n_users") / F.sqrt(F.col("viewers_a") * F.col("viewers_b")))
    both = F.array(
        F.struct(F.col("item_a").alias("item_id"), F.col("item_b").alias("related_item_id")),
        F.struct(F.col("item_b").alias("item_id"), F.col("item_a").alias("related_item_id")),
    )
    directed = scored.select(F.inline(both), "n_users", "score")
    best = top_k_per_group(directed, ["item_id"], [F.desc(F.round("score", 6)), F.col("related_item_id")], k, "rank")
    return best.select("item_id", F.col("rank").cast("int").alias("rank"), "related_item_id", "n_users", "score")

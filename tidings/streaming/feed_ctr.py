"""Live click-through rate of the video feed, corrected as late events reach the log.

Every micro-batch is stored by event day in a folder named after the batch, then the days whose
exposures it can change are counted anew from all stored events.  A day's newest counts replace its
earlier ones.  A replayed batch overwrites its own folders, so restarts neither lose nor double events.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import asof

GROUP = ["hour", "platform", "area"]
EVENT_SCHEMA = "event_id long, user_id long, item_id long, event_type string, event_ts timestamp, platform string, area string"
REPORT_SCHEMA = "hour timestamp, platform string, area string, exposures long, clicked long"
HORIZON_S = 86_400


def hourly_clicks(events: DataFrame, horizon_s: int = HORIZON_S) -> DataFrame:
    """Exposures and clicked exposures by hour, platform and area; a click counts within ``horizon_s`` seconds after an exposure."""
    keys = ["user_id", "item_id"]
    shown = events.where(F.col("event_type") == "expose").dropDuplicates(["event_id"])
    clicks = events.where(F.col("event_type") == "click").select(*keys, F.col("event_ts").alias("click_ts"))
    following = asof.earliest_after(shown, clicks, keys, "event_id", "event_ts", "click_ts", strict=True)
    in_time = F.col("click_ts") <= F.col("event_ts") + F.make_dt_interval(secs=F.lit(horizon_s))
    return shown.join(following, "event_id", "left").groupBy(F.date_trunc("hour", "event_ts").alias("hour"), "platform", "area").agg(
        F.count(F.lit(1)).alias("exposures"), F.count_if(in_time).alias("clicked")
    )


@dataclass
class FeedReport:
    """Stored events and hourly counts below ``root``."""

    spark: SparkSession
    root: str

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Stores a micro-batch and counts again the days that it touches."""
        names = [field.split(" ")[0] for field in EVENT_SCHEMA.split(", ")]
        day = F.to_date("event_ts").alias("day")
        batch.select(*names, day).distinct().write.mode("overwrite").partitionBy("day").parquet(f"{self.root}/events/batch={batch_id}")
        stored = self.spark.read.schema(f"{EVENT_SCHEMA}, batch long, day date").parquet(f"{self.root}/events").where(F.col("batch") <= batch_id)
        # A click can belong to an exposure of its own day or the day before.
        arrived = stored.where(F.col("batch") == batch_id).select("event_type", "day").distinct()
        shown_on = F.when(F.col("event_type") == "click", F.array("day", F.date_sub("day", 1))).otherwise(F.array("day"))
        days = sorted(r[0] for r in arrived.select(F.explode(shown_on)).distinct().collect())
        clicked_on = sorted({d + dt.timedelta(days=n) for d in days for n in (0, 1)})
        events = stored.where(F.col("day").isin(clicked_on)).where((F.col("event_type") == "click") | F.col("day").isin(days))
        hourly_clicks(events).write.mode("overwrite").parquet(f"{self.root}/report/batch={batch_id}")

    def table(self) -> DataFrame:
        """(hour, platform, area, exposures, clicked, ctr) as of the last batch."""
        rows = self.spark.read.schema(f"{REPORT_SCHEMA}, batch long").parquet(f"{self.root}/report")
        latest = rows.groupBy(*GROUP).agg(F.max_by(F.struct("exposures", "clicked"), "batch").alias("n"))
        return latest.select(*GROUP, "n.exposures", "n.clicked", (F.col("n.clicked") / F.col("n.exposures")).alias("ctr"))


def stream_feed_ctr(events: DataFrame, report: FeedReport, checkpoint: str) -> None:
    """Processes everything available in a stream of events, then stops."""
    query = events.writeStream.foreachBatch(report.update).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()

"""Crawl uploads: reading hour ranges, decoding payloads, tagger text and reject counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import decode_payload, payload_reason

CRAWL_COLUMNS = [
    "url", "batch_hour", "fetched_at", "global_id", "title", "paragraphs", "lang",
    "inlink_url", "breadcrumbs", "site_label", "payload",
]
REASONS = ("decode_failed", "empty_input")


def read_upload_hours(crawl: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows delivered in upload hours start..end (both inclusive), repeated rows kept.

    The filter is on ``batch_hour`` (the upload folder), so it prunes
    partitions of a store laid out by hour and pushes down into Parquet.
    """
    hour = F.col("batch_hour")
    return crawl.where((hour >= F.lit(start)) & (hour <= F.lit(end))).select(*CRAWL_COLUMNS)


def with_decode(crawl: DataFrame) -> DataFrame:
    """Adds ``html`` (decoded text or null) and ``reason`` (null when it decodes)."""
    return crawl.withColumn("html", decode_payload(F.col("payload"))).withColumn(
        "reason", payload_reason(F.col("payload"))
    )


def decode_crawl_payloads(crawl: DataFrame) -> DataFrame:
    """One row per crawl row with the decoded html or the reason it was rejected."""
    return with_decode(crawl).select("url", "batch_hour", "fetched_at", "html", "reason")


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good rows (reason null) and rejected rows, as two outputs."""
    return decoded.where(F.col("reason").isNull()), decoded.where(F.col("reason").isNotNull())


def decodable(crawl: DataFrame) -> DataFrame:
    """Crawl rows whose payload decodes."""
    return crawl.where(decode_payload(F.col("payload")).isNotNull())


def has_text() -> F.Column:
    title, paragraphs = F.col("title"), F.col("paragraphs")
    return title.isNotNull() & (title != "") & paragraphs.isNotNull() & (F.size(paragraphs) > 0)


def crawl_text(crawl: DataFrame) -> DataFrame:
    """Tagger input: title, a tab, then paragraphs joined by single spaces, exactly as stored."""
    text = F.concat(F.col("title"), F.lit("\t"), F.array_join(F.col("paragraphs"), " "))
    return crawl.where(has_text()).select("url", "global_id", text.alias("text"))


def reject_reason(crawl: DataFrame) -> F.Column:
    """'decode_failed', 'empty_input' or null for each crawl row (decode tested first)."""
    reason = payload_reason(F.col("payload"))
    return F.when(reason.isNotNull(), reason).when(~has_text(), F.lit("empty_input"))


def reject_counts(crawl: DataFrame) -> DataFrame:
    """Rows dropped before tagging, counted by reason; both reasons always present."""
    spark = crawl.sparkSession
    counted = (
        crawl.select(reject_reason(crawl).alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    reasons = spark.createDataFrame([(r,) for r in REASONS], "reason string")
    return reasons.join(F.broadcast(counted), "reason", "left").select(
        "reason", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )

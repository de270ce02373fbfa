"""The keyed document store: current versions, recent scans, change detection and keys.

The store keeps one row per URL.  Upserts are plain aggregations: the
newest version per URL wins, which makes an upsert idempotent and
independent of batch order or splitting.  Writing jobs are in
``tidings.plans.store``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import decode_payload, payload_md5

DOC_COLUMNS = ["url", "fetched_at", "global_id", "title", "paragraphs", "lang", "content_md5"]
SOURCE_COLUMNS = ["inlink_url", "breadcrumbs", "site_label"]
TIE_BREAKERS = ["title", "global_id", "lang", "site_label", "inlink_url", "paragraphs", "breadcrumbs"]


def current_versions(crawl: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per URL: the decodable fetch with the greatest (fetched_at, batch_hour, payload).

    ``max_by`` aggregates partially before the shuffle, so a host or URL
    holding a large share of the rows is combined map-side.
    """
    keep = ["fetched_at", "global_id", "title", "paragraphs", "lang", *extra]
    good = crawl.where(decode_payload(F.col("payload")).isNotNull())
    # Newest fetch wins; rows tied on fetch, upload hour and payload are
    # ordered by their other fields so the pick never depends on row order.
    version = F.struct("fetched_at", "batch_hour", "payload", *TIE_BREAKERS)
    row = F.struct(*keep, "payload")
    newest = good.groupBy("url").agg(F.max_by(row, version).alias("v"))
    return newest.select(
        "url",
        *[F.col("v")[c].alias(c) for c in keep],
        payload_md5(F.col("v")["payload"]).alias("content_md5"),
    )


def upsert_docs(crawl: DataFrame) -> DataFrame:
    """The document store folded from all fetches, one row per URL."""
    return current_versions(crawl).select(*DOC_COLUMNS)


def newest_versions(rows: DataFrame, version: str) -> DataFrame:
    """One row per URL: the newest ``fetched_at``, and of equal ones the latest store version.

    So a document that was processed again replaces its earlier row.
    """
    newest = rows.groupBy("url").agg(F.max_by(F.struct(*rows.columns), F.struct("fetched_at", version, "content_md5")).alias("row"))
    return newest.select("row.*")


def in_window(ts: F.Column, as_of: dt.datetime, window: dt.timedelta) -> F.Column:
    """as_of - window < ts <= as_of; a zero window has no lower bound."""
    upper = ts <= F.lit(as_of)
    if window.total_seconds() == 0:
        return upper
    return upper & (ts > F.lit(as_of - window))


def scan_recent_docs(docs: DataFrame, as_of: dt.datetime, window: dt.timedelta) -> DataFrame:
    """Current versions fetched within ``window`` before ``as_of``.

    The filter applies to the current version only, so a URL whose newest
    fetch is after ``as_of`` is not returned even if an older fetch is in
    the window.
    """
    return docs.where(in_window(F.col("fetched_at"), as_of, window))


def changed_docs(crawl: DataFrame, hashes: DataFrame) -> DataFrame:
    """New URLs and URLs whose content hash differs from the stored one.

    One row per distinct kept (url, content_md5) with ``is_new`` and the
    latest fetch of that pair.  The stored hashes are joined by URL with a
    shuffle join (they grow with the store; no broadcast).
    """
    good = crawl.where(decode_payload(F.col("payload")).isNotNull())
    pairs = good.groupBy("url", payload_md5(F.col("payload")).alias("content_md5")).agg(
        F.max("fetched_at").alias("fetched_at")
    )
    stored = hashes.select("url", F.col("content_md5").alias("stored_md5"))
    joined = pairs.join(stored, "url", "left")
    return joined.where(
        F.col("stored_md5").isNull() | (F.col("stored_md5") != F.col("content_md5"))
    ).select(
        "url",
        "content_md5",
        F.col("stored_md5").isNull().alias("is_new"),
        "fetched_at",
    )


def derived_key(url: F.Column) -> F.Column:
    """'dk' + the first 14 hex digits of the URL's MD5."""
    return F.concat(F.lit("dk"), F.substring(F.md5(url), 1, 14))


def map_keys(urls: DataFrame, hashes: DataFrame) -> DataFrame:
    """Document key per distinct URL: the stored key if known, else one derived from the URL."""
    distinct = urls.select("url").distinct()
    stored = hashes.select("url", F.col("doc_key").alias("stored_key"))
    joined = distinct.join(stored, "url", "left")
    return joined.select(
        "url",
        F.coalesce(F.col("stored_key"), derived_key(F.col("url"))).alias("doc_key"),
        F.col("stored_key").isNull().alias("is_new"),
    )

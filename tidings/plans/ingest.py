"""Ingest-side queries: decoding, the document store, rules, enrichment and tagging.

Each ``run_*`` function reads a data folder and returns one named result.
Time parameters default to the newest fetch in the crawl (``as_of``), so
the same call works on any snapshot of the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions import labels
from tidings.functions.text import url_authority
from tidings.operators import enrich, store, terms
from tidings.operators.models import TopicClassifiers
from tidings.session import saved, scratch_folder
from tidings.sources import crawl as crawl_src
from tidings.sources import sinks
from tidings.sources.rules import RuleSet, as_rule_set, load_rules
from tidings.tables import read_table

FRESH_WINDOW = dt.timedelta(seconds=86_400)
FULL_WINDOW = dt.timedelta(days=180)


def crawl_of(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crawl_docs")


def rules_of(spark: SparkSession, root: str) -> RuleSet:
    """The folder's rule files, loaded, materialised and counted once."""
    return as_rule_set(load_rules(read_table(spark, root, "rule_lines")))


def newest_fetch(crawl: DataFrame) -> dt.datetime:
    """The default ``as_of``: the newest fetch time in the crawl (one scalar)."""
    return crawl.agg(F.max("fetched_at")).first()[0]


def hour_span(crawl: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    row = crawl.agg(F.min("batch_hour"), F.max("batch_hour")).first()
    return row[0], row[1]


def source_docs(crawl: DataFrame) -> DataFrame:
    """Current versions with the site evidence that category rules read."""
    return store.current_versions(crawl, extra=("inlink_url", "breadcrumbs", "site_label"))


def topic_classifiers(docs: DataFrame, rules: RuleSet) -> TopicClassifiers:
    """Topic classifiers learned from the documents that the rules put in a category."""
    return TopicClassifiers.fit(terms.article_corpus(docs), enrich.rule_categories(docs, rules).select("url", "category_path"))


def enrich_documents(docs: DataFrame, rules: RuleSet, classifiers: TopicClassifiers | None = None) -> DataFrame:
    """Publisher, rule category, expansion categories and classifier labels of every document.

    ``docs`` is read more than once (for its rule keys and for its text), so pass saved rows.  Without
    ``classifiers``, ``model_categories`` is an empty array.
    """
    found = docs.select("url", "title", "paragraphs").join(enrich.apply_rules(docs, rules), "url")
    out = enrich.expand_categories(found, rules).drop("title", "paragraphs")
    none = F.array().cast("array<string>")
    if classifiers is None:
        return out.withColumn("model_categories", none)
    return out.join(classifiers.labels(terms.article_corpus(docs)), "url", "left").withColumn("model_categories", F.coalesce("model_categories", none))


def run_decode_crawl_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Decoded crawl rows; good and rejected ones are written as two tables."""
    good, rejected = crawl_src.split_decoded(crawl_src.decode_crawl_payloads(crawl_of(spark, root)))
    return saved(good, "decoded").unionByName(saved(rejected, "rejected"))


def run_read_upload_hours(spark: SparkSession, root: str) -> DataFrame:
    crawl = crawl_of(spark, root)
    start, end = hour_span(crawl)
    return crawl_src.read_upload_hours(crawl, start, end)


def route_of(reason: F.Column) -> F.Column:
    """'good' for rows that decoded, else the reject reason."""
    return F.coalesce(reason, F.lit("good"))


def run_write_routed_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Decoded crawl rows written as one folder per route, then read back."""
    out = scratch_folder(spark, "routed")
    decoded = crawl_src.decode_crawl_payloads(crawl_of(spark, root))
    sinks.write_routed_outputs(decoded.select("url", "batch_hour", "reason"), route_of(F.col("reason")), out)
    return spark.read.parquet(out).select("route", "url", "batch_hour")


def run_crawl_text(spark: SparkSession, root: str) -> DataFrame:
    return crawl_src.crawl_text(crawl_of(spark, root))


def run_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    return crawl_src.reject_counts(crawl_of(spark, root))


def run_upsert_docs(spark: SparkSession, root: str) -> DataFrame:
    """The document store folded from all fetches, written as a new version, and then the hashes that follow from it."""
    out, version = scratch_folder(spark, "documents"), f"{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S}"
    docs = sinks.replace_snapshot(store.upsert_docs(crawl_of(spark, root)), f"{out}/documents", version)
    sinks.replace_snapshot(docs.select("url", "content_md5"), f"{out}/hashes", version)
    return docs


def run_scan_recent_docs(spark: SparkSession, root: str) -> DataFrame:
    crawl = crawl_of(spark, root)
    docs = store.upsert_docs(crawl)
    recent = store.scan_recent_docs(docs, newest_fetch(crawl), FRESH_WINDOW)
    return recent.select("url", "fetched_at", "global_id", "title", "paragraphs", "lang")


def run_changed_docs(spark: SparkSession, root: str) -> DataFrame:
    return store.changed_docs(crawl_of(spark, root), read_table(spark, root, "content_hashes"))


def run_map_keys(spark: SparkSession, root: str) -> DataFrame:
    return store.map_keys(crawl_of(spark, root), read_table(spark, root, "content_hashes"))


def run_load_rules(spark: SparkSession, root: str) -> DataFrame:
    return load_rules(read_table(spark, root, "rule_lines"))


def run_publisher_by_domain(spark: SparkSession, root: str) -> DataFrame:
    return enrich.publisher_by_domain(crawl_of(spark, root), rules_of(spark, root))


def run_publisher_by_prefix(spark: SparkSession, root: str) -> DataFrame:
    return enrich.publisher_by_prefix(crawl_of(spark, root), rules_of(spark, root))


def run_convert_crawl_docs(spark: SparkSession, root: str) -> DataFrame:
    return enrich.convert_crawl_docs(crawl_src.decodable(crawl_of(spark, root)), rules_of(spark, root))


def run_category_by_inlink(spark: SparkSession, root: str) -> DataFrame:
    return enrich.category_by_inlink(source_docs(crawl_of(spark, root)), rules_of(spark, root))


def run_category_by_site_label(spark: SparkSession, root: str) -> DataFrame:
    return enrich.category_by_site_label(source_docs(crawl_of(spark, root)), rules_of(spark, root))


def run_category_by_breadcrumb(spark: SparkSession, root: str) -> DataFrame:
    return enrich.category_by_breadcrumb(source_docs(crawl_of(spark, root)), rules_of(spark, root))


def run_category_by_url_prefix(spark: SparkSession, root: str) -> DataFrame:
    return enrich.category_by_url_prefix(crawl_of(spark, root), rules_of(spark, root))


def run_expand_categories(spark: SparkSession, root: str) -> DataFrame:
    docs = saved(source_docs(crawl_of(spark, root)), "current-documents")
    enriched = enrich_documents(docs, rules_of(spark, root))
    return enriched.where(F.col("category_path").isNotNull()).select("url", "extra_categories")


def run_enrich_documents(spark: SparkSession, root: str) -> DataFrame:
    docs = saved(source_docs(crawl_of(spark, root)), "current-documents")
    rules = rules_of(spark, root)
    enriched = enrich_documents(docs, rules, topic_classifiers(docs, rules))
    return enriched.select("url", "category_path", "category_origin", "extra_categories", "model_categories")


def run_crawler_host_report(spark: SparkSession, root: str) -> DataFrame:
    """URLs per host uploaded and parsed on the newest day of uploads."""
    crawl = crawl_of(spark, root)
    last_hour = crawl.agg(F.max("batch_hour")).first()[0]
    start = dt.datetime(last_hour.year, last_hour.month, last_hour.day, tzinfo=last_hour.tzinfo)
    return crawler_host_report(crawl, start, start + dt.timedelta(days=1))


def crawler_host_report(crawl: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """(host, uploaded, parsed) for batch hours in [start, end); host as written, port kept."""
    period = crawl.where((F.col("batch_hour") >= F.lit(start)) & (F.col("batch_hour") < F.lit(end)))
    decoded = period.select(url_authority(F.col("url")).alias("host"), crawl_src.decode_payload(F.col("payload")).alias("html"))
    return decoded.groupBy("host").agg(
        F.count(F.lit(1)).alias("uploaded"),
        F.count("html").alias("parsed"),
    )


def parse_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        "global_id",
        labels.parse_scored_labels(F.col("category_pred")).alias("categories"),
        labels.parse_scored_labels(F.col("tag_pred")).alias("tags"),
    )


def run_parse_scored_labels(spark: SparkSession, root: str) -> DataFrame:
    return parse_predictions(read_table(spark, root, "tag_predictions"))


def run_select_categories(spark: SparkSession, root: str) -> DataFrame:
    parsed = parse_predictions(read_table(spark, root, "tag_predictions"))
    return parsed.select("global_id", labels.select_categories(F.col("categories")).alias("categories"))


def titles_by_global_id(docs: DataFrame) -> DataFrame:
    """(global_id, title) of the current version; the greatest url wins when several share an id."""
    return (
        docs.where(F.col("global_id").isNotNull())
        .groupBy("global_id")
        .agg(F.max_by("title", "url").alias("title"))
    )


def selected_tags(predictions: DataFrame, docs: DataFrame) -> DataFrame:
    parsed = parse_predictions(predictions)
    titled = parsed.join(titles_by_global_id(docs), "global_id", "left")
    return titled.select(
        "global_id", labels.select_tags(F.col("tags"), F.coalesce("title", F.lit(""))).alias("tags")
    )


def run_select_tags(spark: SparkSession, root: str) -> DataFrame:
    docs = store.upsert_docs(crawl_of(spark, root))
    return selected_tags(read_table(spark, root, "tag_predictions"), docs)


def tag_crawl_documents(crawl: DataFrame, predictions: DataFrame) -> DataFrame:
    """Tag output lines: global_id, trimmed categories and tags, one row per distinct triple."""
    kept = crawl.where(
        crawl_src.decode_payload(F.col("payload")).isNotNull()
        & F.col("global_id").isNotNull()
        & crawl_src.has_text()
    ).select("global_id", "title")
    parsed = parse_predictions(predictions)
    tagged = kept.join(parsed, "global_id").select(
        "global_id",
        labels.select_categories(F.col("categories")).alias("categories"),
        labels.select_tags(F.col("tags"), F.col("title")).alias("tags"),
    )
    return tagged.distinct()


def run_tag_crawl_documents(spark: SparkSession, root: str) -> DataFrame:
    """Tag output of the crawl; how many rows were dropped, and why, is written beside it."""
    saved(crawl_src.reject_counts(crawl_of(spark, root)), "dropped-before-tagging")
    return tag_crawl_documents(crawl_of(spark, root), read_table(spark, root, "tag_predictions"))

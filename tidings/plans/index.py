"""Index build: enriched, tagged documents -> feature index, detail tables, snapshots.

``index_documents`` gathers everything a posting needs (publisher, rule
categories, expansion categories, selected tags).  The full build indexes
the last 180 days; the fresh build indexes the last 86,400 seconds and
merges them over the last full snapshot, fresh versions winning.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import enrich, models, serving, store
from tidings.plans.corpus import CorpusIndex, duplicate_clusters, frozen_forward, related_to_full
from tidings.plans.ingest import (
    FRESH_WINDOW,
    FULL_WINDOW,
    crawl_of,
    enrich_documents,
    newest_fetch,
    rules_of,
    selected_tags,
    source_docs,
)
from tidings.plans.models import EMBEDDING_DIM, SEED, TOPICS
from tidings.plans.side import merge_side_results
from tidings.session import scratch_folder
from tidings.sources import sinks
from tidings.tables import read_table

FULL_LAG = dt.timedelta(days=1)


def doc_tags(predictions: DataFrame, store_docs: DataFrame) -> DataFrame:
    """(global_id, tags): selected tags of every prediction row for that id, together."""
    tagged = selected_tags(predictions, store_docs)
    return tagged.groupBy("global_id").agg(F.flatten(F.collect_list("tags")).alias("tags"))


def index_documents(docs: DataFrame, store_docs: DataFrame, rules: DataFrame, predictions: DataFrame) -> DataFrame:
    """Documents with publisher, category_path, extra_categories and tags."""
    found = enrich_documents(docs, rules).select("url", "publisher", "publisher_level", "category_path", "extra_categories")
    return docs.join(found, "url", "left").join(doc_tags(predictions, store_docs), "global_id", "left")


class IndexInputs:
    """The store, rules and predictions of one data folder, loaded once."""

    def __init__(self, spark: SparkSession, root: str, store_docs: DataFrame | None = None):
        """``store_docs`` replaces the store folded from the crawl (e.g. a ``DocumentStore``'s documents)."""
        self.spark = spark
        self.root = root
        self.crawl = crawl_of(spark, root)
        self.rules = rules_of(spark, root)
        self.predictions = read_table(spark, root, "tag_predictions")
        self.hashes = read_table(spark, root, "content_hashes")
        source = [*store.DOC_COLUMNS, *store.SOURCE_COLUMNS]
        docs = store_docs.select(*source) if store_docs is not None else source_docs(self.crawl)
        self.store = docs.checkpoint()
        self.as_of = newest_fetch(self.crawl)

    def window(self, as_of: dt.datetime, window: dt.timedelta) -> DataFrame:
        return store.scan_recent_docs(self.store, as_of, window)

    @cached_property
    def all_enriched(self) -> DataFrame:
        """Every stored document, enriched once; windows are filters on this table."""
        return index_documents(self.store, self.store, self.rules, self.predictions).checkpoint()

    def enriched(self, docs: DataFrame) -> DataFrame:
        """The enriched rows of ``docs`` (a window of the store)."""
        return self.all_enriched.join(docs.select("url"), "url", "left_semi")

    def postings(self, docs: DataFrame, min_list: int = serving.MIN_LIST) -> DataFrame:
        keys = serving.feature_keys(docs)
        return serving.drop_short_lists(keys, min_list) if min_list > 1 else keys


def run_feature_index(spark: SparkSession, root: str) -> DataFrame:
    inputs = IndexInputs(spark, root)
    return serving.feature_index(inputs.enriched(inputs.store), inputs.rules, inputs.as_of)


def run_score_by_rules(spark: SparkSession, root: str) -> DataFrame:
    inputs = IndexInputs(spark, root)
    docs = inputs.enriched(inputs.store)
    return serving.score_by_rules(inputs.postings(docs), docs, inputs.rules, inputs.as_of)


def run_score_by_freshness(spark: SparkSession, root: str) -> DataFrame:
    inputs = IndexInputs(spark, root)
    docs = inputs.enriched(inputs.store)
    return serving.score_by_freshness(inputs.postings(docs), docs, inputs.as_of)


def fresh_merge(inputs: IndexInputs, as_of: dt.datetime, full_as_of: dt.datetime, full: DataFrame | None = None) -> DataFrame:
    """Fresh postings merged over ``full``, the feature index as published at ``full_as_of``; it is worked out if not given."""
    if full is None:
        full = serving.feature_index(inputs.enriched(inputs.window(full_as_of, FULL_WINDOW)), inputs.rules, full_as_of)
    fresh_docs = inputs.enriched(inputs.window(as_of, FRESH_WINDOW))
    fresh = serving.score_by_rules(inputs.postings(fresh_docs, 1), fresh_docs, inputs.rules, as_of)
    return serving.merge_full_and_fresh(full, fresh, fresh_docs)


def run_merge_full_and_fresh(spark: SparkSession, root: str) -> DataFrame:
    inputs = IndexInputs(spark, root)
    return fresh_merge(inputs, inputs.as_of, inputs.as_of - FULL_LAG)


def run_detail_tables(spark: SparkSession, root: str) -> DataFrame:
    """The detail table; it and the table of each document's features are written sorted by url."""
    inputs = IndexInputs(spark, root)
    docs = inputs.enriched(inputs.window(inputs.as_of, FULL_WINDOW))
    detail = serving.detail_table(docs, store.map_keys(docs, inputs.hashes))
    features = serving.features_table(docs, serving.feature_index(docs, inputs.rules, inputs.as_of))
    out, version = scratch_folder(spark, "detail"), inputs.as_of.strftime("%Y%m%d%H%M%S")
    sinks.publish_snapshot(spark, {"detail": (detail, ["url"]), "features": (features, ["url"])}, out, version, ["detail"])
    return spark.read.parquet(f"{out}/tables/{version}/detail")


def run_index_stats(spark: SparkSession, root: str) -> DataFrame:
    inputs = IndexInputs(spark, root)
    return serving.index_stats(serving.feature_index(inputs.enriched(inputs.store), inputs.rules, inputs.as_of))


def build_full_index(inputs: IndexInputs, as_of: dt.datetime, out: str, version: str) -> DataFrame:
    """Builds and publishes the full snapshot; returns the feature index read back.

    Detail, features, forward index, side results (related lists, clusters, topics and vectors of every document) and index
    statistics are written under the same version, and the manifest only after all of them.
    """
    docs = inputs.enriched(inputs.window(as_of, FULL_WINDOW))
    index = serving.feature_index(docs, inputs.rules, as_of)
    index = index.checkpoint()
    keys = store.map_keys(docs, inputs.hashes)
    corpus = CorpusIndex(docs.select(*store.DOC_COLUMNS))
    models_out = scratch_folder(inputs.spark, "index-models")
    topics = models.doc_topics(corpus.corpus, TOPICS, SEED, f"{models_out}/topics")
    vectors = models.doc_embeddings(corpus.corpus, EMBEDDING_DIM, SEED, f"{models_out}/words")
    clusters = duplicate_clusters(corpus.related)
    tables = {
        "feature_index": (index, ["feature", "rank"]),
        "detail": (serving.detail_table(docs, keys), ["url"]),
        "features": (serving.features_table(docs, index), ["url"]),
        "forward_index": (corpus.forward.select("url", "term", "tf", "weight"), ["url", "term"]),
        "side_results": (merge_side_results(docs, corpus.weights, corpus.reranked, clusters, topics, vectors), ["url"]),
        "index_stats": (serving.index_stats(index), ["feature_type"]),
    }
    published = sinks.publish_snapshot(inputs.spark, tables, out, version, list(tables))
    if not published.first()["published"]:
        raise sinks.PublishFailed(f"full index {version} was not published")
    return inputs.spark.read.parquet(f"{out}/tables/{version}/feature_index")


def run_build_full_index(spark: SparkSession, root: str) -> DataFrame:
    inputs = IndexInputs(spark, root)
    out = scratch_folder(spark, "full-index")
    return build_full_index(inputs, inputs.as_of, out, inputs.as_of.strftime("%Y%m%d%H%M%S"))


def published_index(spark: SparkSession, out: str) -> DataFrame | None:
    """The feature index of the newest full snapshot below ``out``, if one was published."""
    version = sinks.current_version(spark, out)
    return spark.read.parquet(f"{out}/tables/{version}/feature_index") if version else None


def build_fresh_index(
    inputs: IndexInputs, as_of: dt.datetime, full_as_of: dt.datetime, out: str, version: str, full_index: DataFrame | None = None
) -> DataFrame:
    """Fresh postings merged over the full snapshot, plus detail, features, terms and related lists of the fresh documents.

    ``full_index`` is the feature index published at ``full_as_of``; without it, the full index is worked out again.
    An index without postings is returned but not published: readers keep the version before.
    """
    merged = fresh_merge(inputs, as_of, full_as_of, full_index).checkpoint()
    fresh_docs = inputs.enriched(inputs.window(as_of, FRESH_WINDOW))
    keys = store.map_keys(fresh_docs, inputs.hashes)
    full = CorpusIndex(inputs.window(full_as_of, FULL_WINDOW).select(*store.DOC_COLUMNS))
    forward = frozen_forward(full, fresh_docs).checkpoint()
    tables = {
        "feature_index": (merged.select("feature", "url", "score", "rank"), ["feature", "rank"]),
        "detail": (serving.detail_table(fresh_docs, keys), ["url"]),
        "features": (serving.features_table(fresh_docs, merged.where(F.col("source") == "fresh")), ["url"]),
        "forward_index": (forward.select("url", "term", "tf", "weight"), ["url", "term"]),
        "related": (related_to_full(full, forward), ["url", "rank"]),
    }
    sinks.publish_snapshot(inputs.spark, tables, out, version, ["feature_index"])
    return inputs.spark.read.parquet(f"{out}/tables/{version}/feature_index")


def run_build_fresh_index(spark: SparkSession, root: str) -> DataFrame:
    inputs = IndexInputs(spark, root)
    out = scratch_folder(spark, "fresh-index")
    return build_fresh_index(inputs, inputs.as_of, inputs.as_of - FULL_LAG, out, inputs.as_of.strftime("%Y%m%d%H%M%S"))


def run_publish_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Publishes feature index, detail, forward index and related lists as one version."""
    inputs = IndexInputs(spark, root)
    docs = inputs.enriched(inputs.window(inputs.as_of, FULL_WINDOW))
    index = serving.feature_index(docs, inputs.rules, inputs.as_of)
    keys = store.map_keys(docs, inputs.hashes)
    corpus = CorpusIndex(docs.select(*store.DOC_COLUMNS))
    tables = {
        "feature_index": (index, ["feature", "rank"]),
        "detail": (serving.detail_table(docs, keys), ["url"]),
        "forward_index": (corpus.forward.select("url", "term", "tf", "weight"), ["url", "term"]),
        "related": (corpus.reranked.select("url", "rank", "related_url", "score"), ["url", "rank"]),
    }
    out = scratch_folder(spark, "snapshot")
    return sinks.publish_snapshot(spark, tables, out, inputs.as_of.strftime("%Y%m%d%H%M%S"), list(tables))

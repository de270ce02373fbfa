"""The crawl feed as a stream into the document, key and hash tables.

Each micro-batch is diffed against the hashes stored before the stream, enriched,
and committed to the ``DocumentStore`` (documents, then keys, then
hashes, then a manifest entry holding the batch id).  A batch replayed
after a failure finds its id in the manifest and changes nothing, so the
sink is idempotent and a restart from the checkpoint neither loses nor
doubles documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.operators.models import TopicClassifiers
from tidings.plans.store import STORE_COLUMNS, DocumentStore, ingest_rows
from tidings.sources.crawl import CRAWL_COLUMNS
from tidings.sources.rules import RuleSet

CRAWL_SCHEMA = (
    "url string, batch_hour timestamp, fetched_at timestamp, global_id string, title string, "
    "paragraphs array<string>, lang string, inlink_url string, breadcrumbs array<string>, "
    "site_label string, payload string"
)


def read_upload_feed(spark: SparkSession, folder: str, files_per_batch: int = 24) -> DataFrame:
    """A stream over a folder of crawl upload files, oldest files first."""
    return (
        spark.readStream.schema(CRAWL_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(folder)
        .select(*CRAWL_COLUMNS)
    )


def stream_documents(feed: DataFrame, doc_store: DocumentStore, rules: RuleSet, checkpoint: str, classifiers: TopicClassifiers | None = None) -> None:
    """Processes everything available in ``feed`` into ``doc_store``, then stops."""

    def commit(batch: DataFrame, batch_id: int) -> None:
        if batch_id in doc_store.committed_batches():
            return
        ingest_rows(doc_store, batch, rules, batch_id, classifiers)

    query = (
        feed.writeStream.foreachBatch(commit)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def store_table(doc_store: DocumentStore) -> DataFrame:
    """The document store as one row per url with its key."""
    docs = doc_store.docs()
    keys = doc_store.keys()
    return docs.drop("doc_key").join(keys, "url", "left").select(*STORE_COLUMNS)

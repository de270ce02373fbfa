"""Reports for editors: trends without coverage, how stories spread, which rules are in use, related videos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import enrich, store, terms, trending, videos
from tidings.plans.corpus import corpus_index, story_clusters
from tidings.plans.ingest import crawl_of, newest_fetch, rules_of, source_docs
from tidings.session import saved, scratch_folder
from tidings.sources import crawl as crawl_src
from tidings.sources import sinks
from tidings.tables import read_table


def run_load_hot_lists(spark: SparkSession, root: str) -> DataFrame:
    """Replaces the snapshot of trending lists by the last download of each."""
    lines = read_table(spark, root, "hot_list_lines")
    as_of = lines.agg(F.max("snapshot_at")).first()[0]
    return sinks.replace_snapshot(trending.current_lists(lines, as_of), scratch_folder(spark, "hot-lists"), f"{as_of:%Y%m%d%H%M%S}")


def run_hot_list_articles(spark: SparkSession, root: str) -> DataFrame:
    """Every entry of the current trending lists with the articles that mention it."""
    crawl = crawl_of(spark, root)
    docs = saved(store.upsert_docs(crawl), "current-documents")
    lists = saved(trending.current_lists(read_table(spark, root, "hot_list_lines"), newest_fetch(crawl)), "current-lists")
    return trending.entry_articles(lists, docs, saved(terms.article_corpus(docs), "corpus"))


def story_coverage(clusters: DataFrame, crawl: DataFrame, publishers: DataFrame) -> DataFrame:
    """One row per story: who had it first, who else carried it, and how long it spread.

    An article was first seen at its earliest decodable fetch; later fetches change nothing.
    """
    seen = crawl_src.decodable(crawl).groupBy("url").agg(F.min("fetched_at").alias("seen"))
    members = clusters.select("url", "cluster_id").join(seen, "url").join(publishers, "url", "left")
    stories = members.groupBy("cluster_id").agg(
        F.min_by(F.struct("url", "publisher"), F.struct("seen", "url")).alias("lead"),
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
        F.count(F.lit(1)).alias("n_articles"),
        F.sort_array(F.collect_set("publisher")).alias("names"),
    )
    return stories.select(
        "cluster_id", F.col("lead.url").alias("lead_url"), F.col("lead.publisher").alias("lead_publisher"), "first_seen", "last_seen",
        "n_articles", F.size("names").cast("long").alias("n_publishers"),
        F.filter("names", lambda name: ~name.eqNullSafe(F.col("lead.publisher"))).alias("other_publishers"),
    )


def run_story_coverage(spark: SparkSession, root: str) -> DataFrame:
    clusters = saved(story_clusters(corpus_index(spark, root).cosines), "stories")
    return story_coverage(clusters, crawl_of(spark, root), enrich.publisher(clusters, rules_of(spark, root)).select("url", "publisher"))


def run_rule_usage(spark: SparkSession, root: str) -> DataFrame:
    """How many stored articles each publisher and category rule matches, and how many it decides."""
    return enrich.rule_usage(source_docs(crawl_of(spark, root)), rules_of(spark, root))


def run_related_videos(spark: SparkSession, root: str) -> DataFrame:
    """For each video, the ten most often clicked by the same viewers within half an hour."""
    return videos.related_videos(read_table(spark, root, "session_log"))

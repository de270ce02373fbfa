"""Corpus analysis over the document store: term indexes, related articles, clusters.

``CorpusIndex`` builds the shared pieces once per run (current documents,
tokens, IDF, forward index, norms) and keeps the forward index persisted,
since every similarity step reads it.  The ``run_*`` functions read a data
folder and return one named result each.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import graph, similarity, store, terms
from tidings.session import saved
from tidings.tables import read_table

CLUSTER_LEVELS = (0.95, 0.9)
STORY_THRESHOLD = 0.8


class CorpusIndex:
    """TF-IDF view of a set of documents (columns of ``store.upsert_docs``)."""

    def __init__(self, docs: DataFrame):
        self.docs = docs

    @cached_property
    def corpus(self) -> DataFrame:
        return terms.article_corpus(self.docs)

    @cached_property
    def annotated(self) -> DataFrame:
        return saved(terms.annotate_terms(self.corpus), "term-counts")

    @cached_property
    def n_docs(self) -> int:
        return terms.corpus_size(self.corpus)

    @cached_property
    def idf(self) -> DataFrame:
        return terms.term_idf(self.annotated, self.n_docs)

    @cached_property
    def forward(self) -> DataFrame:
        return saved(terms.forward_index(self.annotated, self.idf), "forward-index")

    @cached_property
    def weights(self) -> DataFrame:
        return terms.doc_weights(self.forward)

    @cached_property
    def pairs(self) -> DataFrame:
        return similarity.candidate_pairs(self.forward)

    @cached_property
    def cosines(self) -> DataFrame:
        # Millions of pairs travel as numbers, not as urls.
        pairs = similarity.candidate_pairs(self.forward, key="doc")
        return saved(similarity.pair_cosine(pairs, self.forward, terms.doc_weights(self.forward, "doc"), key="doc"), "cosines")

    @cached_property
    def related(self) -> DataFrame:
        return similarity.related_docs(self.cosines)

    @cached_property
    def reranked(self) -> DataFrame:
        return similarity.rerank_related(self.related)


def frozen_forward(full: CorpusIndex, docs: DataFrame) -> DataFrame:
    """Forward index of new documents with the IDF of the full corpus; terms that it doesn't know are dropped."""
    counted = terms.annotate_terms(terms.article_corpus(docs))
    return counted.join(full.idf.select("term", "idf", "df"), "term").select(
        "url", "term", "tf", (F.col("tf") * F.col("idf")).alias("weight"), "df"
    )


def related_to_full(full: CorpusIndex, forward: DataFrame) -> DataFrame:
    """Related lists of new documents (their ``frozen_forward``) among the documents of the full corpus.

    Which terms find candidates depends on their document frequency in the full corpus.
    """
    pairs = similarity.candidate_pairs_between(forward, full.forward)
    cosines = similarity.cosine_between(pairs, forward, full.forward)
    return similarity.rerank_related(similarity.related_docs(cosines)).select("url", "rank", "related_url", "score")


def store_docs(spark: SparkSession, root: str) -> DataFrame:
    return store.upsert_docs(read_table(spark, root, "crawl_docs"))


def corpus_index(spark: SparkSession, root: str) -> CorpusIndex:
    return CorpusIndex(store_docs(spark, root))


def run_article_corpus(spark: SparkSession, root: str) -> DataFrame:
    return corpus_index(spark, root).corpus


def run_annotate_terms(spark: SparkSession, root: str) -> DataFrame:
    return corpus_index(spark, root).annotated.select("url", "term", "tf", "n_tokens")


def run_term_idf(spark: SparkSession, root: str) -> DataFrame:
    return corpus_index(spark, root).idf


def run_forward_index(spark: SparkSession, root: str) -> DataFrame:
    return corpus_index(spark, root).forward.select("url", "term", "tf", "weight")


def run_inverted_index(spark: SparkSession, root: str) -> DataFrame:
    return terms.inverted_index(corpus_index(spark, root).forward)


def run_doc_weights(spark: SparkSession, root: str) -> DataFrame:
    return corpus_index(spark, root).weights


def run_candidate_pairs(spark: SparkSession, root: str) -> DataFrame:
    return corpus_index(spark, root).pairs


def run_pair_cosine(spark: SparkSession, root: str) -> DataFrame:
    return corpus_index(spark, root).cosines


def run_related_docs(spark: SparkSession, root: str) -> DataFrame:
    return corpus_index(spark, root).related


def run_rerank_related(spark: SparkSession, root: str) -> DataFrame:
    return corpus_index(spark, root).reranked


def run_related_articles(spark: SparkSession, root: str) -> DataFrame:
    """For each article, up to ten related articles with near copies moved to the end."""
    return corpus_index(spark, root).reranked.select("url", "rank", "related_url", "score")


def run_similarity_edges(spark: SparkSession, root: str) -> DataFrame:
    return similarity.similarity_edges(corpus_index(spark, root).related, CLUSTER_LEVELS)


def run_pack_related(spark: SparkSession, root: str) -> DataFrame:
    return similarity.pack_related(corpus_index(spark, root).reranked)


def duplicate_clusters(related: DataFrame, levels: tuple[float, ...] = CLUSTER_LEVELS) -> DataFrame:
    """Connected components of the related-list edges above each level, all levels solved together."""
    edges = similarity.similarity_edges(related, levels)
    comps = graph.connected_components(edges, "url", "related_url", groups=["threshold"])
    return comps.select(
        "threshold",
        F.col("node").alias("url"),
        F.col("component").alias("cluster_id"),
        F.col("component_size").cast("bigint").alias("cluster_size"),
    )


def story_clusters(cosines: DataFrame, threshold: float = STORY_THRESHOLD) -> DataFrame:
    """Stories: connected components of candidate pairs with cosine strictly above ``threshold``."""
    comps = graph.connected_components(cosines.where(F.col("cosine") > threshold), "url", "candidate_url")
    return comps.select(
        F.col("node").alias("url"),
        F.col("component").alias("cluster_id"),
        F.col("component_size").cast("bigint").alias("cluster_size"),
    )


def run_near_duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy clusters at both levels, written as one table for each."""
    clusters = duplicate_clusters(corpus_index(spark, root).related).checkpoint()
    strict, loose = (saved(clusters.where(F.col("threshold") == level), f"clusters-{level}") for level in CLUSTER_LEVELS)
    return strict.unionByName(loose)


def run_story_clusters(spark: SparkSession, root: str) -> DataFrame:
    return story_clusters(corpus_index(spark, root).cosines)

"""Trends over the corpus: hot terms of the last days, and keyword relations.

Both definitions are our own (the source only names them): a hot term is
one whose share of recent documents most exceeds its share of the
baseline period; keyword relations come from TextRank keywords per
document and the topic mixtures of the documents they lead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.operators.ranking import top_k_per_group

RECENT = dt.timedelta(days=5)
BASELINE = dt.timedelta(days=30)
TOP_TERMS = 100
TOP_DOCS = 10
MIN_RECENT = 10


TEXTRANK_ROUNDS = 10
DAMPING = 0.85
KEYWORDS = 10
SCORE_DECIMALS = 9

#: Documents whose word graphs a task holds at the same time.
DOCS_AT_ONCE = 500


def _ranked_words(rows: pa.RecordBatch, rounds: int, top: int) -> pa.RecordBatch:
    """The ``top`` TextRank words of each row, whose graphs are worked out side by side."""
    doc = pc.list_parent_indices(rows["tokens"]).to_numpy()
    coded = pc.list_flatten(rows["tokens"]).dictionary_encode()
    words = coded.dictionary.take(pc.sort_indices(coded.dictionary))
    place = pc.index_in(coded.dictionary, value_set=words).to_numpy()[coded.indices.to_numpy()]
    nodes, node = np.unique(doc * np.int64(max(1, len(words))) + place, return_inverse=True)
    linked = np.flatnonzero((doc[1:] == doc[:-1]) & (node[1:] != node[:-1]))
    sender, receiver = np.concatenate([node[linked], node[linked + 1]]), np.concatenate([node[linked + 1], node[linked]])
    links = np.bincount(sender, minlength=len(nodes))
    score = np.ones(len(nodes))
    for _ in range(rounds):
        score = 1 - DAMPING + DAMPING * np.bincount(receiver, (score / np.maximum(links, 1))[sender], len(nodes))
    nodes, score = nodes[links > 0], score[links > 0]
    doc, place = np.divmod(nodes, max(1, len(words)))
    order = np.lexsort((place, -np.round(score, SCORE_DECIMALS), doc))
    # ``doc`` ascends, so a word's rank is its distance from the first one of its document.
    rank = np.arange(len(doc)) - np.searchsorted(doc, doc) + 1
    order, rank = order[rank <= top], rank[rank <= top]
    columns = [rows["url"].take(pa.array(doc[order])), words.take(pa.array(place[order])), pa.array(score[order]), pa.array(rank, pa.int32())]
    return pa.RecordBatch.from_arrays(columns, names=["url", "keyword", "score", "kw_rank"])


def textrank_keywords(corpus: DataFrame, rounds: int = TEXTRANK_ROUNDS, top: int = KEYWORDS) -> DataFrame:
    """(url, keyword, score, kw_rank): each document's ``top`` TextRank words.

    The graph links adjacent distinct tokens of a document (weights count
    the adjacencies); PageRank runs a fixed number of rounds.  A document's
    graph never leaves its task.  Scores that differ only by rounding are
    equal, and equal ones go by word.
    """

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS_AT_ONCE):
                yield _ranked_words(batch.slice(start, DOCS_AT_ONCE), rounds, top)

    return corpus.select("url", "tokens").mapInArrow(rank, "url string, keyword string, score double, kw_rank int")


def keyword_relations(keywords: DataFrame, topics: DataFrame) -> DataFrame:
    """(keyword_a, keyword_b, co_docs, topic_overlap, strength) for keywords leading the same documents.

    co_docs counts documents where both are keywords; topic_overlap is the
    cosine of the two keywords' mean topic mixtures; strength is
    co_docs * (1 + topic_overlap) / 2.  Pairs come only from within one
    document's keyword list, so each document adds a bounded number.
    """
    a = keywords.select("url", F.col("keyword").alias("keyword_a"))
    b = keywords.select("url", F.col("keyword").alias("keyword_b"))
    co = a.join(b, "url").where(F.col("keyword_a") < F.col("keyword_b")).groupBy("keyword_a", "keyword_b").agg(
        F.count(F.lit(1)).alias("co_docs")
    )
    mix = keywords.select("url", "keyword").join(topics, "url").select("keyword", F.posexplode("topics").alias("k", "p"))
    means = mix.groupBy("keyword", "k").agg(F.avg("p").alias("p"))
    # One row with all topics for each keyword, so that a pair never becomes a row for each topic.
    profile = means.groupBy("keyword").agg(F.sort_array(F.collect_list(F.struct("k", "p")))["p"].alias("mix"))
    out = co
    for side in ("a", "b"):
        out = out.join(profile.select(F.col("keyword").alias(f"keyword_{side}"), F.col("mix").alias(side)), f"keyword_{side}", "left")

    def dot(x: str, y: str) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)

    out = out.withColumn("topic_overlap", F.try_divide(dot("a", "b"), F.sqrt(dot("a", "a")) * F.sqrt(dot("b", "b"))))
    strength = F.col("co_docs") * (1 + F.coalesce("topic_overlap", F.lit(0.0))) / 2
    return out.select("keyword_a", "keyword_b", "co_docs", "topic_overlap", strength.alias("strength"))


def hot_spots(
    doc_times: DataFrame,
    doc_terms: DataFrame,
    forward: DataFrame,
    as_of: dt.datetime,
    top_terms: int = TOP_TERMS,
    top_docs: int = TOP_DOCS,
    min_recent: int = MIN_RECENT,
) -> DataFrame:
    """(term, term_rank, rate, url, doc_rank) for the ``top_terms`` hottest terms.

    rate = ((r + 1) / (|R| + 1)) / ((b + 1) / (|B| + 1)) with r and b the
    numbers of recent and baseline documents containing the term.
    """
    recent_start = as_of - RECENT
    base_start = recent_start - BASELINE
    t = F.col("fetched_at")
    period = doc_times.select(
        "url",
        ((t > F.lit(recent_start)) & (t <= F.lit(as_of))).alias("in_r"),
        ((t > F.lit(base_start)) & (t <= F.lit(recent_start))).alias("in_b"),
    )
    sizes = period.agg(F.count_if("in_r").alias("nr"), F.count_if("in_b").alias("nb")).first()
    n_r, n_b = int(sizes["nr"]), int(sizes["nb"])
    per_term = doc_terms.select("url", "term").join(period, "url").groupBy("term").agg(
        F.count_if("in_r").alias("r"), F.count_if("in_b").alias("b")
    )
    rate = ((F.col("r") + 1) / F.lit(n_r + 1)) / ((F.col("b") + 1) / F.lit(n_b + 1))
    # A global top-k: each partition keeps its best, then one small merge.
    hot = (
        per_term.where(F.col("r") >= min_recent)
        .withColumn("rate", rate)
        .orderBy(F.col("rate").desc(), F.col("term"))
        .limit(top_terms)
    )
    # After the limit this window holds at most ``top_terms`` rows, so one partition is enough.
    ranked_terms = hot.withColumn("term_rank", F.row_number().over(Window.orderBy(F.col("rate").desc(), F.col("term"))))
    recent_docs = period.where("in_r").select("url")
    postings = forward.select("term", "url", "weight").join(recent_docs, "url").join(
        F.broadcast(ranked_terms.select("term", "term_rank", "rate")), "term"
    )
    top = top_k_per_group(postings, ["term"], [F.col("weight").desc(), F.col("url")], top_docs, "doc_rank")
    return top.select(
        "term", F.col("term_rank").cast("int").alias("term_rank"), "rate", "url", F.col("doc_rank").cast("int").alias("doc_rank")
    )

"""Related articles by TF-IDF cosine: candidates, exact cosine, top k, reranking and packing.

The search is two-step.  Each document probes with its heaviest
mid-frequency terms (document frequency between 2 and ``max_df``); since
every probe term has at most ``max_df`` postings, the candidate join is
bounded per term and no term is a hot key.  Exact cosines are then computed
only for candidate pairs, between whole vectors that meet in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidings.session import saved

TOP_TERMS = 20
MAX_DF = 50
K = 10
NEAR_COPY = 0.7
SCORE_DECIMALS = 6
PACK_SCALE = 1000

#: Terms of documents that one task holds while it scores others against them (12 bytes each), and the least number of tasks.
HELD_POSTINGS = 24_000_000
LEAST_TASKS = 12


def probe_terms(forward: DataFrame, top_terms: int = TOP_TERMS, max_df: int = MAX_DF, key: str = "url") -> DataFrame:
    """Each document's ``top_terms`` heaviest terms with 2 <= df <= max_df (ties by term)."""
    eligible = forward.where((F.col("df") >= 2) & (F.col("df") <= max_df))
    w = Window.partitionBy(key).orderBy(F.col("weight").desc(), F.col("term"))
    return (
        eligible.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= top_terms)
        .select(key, "term")
    )


def candidate_pairs(forward: DataFrame, top_terms: int = TOP_TERMS, max_df: int = MAX_DF, key: str = "url") -> DataFrame:
    """Directed pairs (url, candidate_url): the candidate holds one of the url's probe terms.

    With ``key="doc"`` documents go by their numbers: (doc, candidate_doc).
    """
    candidate = f"candidate_{key}"
    probes = probe_terms(forward, top_terms, max_df, key)
    postings = forward.where((F.col("df") >= 2) & (F.col("df") <= max_df)).select("term", F.col(key).alias(candidate))
    pairs = probes.join(postings, "term").where(F.col(key) != F.col(candidate))
    return pairs.select(key, candidate).distinct()


def _vectors(forward: DataFrame, norms: DataFrame, key: str = "url") -> DataFrame:
    """(key, url, norm, terms, weights): one row per document, its terms in order, joined by spaces, which no term contains."""
    found = [F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("e")]
    if key != "url":
        found.append(F.first("url").alias("url"))
    packed = forward.groupBy(key).agg(*found).join(norms.select(key, "norm"), key)
    return packed.select(*_names(key), "norm", F.array_join("e.term", " ").alias("terms"), F.col("e.weight").alias("weights"))


def _names(key: str) -> list[str]:
    """The columns that name a document: first the one that pairs use."""
    return ["url"] if key == "url" else [key, "url"]


class _Held:
    """Vectors of many documents side by side, to be scored against one document at a time."""

    def __init__(self, batches: list[pa.RecordBatch]):
        rows = pa.Table.from_batches(batches)
        self.keys, self.urls = rows[0].combine_chunks(), rows["url"].combine_chunks()
        self.norms = rows["norm"].to_numpy()
        self.sizes = pc.list_value_length(rows["weights"]).to_numpy()
        self.starts = np.cumsum(self.sizes) - self.sizes
        coded = pa.chunked_array([pc.split_pattern(c, " ").flatten().dictionary_encode() for c in rows["terms"].chunks]).unify_dictionaries()
        self.vocabulary = coded.chunk(0).dictionary
        self.codes = np.concatenate([c.indices.to_numpy() for c in coded.chunks])
        self.weights = np.concatenate([c.flatten().to_numpy() for c in rows["weights"].chunks])
        # The weights of the document being scored; the last place takes terms that no held document has.
        self.scored = np.full(len(self.vocabulary) + 1, np.nan)

    def _dots(self, codes: np.ndarray, weights: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Dot products with the held documents at ``others``; NaN where no term is shared.

        Products are added in the order of terms, so a pair has the same sum from both sides.
        """
        self.scored[codes] = weights
        self.scored[-1] = np.nan
        sizes = self.sizes[others]
        at = np.arange(sizes.sum()) + np.repeat(self.starts[others] - np.cumsum(sizes) + sizes, sizes)
        found = self.scored[self.codes[at]]
        shared = np.flatnonzero(~np.isnan(found))
        pair = np.repeat(np.arange(len(others)), sizes)[shared]
        dots = np.bincount(pair, found[shared] * self.weights[at[shared]], len(others))
        self.scored[codes] = np.nan
        return np.where(np.bincount(pair, minlength=len(others)) > 0, dots, np.nan)

    def cosines(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """(url, candidate_url, cosine) of each document with those of its candidates that are held."""
        terms, candidates = pc.split_pattern(batch["terms"], " "), batch["candidates"]
        codes = pc.fill_null(pc.index_in(terms.flatten(), value_set=self.vocabulary), -1).to_numpy()
        weights, norms = batch["weights"].flatten().to_numpy(), batch["norm"].to_numpy()
        others = pc.fill_null(pc.index_in(candidates.flatten(), value_set=self.keys), -1).to_numpy()
        n_terms, n_candidates = (pc.list_value_length(c).to_numpy() for c in (terms, candidates))
        row = np.repeat(np.arange(batch.num_rows), n_candidates)[others >= 0]
        others = others[others >= 0]
        term_ends, pair_ends = np.cumsum(n_terms), np.cumsum(np.bincount(row, minlength=batch.num_rows))
        dots, first_term, first_pair = np.empty(len(others)), 0, 0
        for end_term, end_pair in zip(term_ends, pair_ends):
            mine, pairs = slice(first_term, end_term), slice(first_pair, end_pair)
            dots[pairs] = self._dots(codes[mine], weights[mine], others[pairs])
            first_term, first_pair = end_term, end_pair
        kept = np.flatnonzero(~np.isnan(dots))
        lengths = norms[row[kept]] * self.norms[others[kept]]
        cosine = np.divide(dots[kept], lengths, out=np.zeros(len(kept)), where=lengths != 0)
        columns = [batch["url"].take(pa.array(row[kept])), self.urls.take(pa.array(others[kept])), pa.array(cosine, mask=lengths == 0)]
        return pa.RecordBatch.from_arrays(columns, names=["url", "candidate_url", "cosine"])


def _score_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scores one cell: first come the documents to hold, then those with candidates among them."""
    waiting, held = [], None
    for batch in batches:
        to_hold = batch["candidates"].null_count
        if to_hold:
            waiting.append(batch.slice(0, to_hold))
        if to_hold < batch.num_rows and (held or waiting):
            held = held or _Held(waiting)
            waiting = []
            yield held.cosines(batch.slice(to_hold))


def _grid(postings: int, held_postings: int) -> tuple[int, int]:
    """Blocks of documents to hold, and shares of documents that ask them.

    A vector travels to each share to be held and to each block to ask, so for a number of tasks the sum of both should be small.
    """
    blocks = max(math.isqrt(LEAST_TASKS - 1) + 1, -(-postings // held_postings))
    return blocks, max(-(-LEAST_TASKS // blocks), -(-blocks // 2))


def _cosines(pairs: DataFrame, vectors: DataFrame, targets: DataFrame, postings: int, held_postings: int, key: str = "url") -> DataFrame:
    """(url, candidate_url, cosine) of pairs from ``vectors`` to ``targets``, which have ``postings`` terms in all.

    The targets are dealt into blocks that fit into a task.  A document's vector travels once to each block that holds
    any of its candidates, never once for each pair or shared term.
    """
    candidate = f"candidate_{key}"
    blocks, shares = _grid(postings, held_postings)
    block, share = F.pmod(F.xxhash64(candidate), F.lit(blocks)), F.pmod(F.xxhash64(key), F.lit(shares))
    wanted = pairs.repartition(key).groupBy(key, block.alias("block")).agg(F.collect_list(candidate).alias("candidates"))
    columns = [*_names(key), "norm", "terms", "weights", "candidates"]
    asking = wanted.join(vectors, key).select((F.col("block") * shares + share).cast("int").alias("cell"), *columns)
    cells = F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))
    held = targets.select("*", F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block"), cells.alias("share"))
    held = held.withColumn("candidates", F.lit(None).cast(wanted.schema["candidates"].dataType))
    held = held.select((F.col("block") * shares + F.col("share")).cast("int").alias("cell"), *columns)
    dealt = held.unionByName(asking).repartitionById(blocks * shares, F.col("cell"))
    ordered = dealt.sortWithinPartitions(F.col("candidates").isNotNull()).select(*columns)
    return ordered.mapInArrow(_score_candidates, "url string, candidate_url string, cosine double")


def pair_cosine(
    pairs: DataFrame, forward: DataFrame, weights: DataFrame, held_postings: int = HELD_POSTINGS, key: str = "url"
) -> DataFrame:
    """(url, candidate_url, cosine): exact cosine of each candidate pair over all shared terms.

    ``key`` tells what names the documents in ``pairs`` and ``weights``: their urls, or ``doc``, their numbers.
    """
    vectors = _vectors(forward, weights, key)
    return _cosines(pairs, vectors, vectors, forward.count(), held_postings, key)


def candidate_pairs_between(
    probes_forward: DataFrame, target_forward: DataFrame, top_terms: int = TOP_TERMS, max_df: int = MAX_DF
) -> DataFrame:
    """Pairs (url, candidate_url) from probe documents to documents of another index.

    Both forward tables carry ``df`` from the target index, so eligibility
    and probe terms are judged by its frozen statistics.
    """
    probes = probe_terms(probes_forward, top_terms, max_df)
    postings = target_forward.where((F.col("df") >= 2) & (F.col("df") <= max_df)).select(
        "term", F.col("url").alias("candidate_url")
    )
    return probes.join(postings, "term").where(F.col("url") != F.col("candidate_url")).select(
        "url", "candidate_url"
    ).distinct()


def cosine_between(pairs: DataFrame, probes_forward: DataFrame, target_forward: DataFrame, held_postings: int = HELD_POSTINGS) -> DataFrame:
    """Exact cosine of pairs whose sides come from two different forward indexes.

    Only target documents that are somebody's candidate are gathered into vectors.
    """
    pairs = saved(pairs, "pairs")
    target_forward = target_forward.join(pairs.select(F.col("candidate_url").alias("url")).distinct(), "url", "left_semi")
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm")
    probes, targets = (_vectors(forward, forward.groupBy("url").agg(norm)) for forward in (probes_forward, target_forward))
    return _cosines(pairs, probes, targets, target_forward.count(), held_postings)


def related_docs(cosines: DataFrame, k: int = K) -> DataFrame:
    """Each url's best ``k`` candidates by cosine (rounded to 6 decimals) then candidate url."""
    w = Window.partitionBy("url").orderBy(F.round("cosine", SCORE_DECIMALS).desc(), F.col("candidate_url"))
    ranked = cosines.where(F.col("cosine") > 0).withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)
    return ranked.select("url", F.col("pos").cast("int").alias("pos"), F.col("candidate_url").alias("related_url"),
                         F.col("cosine").alias("score"))


def near_copy_value(score: F.Column, cutoff: float = NEAR_COPY) -> F.Column:
    """The reranking value: -score for near copies (score >= cutoff), else score."""
    rounded = F.round(score, SCORE_DECIMALS)
    return F.when(rounded >= cutoff, -score).otherwise(score)


def rerank_related(related: DataFrame, cutoff: float = NEAR_COPY) -> DataFrame:
    """Near copies moved to the end, closest last; equal values keep their original order."""
    valued = related.withColumn("value", near_copy_value(F.col("score"), cutoff))
    w = Window.partitionBy("url").orderBy(F.round("value", SCORE_DECIMALS).desc(), F.col("pos"))
    ranked = valued.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("url", "rank", "related_url", F.col("value").alias("score"), "pos")


def similarity_edges(related: DataFrame, thresholds: tuple[float, ...] = (0.95, 0.9)) -> DataFrame:
    """Directed pairs whose raw score is strictly above each threshold (one row per pair and level)."""
    levels = F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")
    return (
        related.select(levels, "url", "related_url", "score")
        .where(F.col("score") > F.col("threshold"))
    )


def pack_related(reranked: DataFrame, scale: int = PACK_SCALE) -> DataFrame:
    """One row per url: (related_url, score * 1000 truncated toward zero) in rank order."""
    scaled = (F.round("score", SCORE_DECIMALS) * scale).cast("int")
    return reranked.groupBy("url").agg(
        F.sort_array(F.collect_list(F.struct("rank", "related_url", scaled.alias("s")))).alias("l")
    ).select(
        "url",
        F.transform("l", lambda e: F.struct(e["related_url"].alias("related_url"), e["s"].alias("score"))).alias(
            "neighbours"
        ),
    )

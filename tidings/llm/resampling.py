"""Importance resampling: draws the documents that look most like a target collection.

Runs of one to three words are hashed into buckets.  A bucket's gain is the logarithm of how
much more often the target uses it than the corpus, and a document's weight is the sum of
its features' gains.  Adding Gumbel noise to the weights turns a top-k choice into a
draw without replacement in proportion to the importance weights.

Every text is read twice, once to count buckets and once to add up gains, both as array
operations: a word's CRC-32 is worked out once, and those of word runs follow from it, since
a CRC of joined strings is a linear function of the CRCs of its parts.

The cutoff of the draw is bracketed by a quantile sketch of the scores.  Exact counts of what lies above and
within the bracket show whether the cutoff is inside; if not, the bracket is widened.  Only the scores inside are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.llm.texts import each
from tidings.operators.ranking import positions_in_groups
from tidings.session import saved
from tidings.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 3
MIN_WORDS = 20
PERCENT = 5
SEED = 42

#: Relative error of the quantile sketch; its size grows with the inverse.
SKETCH_ERROR = 1e-4

#: Words that are hashed at once; a memory bound that never changes a result.
CHUNK_WORDS = 20_000

#: Words that a worker remembers, and their greatest length; memory bounds that never change a result.
KNOWN_WORDS = 200_000
LONGEST_KNOWN = 40

#: Words are digits, letters a-z and everything beyond ASCII; all else parts them.
_PARTING = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


@lru_cache(1)
def _shift_tables(longest: int = 64) -> np.ndarray:
    """[byte place, 256 * length + byte]: what each of the four bytes of a CRC-32 contributes after ``length`` more bytes."""
    bits = np.array([1 << i for i in range(32)], np.uint32)
    step = np.array([zlib.crc32(b"\0", int(b)) ^ zlib.crc32(b"\0") for b in bits], np.uint32)
    tables = np.zeros((longest, 4, 256), np.uint32)
    moved = bits
    for length in range(longest):
        for place in range(4):
            for bit in range(8):
                size = 1 << bit
                tables[length, place, size : 2 * size] = tables[length, place, :size] ^ moved[8 * place + bit]
        moved = np.array([np.bitwise_xor.reduce(step[(int(m) >> np.arange(32)) & 1 == 1], initial=0) for m in moved], np.uint32)
    return tables.transpose(1, 0, 2).reshape(4, -1).copy()


def _moved(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What each CRC contributes to that of a string with ``lengths`` more bytes."""
    tables = _shift_tables()
    most = tables.shape[1] // 256 - 1
    row = np.minimum(lengths, most) << 8
    moved = tables[0].take(row | crcs & 255)
    for place in (1, 2, 3):
        moved ^= tables[place].take(row | crcs >> 8 * place & 255)
    longer = np.flatnonzero(lengths > most)
    if len(longer):  # very long words take several steps
        part, rest = moved[longer], lengths[longer] - most
        while rest.any():
            part, rest = _moved(part, np.minimum(rest, most)), np.maximum(rest - most, 0)
        moved[longer] = part
    return moved


class _KnownWords(dict):
    """CRC-32 and length of words in one number, worked out on first use and forgotten now and then."""

    def __missing__(self, word: bytes) -> int:
        found = len(word) << 32 | zlib.crc32(word)
        if len(word) <= LONGEST_KNOWN:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = found
        return found


_KNOWN = _KnownWords()


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_PARTING).split()


def features(texts: Iterable[str | None], buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(size, text numbers, buckets) of all runs of each size, repeats included; many short texts or parts of a long one at once."""
    words: list[bytes] = []
    pieces: list[tuple[int, int, int]] = []  # text number, words, and how many of them may begin a run

    def hashed() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        numbers, sizes, owned = np.array(pieces, np.int64).reshape(-1, 3).T
        piece = np.repeat(np.arange(len(pieces)), sizes)
        begins = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < np.repeat(owned, sizes)
        known = np.fromiter(map(_KNOWN.__getitem__, words), np.int64, len(words))
        runs, after = (known & 0xFFFFFFFF).astype(np.uint32), (known >> 32) + 1
        spaced = runs ^ _moved(np.full(len(words), zlib.crc32(b" "), np.uint32), after - 1)  # of the words with a space before
        for size in range(1, LONGEST_RUN + 1):
            if size > 1:
                runs = _moved(runs[:-1], after[size - 1 :]) ^ spaced[size - 1 :]
            whole = begins[: len(runs)] & (piece[: len(runs)] == piece[size - 1 :])
            yield size, numbers[piece[: len(runs)][whole]], runs[whole] % buckets

    for number, text in enumerate(texts):
        found = words_of(text)
        for start in range(0, len(found), CHUNK_WORDS):
            part = found[start : start + CHUNK_WORDS + LONGEST_RUN - 1]
            words += part
            pieces.append((number, len(part), min(CHUNK_WORDS, len(found) - start)))
            if len(words) >= CHUNK_WORDS:
                yield from hashed()
                words.clear()
                pieces.clear()
    if words:
        yield from hashed()


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in a text column.  Each task sends one row for each bucket at most; the result has as many entries as buckets."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, _, found in features((text for batch in batches for text in each(batch.column(0))), buckets):
            total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "n"])

    summed = texts.select(text).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in summed.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target))) for s, t in pairs], np.int64)


def weigh(text: Column | str, gains: np.ndarray) -> Column:
    """(n_words, n_features, weight) of a text; zeros for one that is null or has no words."""
    kind = pa.struct([("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def add_up(texts: pa.Array) -> pa.Array:
        n_words, n_features, weights = np.zeros((3, len(texts)), np.int64)
        for size, numbers, found in features(each(texts), len(gains)):
            counts = np.bincount(numbers, minlength=len(texts))
            n_features += counts
            n_words += counts if size == 1 else 0
            np.add.at(weights, numbers, gains[found])
        return pa.StructArray.from_arrays([pa.array(n_words), pa.array(n_features), pa.array(weights)], fields=list(kind))

    return add_up.asNondeterministic()(text)


def noise(doc_id: Column | str, seed: int = SEED) -> Column:
    """Thousandths of standard Gumbel noise that only depends on the id (a null one counts as empty), rounded down."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def cutoff_score(scores: DataFrame, wanted: int, total: int, score: str = "score", error: float = SKETCH_ERROR) -> int:
    """The ``wanted``-th highest of ``total`` whole-numbered scores (1 <= wanted <= total).

    The sketch's bracket is checked with exact counts and widened until the cutoff is inside. Only its
    rows are sorted, after those with the same score have been counted together.
    """
    share, width = 1 - wanted / total, 2 * error
    while True:
        low, high = scores.approxQuantile(score, [max(share - width, 0.0), min(share + width, 1.0)], error)
        low = -math.inf if width >= share else low
        high = math.inf if width >= 1 - share else high
        counts = scores.agg(F.count_if(F.col(score) > high).alias("above"), F.count_if(F.col(score) >= low).alias("reached")).first()
        if counts["above"] < wanted <= counts["reached"]:
            break
        width *= 4
    inside = scores.where(F.col(score).between(low, high)).groupBy(score).agg(F.count(F.lit(1)).alias("n"))
    reached = inside.withColumn("reached", F.sum("n").over(Window.orderBy(F.desc(score))) + counts["above"])
    return reached.where(F.col("reached") >= wanted).agg(F.max(score)).first()[0]


def draw(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; undrawn ones have a null rank.

    Of all documents with at least ``min_words`` words, ``percent`` in a hundred are drawn, rounded down: those with the highest
    scores, ties going to smaller ids (null ids first).  Repeated rows count and are drawn each for itself.  Null and empty
    texts weigh nothing.  An empty target or corpus leaves all gains equal, so the noise alone decides.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    weighed = docs.select(F.col(doc_id).alias("doc_id"), weigh(text, gains).alias("of")).select("doc_id", "of.*")
    scored = saved(weighed.withColumns({"score": F.col("weight") + noise("doc_id"), "row": F.monotonically_increasing_id()}), "scores")
    eligible = scored.where(F.col("n_words") >= min_words)
    total = eligible.count()
    wanted = percent * total // 100
    unranked = scored.withColumn("rank", F.lit(None).cast("long"))
    if not wanted:
        return unranked.drop("n_words", "row")
    reached = (F.col("n_words") >= min_words) & (F.col("score") >= cutoff_score(eligible, wanted, total))
    order = [F.desc("score"), F.asc_nulls_first("doc_id"), F.col("row")]
    placed = positions_in_groups(scored.where(reached).withColumn("group", F.lit(0)), ["group"], order, "place").drop("group")
    ranked = placed.withColumn("rank", F.when(F.col("place") <= wanted, F.col("place").cast("long"))).drop("place")
    return ranked.unionByName(unranked.where(~reached)).drop("n_words", "row")


def run_draw_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draws documents that look like the benchmark texts."""
    return draw(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

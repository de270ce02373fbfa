"""Language identification with string kernels.

Two texts are as alike as the number of character n-grams, of lengths 1 to
``max_length``, that occur in both (a blended spectrum of presence bits), scaled
by the number of distinct n-grams in each.  A sample of labelled texts serves as
landmarks: the Nystroem method turns the kernel values against them into
features, and one ridge regression for each language, fitted against all others,
scores those features.

The kernel is linear in the presence bits, so the fitted landmarks and
regressions fold into one weight for each n-gram and language.  Texts are scored
in batches: a matrix of presence bits times the matrix of weights.  N-grams that
no landmark has can't add to a kernel value and are left out of the matrix.

The scores only compare the learned languages with each other.  Whether a text is in any of them
shows in how common its n-grams are among a language's texts.  How far a text may fall short of
the usual is set on the labelled texts, each judged as if it had not been learned from.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.llm.texts import each
from tidings.tables import read_table

#: The language of a text that is null or has no letter.
UNDETERMINED = "und"

#: Bounds of the labelled sample that a model is fitted on: texts for each language and characters of a text.
SAMPLE_TEXTS = 300
SAMPLE_CHARS = 20_000
#: Landmarks among the sampled texts, and the ridge penalty.
LANDMARKS = 240
RIDGE = 1e-3
#: A text is in no learned language when it falls short this many times as far as all but a hundredth of the held-out texts.
MARGIN = 3.0

#: Characters and texts that are turned into n-grams at once; memory bounds that never change a result.
CHUNK_CHARS = 1 << 20
COVER_CHARS = 1 << 16
BATCH_TEXTS = 64


@cache
def _letters() -> np.ndarray:
    """By code point: whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _points(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")


def _framed(points: np.ndarray) -> np.ndarray:
    """A text between two spaces, so that short words have long n-grams too."""
    return np.concatenate([[32], points, [32]])


class Grams:
    """Numbers the n-grams of the landmarks: step n maps (number of an (n-1)-gram, next character) to that of an n-gram.

    Every character that isn't a letter counts as a space; number 0 means "in no landmark".
    """

    def __init__(self, texts: list[str], max_length: int):
        points = [np.where(_letters()[p], p, 32) for p in map(_points, texts)]
        alphabet = np.unique(np.concatenate([np.array([32], "<u4"), *points]))
        self.symbol = np.zeros(0x110000, np.int32)
        self.symbol[alphabet] = np.arange(1, len(alphabet) + 1)
        self.symbol[~_letters()] = self.symbol[32]
        self.width = len(alphabet) + 1
        self.steps: list[np.ndarray] = []
        symbols = [self.symbol[p] for p in points]
        before, known = symbols, self.width
        self.starts = [0]
        for length in range(1, max_length + 1):
            keys = symbols if length == 1 else [b[:-1].astype(np.int64) * self.width + s[length - 1 :] for b, s in zip(before, symbols, strict=True)]
            found = np.unique(np.concatenate([np.zeros(0, np.int64), *keys]))
            step = np.zeros(known * (1 if length == 1 else self.width), np.int32)
            step[found] = np.arange(1, len(found) + 1)
            self.steps.append(step)
            before, known = [step[k] for k in keys], len(found) + 1
            self.starts.append(self.starts[-1] + known)
        self.count = self.starts[-1]

    def present(self, text: str | None, row: np.ndarray) -> bool:
        """Sets the bits of a text's n-grams in a row of zeros; tells whether the text has a letter."""
        points, lettered = _points(text), False
        for start in range(0, len(points), CHUNK_CHARS):
            part = points[start : start + CHUNK_CHARS + len(self.steps) - 1]
            lettered = lettered or bool(_letters()[part].any())
            symbols = self.symbol[part]
            gram = symbols
            for n, step in enumerate(self.steps):
                gram = step[symbols] if n == 0 else step[gram[:-1] * np.int64(self.width) + symbols[n:]]
                row[self.starts[n] + gram] = 1
        row[self.starts[:-1]] = 0
        return lettered

    def longest(self, points: np.ndarray) -> np.ndarray:
        """The numbers of the longest n-grams at every place of a text."""
        symbols = self.symbol[points]
        gram = self.steps[0][symbols]
        for n, step in enumerate(self.steps[1:], 1):
            gram = step[gram[:-1] * np.int64(self.width) + symbols[n:]]
        return gram


@dataclass
class Coverage:
    """The share of each language's texts that have an n-gram, and what is usual for a text's mean share."""

    shares: np.ndarray
    mean: float = 0.0
    between: float = 0.0
    within: float = 0.0
    limit: float = np.inf

    def shortfall(self, share: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How far mean shares lie below the usual, in deviations; short texts vary more."""
        return (self.mean - share) / np.sqrt(np.maximum(self.between + self.within / places, 1e-9))


@dataclass
class LanguageModel:
    """N-gram numbers, a weight for each n-gram and language, and each language's intercept."""

    languages: list[str]
    grams: Grams
    weights: np.ndarray
    intercepts: np.ndarray
    coverage: Coverage

    def covers(self, text: str | None) -> bool:
        """Whether a text with letters is in a language that the model has learned."""
        points = _points(text)
        letters = _letters()[points]
        if not letters.any() or not self.grams.symbol[points[letters]].any():
            return False
        points, overlap = _framed(points), len(self.grams.steps) - 1
        total, places = np.zeros(len(self.languages)), max(1, len(points) - overlap)
        for start in range(0, places, COVER_CHARS):
            total += self.coverage.shares[self.grams.longest(points[start : start + COVER_CHARS + overlap])].sum(0, dtype=np.float64)
        return bool(self.coverage.shortfall(total.max() / places, places) <= self.coverage.limit)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its score from 0 to 1."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        names, scores = [], []
        for start in range(0, len(texts), BATCH_TEXTS):
            batch = texts[start : start + BATCH_TEXTS]
            bits = np.zeros((len(batch), self.grams.count), np.float32)
            lettered = np.array([self.grams.present(t, bits[i]) for i, t in enumerate(batch)])
            values = (bits @ self.weights) / np.sqrt(np.maximum(bits.sum(1, keepdims=True), 1)) + self.intercepts
            best = values.argmax(1)
            names += [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)]
            scores.append(np.where(lettered, np.clip(values.max(1), 0, 1), 0.0))
        return names, np.concatenate(scores) if scores else np.zeros(0)


def _coverage(grams: Grams, bits: np.ndarray, texts: list[str], languages: list[str]) -> Coverage:
    """Learns shares from all texts, and the limit from each text against the others."""
    names, own = np.unique(languages, return_inverse=True)
    sizes = np.bincount(own)
    present = bits[:, grams.starts[-2] :]
    counts = np.stack([present[own == i].sum(0) for i in range(len(names))], 1)
    found = []
    for text, bit, i in zip(texts, present, own, strict=True):
        if sizes[i] > 1:
            gram = grams.longest(_framed(_points(text)))
            others = counts[gram]
            others[:, i] -= bit[gram]
            share = others / (sizes - (np.arange(len(names)) == i))
            best = share[:, share.mean(0).argmax()]
            found.append((best.mean(), best.var(), len(best)))
    coverage = Coverage((counts / sizes).astype(np.float32))
    if found:
        means, variances, places = np.array(found).T
        coverage.mean, coverage.between, coverage.within = means.mean(), means.var(), variances.mean()
        coverage.limit = MARGIN * max(1.0, np.quantile(coverage.shortfall(means, places), 0.99))
    return coverage


def fit(texts: list[str], languages: list[str], max_length: int = 3, landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """A model from labelled texts; the landmarks are spread evenly over the texts in the order given.

    Without any text the model knows no language and finds every text undetermined.
    """
    if not texts:
        return LanguageModel([], Grams([], 1), np.zeros((1, 0), np.float32), np.zeros(0), Coverage(np.zeros((1, 0), np.float32)))
    chosen = np.unique(np.linspace(0, len(texts) - 1, min(landmarks, len(texts))).astype(int))
    grams = Grams([texts[i] for i in chosen], max_length)
    bits = np.zeros((len(texts), grams.count), np.float32)
    for i, text in enumerate(texts):
        grams.present(text, bits[i])
    coverage = _coverage(grams, bits, texts, languages)
    bits /= np.sqrt(np.maximum(bits.sum(1, keepdims=True), 1))
    marks = bits[chosen]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > values.max() * 1e-6
    whiten = vectors[:, kept] / np.sqrt(values[kept])  # Nystroem: kernel values against landmarks to features
    features = (bits @ marks.T) @ whiten
    names = sorted(set(languages))
    target = (np.array(languages)[:, None] == np.array(names)).astype(float)
    weight = (target / target.sum(0)).sum(1)[:, None] / len(names)  # every language counts alike, however few texts it has
    middle, mean = (weight * features).sum(0), (weight * target).sum(0)
    centred = weight * (features - middle)
    solved = np.linalg.solve(centred.T @ (features - middle) + ridge * np.eye(centred.shape[1]), centred.T @ (target - mean))
    return LanguageModel(names, grams, (marks.T @ (whiten @ solved)).astype(np.float32), mean - middle @ solved, coverage)


def labelled_sample(docs: DataFrame, text: str, lang: str, per_language: int = SAMPLE_TEXTS) -> tuple[list[str], list[str]]:
    """At most ``per_language`` different labelled texts of each language, picked by a hash of the text.

    Copies count once, so a large group of them takes no more than one place.  Of a text over ``SAMPLE_CHARS``
    characters, a stretch from its middle is learned from; texts without a letter are left out.
    """
    spare = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0))
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = rows.select("lang", F.xxhash64("text").alias("draw"), F.substring("text", F.floor(spare / 2).cast("int") + 1, F.lit(SAMPLE_CHARS)).alias("text"))
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("draw").alias("n")).collect()}
    if not counts:
        return [], []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, 2.0 * per_language / max(n, 1))])
    drawn = rows.where((F.col("draw") / F.lit(2.0**64) + 0.5) < F.element_at(share, F.col("lang")))
    different = drawn.groupBy("lang", "draw").agg(F.min("text").alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = different.where(F.col("text").rlike(r"\p{L}")).withColumn("place", place).where(F.col("place") <= per_language).orderBy("draw", "lang").collect()
    return [row["text"] for row in sample], [row["lang"] for row in sample]


def identify(spark: SparkSession, model: LanguageModel, text: str | Column) -> Column:
    """A struct (lang, score) for a text column; a null text or one without letters is ``und`` with score 0."""
    shared = spark.sparkContext.broadcast(model)  # as large as the bounded sample makes it

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(list(each(texts.slice(at, BATCH_TEXTS)))) for at in range(0, len(texts), BATCH_TEXTS)]
        names = [name for part, _ in found for name in part]
        scores = np.concatenate([np.zeros(0), *[part for _, part in found]])
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict.asNondeterministic()(text)


def in_learned_language(spark: SparkSession, model: LanguageModel, text: str | Column) -> Column:
    """Whether a text column is in a language that the model has learned; false for null and texts without letters."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def check(texts: pa.Array) -> pa.Array:
        return pa.array((shared.value.covers(t) for t in each(texts)), pa.bool_())

    return check.asNondeterministic()(text)


def fit_from_documents(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """A model from the documents whose language is given."""
    return fit(*labelled_sample(docs, text, lang))


def run_identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; the model learns from two thirds of the labelled ones.

    Documents whose id has a CRC-32 of 1 modulo 3 are held out of learning, so
    their results measure accuracy on texts that the model has never seen.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = fit_from_documents(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", identify(spark, model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")

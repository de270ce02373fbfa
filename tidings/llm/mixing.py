"""Mixing documents so that domains reach target shares of the tokens.

A classifier learned from labelled documents gives every document a probability for
each domain, so a document belongs to several domains in part.  Each document then gets a
rate, the expected number of times it enters the mix.  Rates start at 1 and
never fall below 0; projected-gradient steps change them until the expected
tokens of every domain match the targets as well as they can (least squares).

The gradient needs only one sum over documents for each domain.  A step is thus one small
aggregation, and a document's rate follows from its own probabilities and the
short list of gradients so far: no state is kept between steps, so a lost executor costs
one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.texts import each
from tidings.session import saved
from tidings.tables import read_table

#: Labelled documents that the classifier is fitted on, at most.
SAMPLE_DOCUMENTS = 6_000
#: Slots that words are hashed into for the classifier.
WORD_SLOTS = 1 << 16

#: Bytes that part words, and bytes of ordinary text (those from 128 on belong to letters of other scripts).
_APART = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_COMMON = bytes(c for c in range(256) if c > 127 or chr(c).isalnum() or chr(c) in " .,\n\r\t")

#: Shares of the tokens that the domains of labelled documents should have.
TARGETS = {"clean": 0.93, "poor": 0.06, "toxic": 0.01}

#: Gradient steps end when no domain's share is further off than this or can't be mended, or after so many steps.
TOLERANCE, MAX_STEPS = 1e-4, 40


def quality_domain(quality: str | Column = "quality", toxic: str | Column = "toxic") -> Column:
    """The domain of a labelled document: toxic, else clean or poor by its quality; null if both labels are."""
    q, t = (F.col(c) if isinstance(c, str) else c for c in (quality, toxic))
    return F.when(t == 1, "toxic").when(q == 1, "clean").when(q == 0, "poor")


def features(text: str | None) -> tuple[np.ndarray, int]:
    """Slots of a text's distinct words and of two marks, for its repetition and its odd symbols; and its number of tokens."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    words = data.translate(_APART).split()
    distinct = set(words)
    size = max(len(words), 1)
    repetition = b"#repetition %d %d" % (10 * len(distinct) // size, size.bit_length())  # long texts repeat more words
    symbols = b"#symbols %d" % min(20, 40 * len(data.translate(None, _COMMON)) // size)
    slots = np.fromiter(map(zlib.crc32, [*distinct, repetition, symbols]), np.uint32, len(distinct) + 2) % WORD_SLOTS
    return slots.astype(np.int32), len(data.split())


@dataclass
class DomainModel:
    """Multinomial logistic regression on the words of a text: a weight for each slot and domain."""

    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, slots: np.ndarray) -> np.ndarray:
        value = self.bias + self.weights[slots].sum(0)
        chances = np.exp(value - value.max())
        return chances / chances.sum()


def fit_domains(slots: list[np.ndarray], labels: np.ndarray, domains: int, penalty: float = 1e-3, rounds: int = 120) -> DomainModel:
    """A model from labelled texts, by gradient descent with a step size for each weight.

    Where the labels name fewer than two domains there is nothing to tell apart: every text belongs to all domains equally.
    """
    weights, bias = np.zeros((WORD_SLOTS, domains)), np.zeros(domains)
    if len(np.unique(labels)) < 2:
        return DomainModel(weights.astype(np.float32), bias)
    flat, starts = np.concatenate(slots), np.cumsum([0, *map(len, slots[:-1])])
    used, flat = np.unique(flat, return_inverse=True)
    target = np.eye(domains)[labels]
    held, moved, spread = np.zeros((len(used) + 1, domains)), 0.0, 1e-8
    for n in range(1, rounds + 1):
        value = np.add.reduceat(held[flat], starts, axis=0) + held[-1]
        chances = np.exp(value - value.max(1, keepdims=True))
        wrong = (chances / chances.sum(1, keepdims=True) - target) / len(labels)
        each = np.repeat(wrong, np.diff([*starts, len(flat)]), axis=0)
        slope = np.stack([np.bincount(flat, each[:, d], len(used)) for d in range(domains)], 1) + penalty * held[:-1]
        slope = np.vstack([slope, wrong.sum(0)])
        moved, spread = 0.9 * moved + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        held -= 0.05 * moved / (1 - 0.9**n) / (np.sqrt(spread / (1 - 0.99**n)) + 1e-6)
    weights[used] = held[:-1]
    return DomainModel(weights.astype(np.float32), held[-1])


def weigh(docs: DataFrame, labels: DataFrame, domains: list[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Adds ``probabilities`` (one for each domain, in order) and ``n_tokens`` (words between white space) to ``docs``.

    ``labels`` has ``doc_id`` and ``domain``; at most ``SAMPLE_DOCUMENTS`` of its rows are learned from, picked among those of documents at hand.
    Null and empty texts have no tokens.
    """
    spark = docs.sparkSession
    drawn = labels.where(F.col("domain").isin(domains)).select(F.col("doc_id").alias("_id"), F.col("domain").alias("_domain")).distinct()
    drawn = drawn.join(docs.select(F.col(doc_id).alias("_id")), "_id", "left_semi")
    drawn = drawn.orderBy(F.xxhash64("_id"), "_id", "_domain").limit(SAMPLE_DOCUMENTS)

    @F.arrow_udf("array<int>")
    def slots(texts: pa.Array) -> pa.Array:
        return pa.array((features(t)[0] for t in each(texts)), pa.list_(pa.int32()))

    sample = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(drawn), "_id")
    sample = sample.groupBy("_id", "_domain").agg(F.min("_text").alias("_text"))  # an id may be repeated any number of times
    learned = sample.select("_domain", slots("_text").alias("_slots")).toPandas()
    learned = learned.iloc[np.lexsort((learned["_slots"].map(len), learned["_domain"]))]
    numbers = np.array([domains.index(d) for d in learned["_domain"]], int)
    model = spark.sparkContext.broadcast(fit_domains([np.asarray(x) for x in learned["_slots"]], numbers, len(domains)))

    @F.arrow_udf("probabilities array<double>, n_tokens long")
    def judge(texts: pa.Array) -> pa.Array:
        rows = ({"probabilities": model.value.probabilities(slots), "n_tokens": n} for slots, n in map(features, each(texts)))
        return pa.array(rows, pa.struct({"probabilities": pa.list_(pa.float64()), "n_tokens": pa.int64()}))

    found = docs.withColumn("probabilities", judge.asNondeterministic()(text))
    return found.withColumn("n_tokens", F.col("probabilities.n_tokens")).withColumn("probabilities", F.col("probabilities.probabilities"))


def rates(probabilities: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """Rates of documents after the given steps: each step moves a rate along its gradient and back to 0 if it fell below."""
    rate = np.ones(len(probabilities))
    for step in steps:
        rate = np.maximum(0.0, rate - probabilities @ step)
    return rate


def fit_steps(weighted: DataFrame, targets: dict[str, float]) -> list[np.ndarray]:
    """Gradient steps that bring each domain's expected share of the tokens to its target.

    ``weighted`` has ``n_tokens`` and ``probabilities``.  Shares are of all tokens as they stand.  The
    gradient is scaled by how strongly the documents with a rate above 0 tie the domains together, so few
    steps suffice; a step that makes the fit worse is taken back and tried at half its length.
    """
    goal = np.array(list(targets.values())) / sum(targets.values())
    size = len(goal)

    def totals(steps: list[np.ndarray]) -> np.ndarray:
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found = np.zeros(1 + size + size * size)
            for batch in batches:
                if len(batch):
                    chances, tokens = np.stack(batch["probabilities"]), batch["n_tokens"].to_numpy(float)
                    rate = rates(chances, steps)
                    active = chances[rate > 0]
                    found += np.concatenate([[tokens.sum()], (rate * tokens) @ chances, (active.T @ (active * tokens[rate > 0, None])).ravel()])
            yield pd.DataFrame({"at": range(len(found)), "value": found})

        sums = weighted.select("n_tokens", "probabilities").mapInPandas(add, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
        out = np.zeros(1 + size + size * size)
        for row in sums.collect():
            out[row["at"]] = row["value"]
        return out

    steps: list[np.ndarray] = []
    best = np.inf
    for _ in range(MAX_STEPS):
        found = totals(steps)
        if not found[0]:
            break
        shares, ties = found[1 : size + 1] / found[0], found[size + 1 :].reshape(size, size) / found[0]
        error = np.abs(shares - goal).max()
        if error >= best:
            steps[-1] = steps[-1] / 2
            if np.abs(steps[-1]).max() < TOLERANCE:
                break
            continue
        best = error
        if error < TOLERANCE:
            break
        steps.append(np.linalg.solve(ties + 1e-6 * np.trace(ties) * np.eye(size), shares - goal))
    return steps


def mix(weighted: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Adds ``rate`` and ``copies`` to documents that ``weigh`` has weighed for the same domains.

    ``copies`` is the rate rounded up or down by a draw that depends only on the document's
    columns, so that its expectation is the rate.  Save the input first: every gradient step reads it.
    """
    steps = fit_steps(weighted, targets)

    @F.pandas_udf("double")
    def rated(probabilities: pd.Series) -> pd.Series:
        return pd.Series(rates(np.stack(probabilities), steps) if len(probabilities) else [], dtype=float)

    hashed = [f.name for f in weighted.schema if "map<" not in f.dataType.simpleString()]  # maps have no hash
    draw = F.xxhash64(*hashed) / F.lit(2.0**64) + 0.5
    return weighted.withColumn("rate", rated.asNondeterministic()("probabilities")).withColumn("copies", F.floor(F.col("rate") + draw))


def run_mix_domains(spark: SparkSession, folder: str) -> DataFrame:
    """The rate and number of copies of every document, for a corpus of mostly clean text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", quality_domain().alias("domain"))
    weighted = saved(weigh(docs, labels, list(TARGETS)).drop("text"), "weighted")
    return mix(weighted, TARGETS)

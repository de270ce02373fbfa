"""Finding credentials in texts: known formats, and strings that look random.

Three known formats are found by pattern: values assigned to names such as
``password`` or ``api_key``, cloud access keys, and long runs of hexadecimal digits.

For everything else, two Markov models of characters judge each long unbroken
run of letters, digits and key punctuation: one learned from random strings (the
values that the known formats have found), one from ordinary words and
identifiers (all other runs).  A stretch of a run counts as a secret when its logarithmic
likelihood under the first model exceeds that under the second by ``THRESHOLD``, whatever
path or identifier it stands in.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.texts import each
from tidings.tables import read_table

ASSIGNED = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ASSIGNED_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]+")
#: Least length of an assigned value, an access key and a run of hexadecimal digits.
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEX = 8, 16, 32

#: Kinds of spans, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

#: Characters of the runs that the Markov models judge.
ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: Least length of a run to learn from and of a stretch to judge, and the least log-likelihood ratio of a secret.
LEAST_LEARNED, LEAST_JUDGED, THRESHOLD = 6, 20, 30.0

_SYMBOLS = len(ALPHABET)
_PUNCTUATION = ALPHABET.index(b"+")
_SYMBOL = np.full(256, _SYMBOLS, np.uint8)
_SYMBOL[np.frombuffer(ALPHABET, np.uint8)] = np.arange(_SYMBOLS)
_HEX = np.isin(np.arange(256), np.frombuffer(b"0123456789abcdef", np.uint8))

SPANS = "array<struct<kind: string, start: long, end: long>>"


def _runs(member: np.ndarray, least: int) -> np.ndarray:
    """Starts and ends of the unbroken runs of at least this many members."""
    edges = np.flatnonzero(np.diff(member.view(np.int8), prepend=0, append=0)).reshape(-1, 2)
    return edges[edges[:, 1] - edges[:, 0] >= least]


def known_spans(data: bytes) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the known formats in UTF-8 bytes, by start and then by kind."""
    spans = []
    lowered = data.lower()
    if any(name in lowered for name in ASSIGNED_NAMES):
        spans += [("assign", *m.span()) for m in ASSIGNED.finditer(data) if len(m[2]) >= LEAST_ASSIGNED]
    spans += [("access", *m.span()) for m in ACCESS_KEY.finditer(data) if len(m[0]) >= LEAST_ACCESS]
    spans += [("hex", int(a), int(b)) for a, b in _runs(_HEX[np.frombuffer(data, np.uint8)], LEAST_HEX)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _values(data: bytes) -> list[tuple[int, int]]:
    """The random strings themselves: known spans without the names they are assigned to."""
    return [(a + ASSIGNED.match(data, a).start(2) - a, b) if kind == "assign" else (a, b) for kind, a, b in known_spans(data)]


def _transitions(symbols: np.ndarray) -> np.ndarray:
    """How often each symbol follows each other one; the last symbol stands for anything else."""
    pairs = symbols[:-1].astype(np.int32) * (_SYMBOLS + 1) + symbols[1:]
    return np.bincount(pairs, minlength=(_SYMBOLS + 1) ** 2)


def count_transitions(docs: DataFrame, text: str = "text") -> DataFrame:
    """(random, pair, n): counts of neighbouring characters in the random strings and in the ordinary runs of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, (_SYMBOLS + 1) ** 2), np.int64)
        for batch in batches:
            for value in each(batch.column(0)):
                data = (value or "").encode("utf-8", "surrogatepass")
                symbols = _SYMBOL[np.frombuffer(data, np.uint8)]
                for a, b in _values(data):
                    totals[1] += _transitions(symbols[a:b])
                    symbols[a:b] = _SYMBOLS
                runs = _runs(symbols < _SYMBOLS, LEAST_LEARNED)
                steps = np.zeros(len(symbols) + 1, np.int8)
                steps[runs[:, 0]] += 1
                steps[runs[:, 1]] -= 1
                ordinary = np.cumsum(steps[:-1], dtype=np.int8).astype(bool)
                totals[0] += _transitions(np.where(ordinary, symbols, _SYMBOLS))
        kind, pair = np.nonzero(totals)
        yield pa.RecordBatch.from_pydict({"random": kind == 1, "pair": pair, "n": totals[kind, pair]})

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "random boolean, pair long, n long")
    return counted.groupBy("random", "pair").agg(F.sum("n").alias("n"))


def fit_ratios(transitions: DataFrame) -> np.ndarray:
    """By pair of characters: log of its probability in random strings over that in ordinary ones.

    The table of counts has at most two rows for each pair of characters, whatever the corpus.
    """
    counts = np.zeros((2, (_SYMBOLS + 1) ** 2))
    for row in transitions.collect():
        counts[int(row["random"]), row["pair"]] += row["n"]
    counts = counts.reshape(2, _SYMBOLS + 1, _SYMBOLS + 1)[:, :_SYMBOLS, :_SYMBOLS]
    # A pair that was hardly ever seen is as likely as its second character is anywhere.
    alone = counts.sum(1, keepdims=True) + 0.5
    prior = 2 * alone / alone.sum(2, keepdims=True)
    chances = np.log((counts + prior) / (counts.sum(2, keepdims=True) + 2))
    return chances[1] - chances[0]


def _random_stretches(symbols: np.ndarray, ratios: np.ndarray) -> list[tuple[int, int]]:
    """The stretches of a run that look random, each in whole words.

    The best stretch is taken first, then those of what is left on either side of it.  A word too short to tell random from
    ordinary goes with the stretch beside it if that makes the stretch look more random: punctuation may have cut it off a key.
    """
    sums = np.concatenate([[0.0], np.cumsum(ratios[symbols[:-1], symbols[1:]])])
    edges = np.concatenate([[-1], np.flatnonzero(symbols >= _PUNCTUATION), [len(symbols)]])
    sizes = np.diff(edges) - 1
    found, left = [], [(0, len(symbols))]
    while left:
        a, b = left.pop()
        if b - a < LEAST_JUDGED:
            continue
        least = np.minimum.accumulate(sums[a : b - LEAST_JUDGED + 1])
        gains = sums[a + LEAST_JUDGED - 1 : b] - least
        last = int(gains.argmax())
        if gains[last] < THRESHOLD:
            continue
        start, end = a + int(sums[a : a + last + 1].argmin()), a + last + LEAST_JUDGED
        first, final = int(np.searchsorted(edges, start, "right")) - 1, int(np.searchsorted(edges, end - 1)) - 1
        first += edges[first + 1] - start == 1 < sizes[first]  # no more than the last letter of a word
        final -= end - 1 - edges[final] == 1 < sizes[final]
        if first > 0 and sizes[first - 1] < LEAST_LEARNED and sums[edges[first] + 1] > sums[edges[first - 1] + 1]:
            first -= 1
        if final < len(sizes) - 1 and sizes[final + 1] < LEAST_LEARNED and sums[edges[final + 2] - 1] > sums[edges[final + 1] - 1]:
            final += 1
        start, end = max(a, int(edges[first]) + 1), min(b, int(edges[final + 1]))
        found.append((start, end))
        left += [(a, start), (end, b)]
    return found


def find_spans(text: str | None, ratios: np.ndarray) -> list[tuple[str, int, int]]:
    """All spans of a text in code points, by start and then by kind; random ones never overlap a known one."""
    data = (text or "").encode("utf-8", "surrogatepass")
    spans = known_spans(data)
    symbols = _SYMBOL[np.frombuffer(data, np.uint8)]
    for _, a, b in spans:
        symbols[a:b] = _SYMBOLS
    for a, b in _runs(symbols < _SYMBOLS, LEAST_JUDGED):
        spans += [("random", int(a) + s, int(a) + e) for s, e in _random_stretches(symbols[a:b], ratios)]
    if not spans or len(data) == len(text):
        return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))
    points = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
    return sorted(((k, int(points[a]), int(points[b])) for k, a, b in spans), key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str | None, spans: list[tuple[str, int, int]], mark: str) -> str | None:
    """The text with each secret, or group of overlapping ones, replaced by the mark."""
    if not spans:
        return text
    out, done = [], 0
    for _, start, end in spans:
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])


def secret_spans(spark: SparkSession, ratios: np.ndarray, text: str | Column) -> Column:
    """Spans of the secrets in a text column; a null or empty text has none."""

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        found = ([dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(t, ratios)] for t in each(texts))
        return pa.array(found, pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})))

    return find.asNondeterministic()(text)


def redacted_text(spark: SparkSession, ratios: np.ndarray, text: str | Column, mark: str = "[secret]") -> Column:
    """The text column with its secrets replaced by a mark; null stays null."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array((redact(t, find_spans(t, ratios), mark) for t in each(texts)), pa.string())

    return clean.asNondeterministic()(text)


def run_scan_for_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the known formats, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ratios = fit_ratios(count_transitions(docs))
    found = docs.select("doc_id", secret_spans(spark, ratios, "text").alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[of_kind(kind) for kind in KINDS],
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )

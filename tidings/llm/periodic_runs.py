"""Runs of periodically repeated words: where texts stutter, and the texts without the repeats.

A run is a stretch of words in which words one period apart are the same, at least two periods long, and
which no neighbouring word extends.  A text is cut into blocks at dyadic sizes.  A run with a
period between two and four block lengths holds a whole block that occurs again one period later, so for each size it
is enough to look for every block in the stretch that follows it.  This is done for many blocks at once by
convolution: word numbers are transformed by a number-theoretic transform, exact modulo a prime, which gives the sum of squared
differences between a block and every place of its stretch.  Where the sum is zero, the distance seeds a run,
which is extended to both sides as far as words one distance apart stay the same.

Two kinds of blocks can't lead to a new run and are not transformed: those with a word that doesn't come
again within the stretch, and those that lie with their stretch inside a run already found whose period fits into the block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.texts import each

#: Least number of words of a run.
MIN_WORDS = 12

#: A prime with roots of unity of order 2^27, and a generator of its units; products of two residues fit into 64 bits.
PRIME = 15 * 2**27 + 1
GENERATOR = 31

#: Numbers that are transformed at once, and words of short texts searched together; memory bounds that never change a result.
CHUNK_NUMBERS = 1 << 18
CHUNK_WORDS = 20_000

#: Two primes and bases for fingerprints of word sequences.
_PRINTS = ((2147483647, 1103515245), (2147483629, 1220703125))


@lru_cache(None)
def _twiddles(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    powers = np.ones(1, np.int64)
    step = pow(root, -1 if inverse else 1, PRIME)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * pow(step, len(powers), PRIME) % PRIME])
    return powers


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of every row modulo PRIME; row lengths are powers of two.  The inverse is not divided by the length."""
    size = rows.shape[1]
    done = rows.reshape(len(rows), size, 1) % PRIME
    while done.shape[1] > 1:  # halves the rows left to join and doubles the length of what is joined
        left, right = done[:, : done.shape[1] // 2], done[:, done.shape[1] // 2 :]
        turned = right * _twiddles(2 * done.shape[2], inverse) % PRIME
        done = np.concatenate([left + turned, left - turned], axis=2) % PRIME
    return done[:, 0]


def recurrences(words: np.ndarray, starts: np.ndarray, block: int, nearest: int, farthest: int) -> tuple[np.ndarray, np.ndarray]:
    """(block start, distance) of every place where a block occurs again at a distance in the given range.

    The sum of squared differences is exact modulo PRIME: equal words always give zero.
    """
    reach = farthest - nearest + block
    size = 1 << (reach - 1).bit_length()
    padded = np.concatenate([words, np.full(farthest + block, -1)])
    found_starts, found_distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first in range(0, len(starts), max(CHUNK_NUMBERS // size, 1)):
        some = starts[first : first + max(CHUNK_NUMBERS // size, 1)]
        blocks = padded[some[:, None] + np.arange(block)]
        window = padded[some[:, None] + nearest + np.arange(reach)]
        turned = np.zeros((len(some), size), np.int64)
        turned[:, 0], turned[:, size - block + 1 :] = blocks[:, 0], blocks[:, :0:-1]  # back to front, so that the product correlates
        wide = np.zeros((len(some), size), np.int64)
        wide[:, :reach] = window
        products = transform(transform(turned) * transform(wide) % PRIME, inverse=True) * pow(size, -1, PRIME) % PRIME
        squares = np.zeros((len(some), reach + 1), np.int64)
        np.cumsum(window * window % PRIME, axis=1, out=squares[:, 1:])
        sums = (blocks * blocks % PRIME).sum(1)[:, None] + squares[:, block:] - squares[:, :-block]
        at, distance = np.nonzero((sums - 2 * products[:, : reach - block + 1]) % PRIME == 0)
        found_starts.append(some[at])
        found_distances.append(distance + nearest)
    return np.concatenate(found_starts), np.concatenate(found_distances)


class _Prints:
    """Prefix fingerprints of a word sequence, to compare stretches of any length at once."""

    def __init__(self, words: np.ndarray):
        self.tables = []
        for prime, base in _PRINTS:
            powers = np.ones(1, np.int64)
            while len(powers) <= len(words):
                powers = np.concatenate([powers, powers * pow(base, len(powers), prime) % prime])
            terms = (words + 1) * powers[: len(words)] % prime
            self.tables.append((prime, powers, np.concatenate([[0], np.cumsum(terms)]) % prime))

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches of ``length`` words from ``a`` and from ``b`` (a <= b) agree."""
        equal = np.ones(len(a), bool)
        for prime, powers, sums in self.tables:
            equal &= (sums[a + length] - sums[a]) % prime * powers[b - a] % prime == (sums[b + length] - sums[b]) % prime
        return equal


def _extended(prints: _Prints, size: int, starts: np.ndarray, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The longest stretch around each start in which every word equals the one a distance later: (first, end) of its earlier words."""
    forward, backward = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    step = 1 << size.bit_length()
    while step := step >> 1:  # lengths grow by halving steps, as in a binary search
        for_more = np.flatnonzero(starts + distances + forward + step <= size)
        ahead = starts[for_more] + forward[for_more]
        forward[for_more] += step * prints.same(ahead, ahead + distances[for_more], np.full(len(ahead), step))
        for_more = np.flatnonzero(starts - backward - step >= 0)
        behind = starts[for_more] - backward[for_more] - step
        backward[for_more] += step * prints.same(behind, behind + distances[for_more], np.full(len(behind), step))
    return starts - backward, starts + forward


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """(start, length, period) of every run in a sequence of word numbers, by start and period."""
    size = len(words)
    runs: dict[tuple[int, int], int] = {}  # by start and end, the smallest period
    if size < min_words:
        return np.zeros((0, 3), np.int64)
    order = np.argsort(words, kind="stable")
    again = np.full(size, 2 * size)  # how far each word is from its next occurrence
    follows = words[order[1:]] == words[order[:-1]]
    again[order[:-1][follows]] = np.diff(order)[follows]
    inside = np.zeros(size, np.int64)  # the end of a run that covers a word and whose period fits into a block
    waiting: list[tuple[int, int, int]] = []
    prints, block, nearest = None, 2, 1
    while nearest <= size // 2:
        farthest = min(4 * block - 2, size // 2)
        for start, end, _ in (run for run in waiting if run[2] <= block):
            np.maximum(inside[start:end], end, out=inside[start:end])
        waiting = [run for run in waiting if run[2] > block]
        starts = np.arange(0, size - block - nearest + 1, block)
        recurs = np.maximum.reduceat(again, np.arange(0, size, block))[: len(starts)] <= farthest
        starts = starts[recurs & (inside[starts] < np.minimum(starts + farthest + block, size))]
        if len(starts):
            starts, distances = recurrences(words, starts, block, nearest, farthest)
            prints = prints or _Prints(words)
            first, end = _extended(prints, size, starts, distances)
            long_enough = (end - first >= distances) & (end - first + distances >= min_words)
            found = np.unique(np.stack([first, end + distances, distances])[:, long_enough], axis=1).T
            for a, b, period in found.tolist():
                if runs.get((a, b), period + 1) > period and np.array_equal(words[a : b - period], words[a + period : b]):
                    runs[a, b] = period
                    waiting.append((a, b, period))
        nearest, block = farthest + 1, 2 * block
    return np.array(sorted((a, b - a, period) for (a, b), period in runs.items()), np.int64).reshape(-1, 3)


def _numbered(texts: Iterator[str | None]) -> Iterator[tuple[list[list[bytes]], np.ndarray]]:
    """Groups of short texts, or one long one: the words of each, and all their numbers with a number of its own after every text."""
    group: list[list[bytes]] = []

    def numbered() -> tuple[list[list[bytes]], np.ndarray]:
        fresh = count()
        numbers: defaultdict[bytes, int] = defaultdict(fresh.__next__)
        parts = []
        for words in group:
            parts += [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), np.array([next(fresh)])]
        return group, np.concatenate(parts)

    total = 0
    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").split()  # only ASCII white space parts the words
        if group and total + len(words) > CHUNK_WORDS:
            yield numbered()
            group, total = [], 0
        group.append(words)
        total += len(words)
    if group:
        yield numbered()


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by single spaces, without those that follow the first period of a run."""
    repeats = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        repeats[start + period] += 1
        repeats[start + length] -= 1
    if runs:
        words = [words[i] for i in np.flatnonzero(np.cumsum(repeats[:-1]) == 0)]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def runs_and_rest(text: Column | str, min_words: int = MIN_WORDS) -> Column:
    """(runs, collapsed) of a text column.

    ``runs`` lists (start, length, period) in words, by start and period; ``collapsed`` is the text without the repeats, its words joined by
    single spaces.  Null texts and those without words have no runs and an empty rest.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    @F.arrow_udf("struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def search(texts: pa.Array) -> pa.Array:
        all_runs, rests = [], []
        for group, numbers in _numbered(each(texts)):
            found = find_runs(numbers, min_words)
            ends = np.cumsum([len(words) + 1 for words in group])
            cuts = np.searchsorted(found[:, 0], ends)
            first = offset = 0
            for words, end, last in zip(group, ends.tolist(), cuts.tolist(), strict=True):
                runs = [(start - offset, length, period) for start, length, period in found[first:last].tolist()]
                all_runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs])
                rests.append(_collapsed(words, runs))
                first, offset = last, end
        return pa.StructArray.from_arrays([pa.array(all_runs, kind), pa.array(rests, pa.string())], ["runs", "collapsed"])

    return search.asNondeterministic()(text)


def describe_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The number of runs of every text, its longest one, and digests of all runs and of the text without repeats.

    Every row is described for itself, repeated ones too.  Without runs, the columns of the longest one are null.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), runs_and_rest(text).alias("of")).select("doc_id", "of.*")
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("short"))))
    described = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), line.alias("lines"), "collapsed")
    return described.select(
        "doc_id",
        "n_runs",
        (-F.col("longest.back")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.short")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.short")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("lines", lambda r: F.concat(r, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

"""Periodic runs against a search at every distance."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tidings.llm import periodic_runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for distance in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[distance:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i - start >= max(distance, 12 - distance):
                    found.setdefault((start, i + distance), distance)
                start = None
    return sorted((start, end - start, period) for (start, end), period in found.items())


def stuttering(rng: random.Random) -> list[int]:
    words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(120))]
    for _ in range(rng.randrange(4)):
        if len(words) > 20:
            start, period, end = rng.randrange(len(words)), rng.randrange(1, 40), rng.randrange(len(words))
            for i in range(start + period, end):
                words[i] = words[i - period]
    return words


def test_transform_and_back():
    rows = np.random.default_rng(1).integers(0, periodic_runs.PRIME, (3, 64))
    back = periodic_runs.transform(periodic_runs.transform(rows), inverse=True)
    assert (back * pow(64, -1, periodic_runs.PRIME) % periodic_runs.PRIME == rows).all()


def test_same_runs_as_a_search_at_every_distance():
    rng = random.Random(13)
    for _ in range(1000):
        words = stuttering(rng)
        assert list(map(tuple, periodic_runs.find_runs(np.array(words, np.int64)).tolist())) == all_runs(words)


def test_texts_in_a_table(spark, monkeypatch):
    rng = random.Random(14)
    texts = [None, "", " \t\n", "a", "a b " * 6, "a b " * 6, "é " * 11, "é " * 12, "x y " * 40_000, "one\x1ctwo " * 20]
    texts += [" ".join(f"w{w}" for w in stuttering(rng)) for _ in range(300)]
    docs = spark.createDataFrame([(i if i else None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    described = periodic_runs.describe_runs(docs.withColumns({"runs": F.lit(1), "start": F.lit("x"), "collapsed": F.lit(None)}))
    for row in described.collect():
        words = (texts[row["doc_id"] or 0] or "").encode().split()
        runs = all_runs(words) if len(words) < 10_000 else [(0, len(words), 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None, None, None))
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *best)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(kept).hexdigest()
    assert periodic_runs.describe_runs(docs.limit(0)).count() == 0

"""Importance resampling against a plain computation of every weight and a full sort."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidings.llm import resampling


def features(text: str | None) -> list[int]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def drawn(docs: list[tuple], target: list[str], percent: int) -> list[tuple]:
    corpus, wanted = (Counter(f for text in texts for f in features(text)) for texts in ([t for _, t in docs], target))
    s_all, t_all = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    rows = []
    for doc_id, text in docs:
        found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[f] + 1) * s_all / ((corpus[f] + 1) * t_all))) for f in found)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((doc_id, len(found), weight, score))
    eligible = sorted((r for r in rows if r[1] >= 57), key=lambda r: (-r[3], r[0] if r[0] is not None else -1))  # 57 features: 20 words
    ranks = {id(r): place + 1 for place, r in enumerate(eligible[: percent * len(eligible) // 100])}
    return sorted(((*r, ranks.get(id(r))) for r in rows), key=str)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    words = [*"ABCDEFGH", "don't", "x" * 300, "übung", "中文", "12", "a_b", "river", "stone"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(600)]
    odd = [(None, None), (700, ""), (701, "?!"), (702, "one two"), (None, docs[3][1]), docs[5], docs[5], (703, "river stone " * 30_000)]
    return docs + odd, ["the river runs over stone and stone 12", "übung river"]


@pytest.mark.parametrize("percent", [0, 5, 37, 100])
def test_same_as_a_full_sort(spark, texts, percent, monkeypatch):
    monkeypatch.setattr(resampling, "CHUNK_WORDS", 1000)
    docs = spark.createDataFrame(texts[0], "doc_id long, text string").withColumns({"score": F.lit("x"), "weight": F.lit(0), "row": F.lit(1)})
    target = spark.createDataFrame([(t,) for t in texts[1]], "text string")
    found = resampling.draw(docs, target, percent=percent)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=str) == drawn(*texts, percent)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(i, "word " * 25) for i in range(40)], "doc_id long, text string")
    assert resampling.draw(none, some).count() == 0
    assert resampling.draw(some, none).where("rank is not null").count() == 2


def test_cutoff_with_a_coarse_sketch(spark):
    rng = random.Random(3)
    scores = [int(rng.gauss(0, 300)) for _ in range(5000)] + [77] * 3000
    table = spark.createDataFrame([(s,) for s in scores], "score long")
    for wanted in (1, 400, 2900, 8000):
        assert resampling.cutoff_score(table, wanted, len(scores), error=0.2) == sorted(scores, reverse=True)[wanted - 1]

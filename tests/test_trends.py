"""Keywords by TextRank, and the relations between them."""

from __future__ import annotations

from collections import Counter

import pytest

from tidings.operators import trends

TEXTS = {"a": "red green red blue blue green violet", "b": "green red", "c": "red red", "d": "", "e": "नीला red पीला नीला"}


def expected_scores(words: list[str]) -> dict[str, float]:
    links = Counter(pair for a, b in zip(words, words[1:]) if a != b for pair in ((a, b), (b, a)))
    out = Counter()
    for (a, _), n in links.items():
        out[a] += n
    scores = dict.fromkeys(out, 1.0)
    for _ in range(trends.TEXTRANK_ROUNDS):
        scores = {w: 0.15 + 0.85 * sum(scores[a] * n / out[a] for (a, b), n in links.items() if b == w) for w in scores}
    return scores


def test_keywords_are_ranked_without_a_shuffle(spark, capsys):
    corpus = spark.createDataFrame([(url, text.split()) for url, text in TEXTS.items()] + [("f", None)], "url string, tokens array<string>").coalesce(1)
    found = trends.textrank_keywords(corpus, top=3)
    for url, text in TEXTS.items():
        scores = expected_scores(text.split())
        best = sorted(scores, key=lambda w: (-round(scores[w], 9), w))[:3]
        rows = sorted((r for r in found.collect() if r["url"] == url), key=lambda r: r["kw_rank"])
        assert [(r["keyword"], r["kw_rank"]) for r in rows] == [(w, i + 1) for i, w in enumerate(best)]
        assert [r["score"] for r in rows] == pytest.approx([scores[w] for w in best])
    capsys.readouterr()
    found.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_relations_weigh_shared_documents_by_topics(spark, capsys):
    keywords = spark.createDataFrame([("a", "red"), ("a", "blue"), ("b", "red"), ("b", "blue"), ("c", "red"), ("c", "green"), ("d", "green"), ("e", "x"), ("e", "y")], "url string, keyword string")
    topics = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [1.0, 0.0]), ("c", [1.0, 0.0]), ("d", [0.0, 1.0])], "url string, topics array<double>")
    found = trends.keyword_relations(keywords, topics)
    rows = {(r["keyword_a"], r["keyword_b"]): (r["co_docs"], r["topic_overlap"], r["strength"]) for r in found.collect()}
    half = 0.5**0.5
    assert rows.keys() == {("blue", "red"), ("green", "red"), ("x", "y")}
    assert rows["blue", "red"] == pytest.approx((2, 1.0, 2.0)) and rows["green", "red"] == pytest.approx((1, half, (1 + half) / 2))
    assert rows["x", "y"] == (1, None, 0.5)

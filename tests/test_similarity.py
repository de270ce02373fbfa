"""Exact cosines of candidate pairs, and the term counts below them."""

from __future__ import annotations

import math
import re

import pytest

from tidings.operators import similarity, terms

DOCS = {"a": "red red green blue", "b": "red green green", "c": "blue violet", "d": "violet red blue blue", "e": ""}


@pytest.fixture(scope="module")
def counted(spark):
    corpus = spark.createDataFrame([(url, text.split()) for url, text in DOCS.items()], "url string, tokens array<string>")
    return terms.annotate_terms(corpus)


@pytest.fixture(scope="module")
def forward(counted):
    return terms.forward_index(counted, terms.term_idf(counted, len(DOCS)))


def test_terms_are_counted_within_each_document(counted):
    rows = {(r["url"], r["term"]): (r["tf"], r["n_tokens"]) for r in counted.collect()}
    expected = {(url, w): (text.split().count(w), len(text.split())) for url, text in DOCS.items() for w in text.split()}
    assert rows == expected


def test_counting_terms_shuffles_and_aggregates_nothing(counted, capsys):
    counted.explain()
    assert not re.search("Exchange|Aggregate", capsys.readouterr().out)


@pytest.mark.parametrize("common_df", [1, 2, 3, 100])
def test_weights_do_not_depend_on_which_terms_are_common(counted, forward, common_df):
    found = terms.forward_index(counted, terms.term_idf(counted, len(DOCS)), common_df)
    assert sorted(found.drop("doc").collect()) == sorted(forward.drop("doc").collect())
    assert found.count() == counted.count()


@pytest.mark.parametrize("held_postings", [1, 5, 1000])
def test_cosines_do_not_depend_on_how_documents_are_dealt(forward, held_postings):
    vectors = {}
    for r in forward.collect():
        vectors.setdefault(r["url"], {})[r["term"]] = r["weight"]
    norm = {url: math.sqrt(sum(w * w for w in v.values())) for url, v in vectors.items()}
    expected = {
        (a, b): sum(w * vectors[b][t] for t, w in vectors[a].items() if t in vectors[b]) / norm[a] / norm[b]
        for a in vectors for b in vectors if a != b and vectors[a].keys() & vectors[b].keys()
    }
    pairs = similarity.candidate_pairs(forward)
    found = similarity.pair_cosine(pairs, forward, terms.doc_weights(forward), held_postings)
    cosines = {(r["url"], r["candidate_url"]): r["cosine"] for r in found.collect()}
    assert cosines == pytest.approx(expected)
    assert all(cosines[pair] == cosines[pair[::-1]] for pair in cosines)
    between = similarity.cosine_between(pairs, forward, forward, held_postings)
    assert {(r["url"], r["candidate_url"]): r["cosine"] for r in between.collect()} == pytest.approx(expected)


def test_documents_can_go_by_numbers(counted):
    forward = terms.forward_index(counted, terms.term_idf(counted, len(DOCS))).localCheckpoint()
    by_url = similarity.pair_cosine(similarity.candidate_pairs(forward), forward, terms.doc_weights(forward))
    pairs = similarity.candidate_pairs(forward, key="doc")
    assert [kind for _, kind in pairs.dtypes] == ["bigint", "bigint"]
    by_number = similarity.pair_cosine(pairs, forward, terms.doc_weights(forward, "doc"), key="doc")
    assert by_url.count() > 0
    assert sorted(by_number.collect()) == sorted(by_url.collect())


def test_only_candidates_are_gathered_from_the_other_index(spark, forward, monkeypatch):
    gathered = []
    vectors = similarity._vectors

    def watched(rows, *args):
        gathered.append({r["url"] for r in rows.select("url").distinct().collect()})
        return vectors(rows, *args)

    monkeypatch.setattr(similarity, "_vectors", watched)
    pairs = spark.createDataFrame([("a", "b"), ("c", "b")], "url string, candidate_url string")
    found = similarity.cosine_between(pairs, forward, forward)
    assert [(r["url"], r["candidate_url"]) for r in found.collect()] == [("a", "b")]
    assert gathered == [{"a", "b", "c", "d"}, {"b"}]


def test_a_vector_travels_to_few_tasks():
    for postings in (1, 10**6, 10**7, 10**8):
        blocks, shares = similarity._grid(postings, similarity.HELD_POSTINGS)
        assert blocks * shares >= similarity.LEAST_TASKS
        assert blocks * similarity.HELD_POSTINGS >= postings
        assert blocks + shares <= 2 * math.isqrt(similarity.LEAST_TASKS) + 1 + 2 * postings // similarity.HELD_POSTINGS


def test_a_vector_without_weight_has_no_cosine(spark):
    forward = spark.createDataFrame([("a", "red", 0.0), ("b", "red", 1.0), ("c", "blue", 1.0)], "url string, term string, weight double")
    pairs = spark.createDataFrame([("a", "b"), ("b", "c"), ("b", "gone")], "url string, candidate_url string")
    found = similarity.pair_cosine(pairs, forward, terms.doc_weights(forward))
    assert [tuple(r) for r in found.collect()] == [("a", "b", None)]


def test_pairs_are_not_joined_with_their_single_terms(forward, capsys):
    similarity.pair_cosine(similarity.candidate_pairs(forward).localCheckpoint(), forward.localCheckpoint(), terms.doc_weights(forward.localCheckpoint())).explain()
    assert not re.search(r"Join \[[^\]]*term#", capsys.readouterr().out)

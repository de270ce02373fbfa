"""Laws of the learned models, on the smallest tables plus documents built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidings.operators import models
from tidings.plans import clicks
from tidings.plans.corpus import corpus_index
from tidings.session import scratch_folder


def _corpus_with_twins(spark, small):
    corpus = corpus_index(spark, small).corpus
    first = corpus.where(F.size("tokens") > 3).orderBy("url").first()
    # A made-up copy of a real document under another URL: its outputs must equal the original's.
    twin = spark.createDataFrame([("http://twin.example/copy", first["lang"], first["tokens"])], corpus.schema)
    return corpus.unionByName(twin), first["url"]


def test_embeddings_have_fixed_length_and_equal_for_equal_texts(spark, small):
    corpus, original = _corpus_with_twins(spark, small)
    got = {r["url"]: r["embedding"] for r in models.doc_embeddings(corpus, 100, 42).collect()}
    assert all(v is None or len(v) == 100 for v in got.values())
    assert got[original] is not None and np.allclose(got[original], got["http://twin.example/copy"])


def test_click_model_export_reproduces_model(spark):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    day = clicks.last_exposure_day(spark.read.parquet(f"{root}/session_log.parquet"))
    trained = clicks.train_click_model(spark, root, day)
    checked = clicks.export_and_check(trained, trained.nodes)
    worst = checked.agg(F.max(F.abs(F.col("model_probability") - F.col("table_probability")))).first()[0]
    assert worst < 1e-9
    nodes = trained.nodes
    assert nodes.select("tree").distinct().count() == 30
    rows = nodes.collect()
    children = {(r["tree"], r["node"]): (r["left"], r["right"]) for r in rows}

    def depth(tree, node):
        left, right = children[(tree, node)]
        return 0 if left is None else 1 + max(depth(tree, left), depth(tree, right))

    roots = {r["tree"]: min(n for (t, n) in children if t == r["tree"]) for r in rows}
    assert max(depth(t, n) for t, n in roots.items()) <= 8
    assert nodes.where(F.col("feature").isNotNull()).select("feature").subtract(
        trained.days.dictionary.select(F.col("name").alias("feature"))
    ).count() == 0
    probs = checked.select("model_probability").collect()
    assert all(0 < r[0] < 1 for r in probs)


def test_topic_classifiers_recall_their_training_documents(spark):
    words = {"Sports": "goal match team", "World": "summit border treaty", "Autos": "engine wheel motor"}
    rows = [(f"{topic}{i}", f"{text} story{i}".split(), [topic]) for topic, text in words.items() for i in range(12)]
    docs = spark.createDataFrame(rows, "url string, tokens array<string>, category_path array<string>")
    classifiers = models.TopicClassifiers.fit(docs, docs.select("url", "category_path"))
    found = {r["url"]: r["model_categories"] for r in classifiers.labels(docs).collect()}
    assert found == {url: path for url, _, path in rows}


def test_a_word_seen_once_has_a_vector(spark):
    docs = spark.createDataFrame([("a", ["once"]), ("b", ["common", "common"]), ("c", [])], "url string, tokens array<string>")
    found = {r["url"]: r["embedding"] for r in models.doc_embeddings(docs, 4, 1).collect()}
    assert len(found["a"]) == 4 and found["c"] is None


def test_tags_come_with_their_own_words(spark):
    rng = np.random.default_rng(4)
    # Thousands of made-up words, so that any two sharing a slot would mix labels up.
    rows = [(f"d{i}", [f"word{i % 40}x{j}" for j in rng.integers(0, 100, 12)] + ["the", "of"], "A title", [f"Topic{i % 40}", "Sub"]) for i in range(800)]
    docs = spark.createDataFrame(rows, "url string, tokens array<string>, title string, category_path array<string>")
    tags = docs.select("url", F.array(F.element_at("category_path", 1)).alias("tags"))
    root = scratch_folder(spark, "taggers")
    taggers = models.Taggers.fit(docs, docs.select("url", "category_path"), tags, root)
    top = models.top_labels(models._terms(docs, "url"), taggers.categories, 1000, "url")
    assert top.where("abs(aggregate(top, 0D, (t, x) -> t + x.prob) - 1) > 1e-6").count() == 0 and top.count() == 800
    odd = spark.createDataFrame([("new", ["never", "seen"], None, None), ("none", [], "", None), ("null", None, None, None)], docs.schema)
    found = {r["url"]: r for r in taggers.apply(docs.unionByName(odd)).collect()}
    right = [found[url]["categories"][:1] == [":".join(path)] for url, _, _, path in rows]
    assert np.mean(right) > 0.99 and len(found) == 803 and found["new"]["categories"] == found["none"]["categories"] != []
    assert spark.read.parquet(f"{root}/tag").count() == taggers.tags.count()


def test_near_copies_have_near_embeddings_and_others_do_not(spark):
    rng = np.random.default_rng(6)
    words = [[f"t{topic}w{j}" for j in range(60)] for topic in range(5)]
    texts = [[*rng.choice(words[i % 5], 80), *rng.choice(["the", "of", "and"], 40)] for i in range(100)]
    copies = [[*text[:-2], "changed", "words"] for text in texts]
    docs = spark.createDataFrame([(i, [str(w) for w in t]) for i, t in enumerate(texts + copies)], "url long, tokens array<string>")
    found = {r["url"]: np.array(r["embedding"]) for r in models.doc_embeddings(docs, 100, 1).collect()}

    def likeness(a: int, b: int) -> float:
        return found[a] @ found[b] / np.linalg.norm(found[a]) / np.linalg.norm(found[b])

    assert np.mean([likeness(i, i + 100) >= 0.9 for i in range(100)]) >= 0.9
    assert np.mean([likeness(i, i + 5) for i in range(90)]) > np.mean([likeness(i, i + 1) for i in range(90)]) + 0.5
    again = {r["url"]: r["embedding"] for r in models.doc_embeddings(docs.repartition(7), 100, 1).collect()}
    assert all(found[i].tolist() == again[i] for i in found)


def test_best_labels_are_the_same_from_many_blocks_and_count_every_label(spark):
    rows = [("x", "b", 0.5), ("x", "a", 0.5), ("x", "c", 1.0), ("y", "c", 0.25), ("y", "d", 3.0), ("", "a", 1.0)]
    weights = spark.createDataFrame(rows, "term string, label string, weight double")
    terms = spark.createDataFrame([(1, "x", 2), (1, "y", 4), (2, "x", 1), (3, "unknown", 1), (None, "y", 1)], "id long, term string, n long")
    for held in (100, 2):
        found = {r["id"]: [tuple(e) for e in r["top"]] for r in models.top_labels(terms, weights, 3, "id", held).collect()}
        assert found == {1: [("d", 12 / 17), ("c", 3 / 17), ("a", 1 / 17)], 2: [("c", 0.5), ("a", 0.25), ("b", 0.25)], None: [("d", 3 / 3.25), ("c", 0.25 / 3.25)]}


@pytest.mark.parametrize("held_terms", [1, 1000])
def test_weights_are_added_without_a_row_for_each_word(spark, capsys, held_terms):
    texts = {"a": "red red blue", "b": "blue green", "c": "green", "d": ""}
    docs = spark.createDataFrame([(url, text.split()) for url, text in texts.items()] + [("e", None)], "url string, tokens array<string>")
    weights = spark.createDataFrame([("red", 1.0, -1.0), ("blue", 0.5, 4.0)], "term string, x double, y double")
    found = models.weighed(docs, weights, held_terms)
    sums = {url: [0, 0.0, 0.0] for url in [*texts, "e"]}
    for r in found.collect():
        sums[r["url"]] = [old + new for old, new in zip(sums[r["url"]], [r["known"], *r["sums"]])]
    assert sums == {"a": [3, 2.5, 2.0], "b": [1, 0.5, 4.0], "c": [0, 0, 0], "d": [0, 0, 0], "e": [0, 0, 0]}
    capsys.readouterr()
    found.explain()
    assert "Join" not in capsys.readouterr().out

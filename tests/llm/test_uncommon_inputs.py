"""Inputs on which the training-data operators must not lose text or mix rows up; all texts and keys are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tidings.llm import chat, language_id, mixing, secrets, simhash

WORDS = {"aa": ["talo", "kala", "vesi", "maa"], "bb": ["strych", "mlha", "prst", "krk"], "cc": ["cœur", "être", "forêt", "là"]}


def test_every_language_is_learned_despite_copies_and_long_texts(spark):
    rng = random.Random(1)
    rows = [("aa", " ".join(rng.choices(WORDS["aa"], k=12))) for _ in range(700)]
    rows += [("bb", "mlha krk prst strych")] * 20_000 + [("cc", " ".join(rng.choices(WORDS["cc"], k=30_000)))]
    docs = spark.createDataFrame(rows, "lang string, text string")
    texts, languages = language_id.labelled_sample(docs, "text", "lang")
    assert {name: languages.count(name) for name in WORDS} == {"aa": language_id.SAMPLE_TEXTS, "bb": 1, "cc": 1}
    assert max(map(len, texts)) <= language_id.SAMPLE_CHARS
    model = language_id.fit(texts, languages)
    assert model.predict([" ".join(WORDS[name]) for name in WORDS])[0] == list(WORDS)


def test_a_path_before_a_key_stays(spark):
    rng = random.Random(2)
    folders = ["src", "main", "lib", "core", "util", "test", "docs", "data"]
    texts = ["/".join(rng.choices(folders, k=8)) + " is where the files of this project are kept" for _ in range(200)]
    texts += ["token=" + "".join(rng.choices(secrets.ALPHABET[:62].decode(), k=30)) for _ in range(300)]
    ratios = secrets.fit_ratios(secrets.count_transitions(spark.createDataFrame([(t,) for t in texts], "text string")))
    path = "/".join(folders * 3) + "/"
    for _ in range(50):
        key = "".join(rng.choices(secrets.ALPHABET[:62].decode(), k=40))
        (kind, start, end), = secrets.find_spans(path + key, ratios)
        assert kind == "random" and end == len(path) + 40 and len(path) - 5 <= start <= len(path)


def test_conversations_with_large_ids_beside_none(spark):
    ids = [None, 2**53, 2**53 + 1, 2**60 + 1, -7]
    rows = [(i, seq, 0, kind, "user", text) for i in ids for seq, kind, text in [(0, "start", None), (1, "delta", f"hello {i}")]]
    events = spark.createDataFrame(rows, "conv_id long, seq long, message long, kind string, role string, text string")
    found = {r["conv_id"]: chat.parse(r["formatted"]) for r in chat.fold_events(events.coalesce(1)).collect()}
    assert found == {i: [("user", f"hello {i}")] for i in ids}
    assert chat.fold_events(events.limit(0)).count() == 0


def test_mixing_learns_from_labels_that_have_documents(spark):
    docs = spark.createDataFrame([(i % 60, f"{'good' if i % 2 else 'poor'} text {i}", {"k": i}) for i in range(120)], "doc_id long, text string, tags map<string, int>")
    labels = spark.range(50_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 1, "a").otherwise("b").alias("domain"))
    weighed = mixing.weigh(docs, labels, ["a", "b"]).checkpoint()
    right = F.col("probabilities")[0] > 0.5
    assert weighed.where(right == F.col("text").startswith("good")).count() == 120
    assert mixing.mix(weighed, {"a": 0.9, "b": 0.1}).count() == 120


def test_links_at_a_larger_distance_are_complete(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(60)}
    prints |= {fp ^ sum(1 << b for b in rng.sample(range(64), 7)) for fp in prints}
    signed = sorted(int(x) for x in np.array(sorted(prints), np.uint64).view(np.int64))
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 7}
    table = spark.createDataFrame([(fp,) for fp in signed], "fp long")
    assert {tuple(r) for r in simhash.links(table, 7).collect()} == expected

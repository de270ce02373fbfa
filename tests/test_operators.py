"""Hand-worked cases and laws of the operators, on small rows built here."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidings.functions.text import decode_payload
from tidings.operators import clicks, enrich, graph, similarity, store
from tidings.sources import formats, sinks
from tidings.sources.rules import load_rules

UTC = dt.timezone.utc


def test_rerank_moves_near_copies_last(spark):
    related = spark.createDataFrame(
        [("a", 1, "b", 0.95), ("a", 2, "c", 0.7), ("a", 3, "d", 0.69), ("a", 4, "e", 0.2)],
        "url string, pos int, related_url string, score double",
    )
    got = [(r["related_url"], r["score"]) for r in similarity.rerank_related(related).orderBy("rank").collect()]
    assert got == [("d", 0.69), ("e", 0.2), ("c", -0.7), ("b", -0.95)]
    edges = similarity.similarity_edges(related).collect()
    assert [(r["threshold"], r["related_url"]) for r in edges] == [(0.9, "b")]


def test_components_named_by_least_member(spark):
    edges = spark.createDataFrame([("1", "2"), ("3", "2"), ("4", "5")], "src string, dst string")
    got = {r["node"]: (r["component"], r["component_size"]) for r in graph.connected_components(edges).collect()}
    assert got == {"1": ("1", 3), "2": ("1", 3), "3": ("1", 3), "4": ("4", 2), "5": ("4", 2)}


def test_components_of_a_long_chain_converge(spark):
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(200)], "src string, dst string")
    comps = graph.connected_components(edges)
    assert comps.select("component").distinct().collect()[0][0] == "n000"
    assert comps.count() == 201


SAMPLES = [("r1\t1\ta:1\tu:x:0",), ("r2\t0\ta:0\ta:2",), ("r3\t2\ta:-1",)]


def _samples(spark):
    lines = spark.createDataFrame([(dt.date(2026, 2, 1), line) for (line,) in SAMPLES], "day date, line string")
    return clicks.parse_samples(lines)


def test_feature_counts_and_coverage(spark):
    samples = _samples(spark)
    assert {r["name"]: r["n"] for r in clicks.feature_counts(samples).collect()} == {"a": 4, "u:x": 1}
    cov = {(r["name"], r["is_total"]): tuple(r[2:]) for r in clicks.feature_coverage(samples).collect()}
    assert cov == {("a", False): (1, 3, 1, 1), ("u:x", False): (1, 0, 0, 0), ("total", True): (3, 3, 3, 3)}


def test_extend_dictionary_and_encode(spark):
    old = spark.createDataFrame([("a", 1), ("z", 7)], "name string, id long")
    names = spark.createDataFrame([("a",), ("u:x",), ("b",)], "name string")
    d = {r["name"]: (r["id"], r["is_new"], r["used"]) for r in clicks.extend_dictionary(old, names).collect()}
    assert d == {"a": (1, False, True), "z": (7, False, False), "b": (8, True, True), "u:x": (9, True, True)}
    samples = clicks.with_row_ids(_samples(spark).limit(1))
    dictionary = clicks.extend_dictionary(old, names)
    enc = clicks.encode_samples(samples, dictionary).first()
    assert enc["label"] == "1" and [(f["id"], f["value"]) for f in enc["features"]] == [(1, 1.0), (9, 0.0)]
    line = enc.asDict()
    out = spark.createDataFrame([(dt.date(2026, 2, 1), line["label"], line["features"])], "day date, label string, features array<struct<id:long,value:double>>")
    assert out.select(sinks.libsvm_line(F.col("label"), F.col("features"))).first()[0] == "1 1:1 9:0"


def test_encode_fails_on_unknown_name(spark):
    samples = clicks.with_row_ids(_samples(spark))
    small = spark.createDataFrame([("a", 1)], "name string, id long")
    with pytest.raises(clicks.UnknownFeature):
        clicks.encode_samples(samples, small).collect()
    dropped = clicks.encode_samples(samples, small, on_unknown="drop").collect()
    assert all(f["id"] == 1 for r in dropped for f in r["features"])


def test_auc_counts_ties_half(spark):
    scored = spark.createDataFrame(
        [("p", 0.9, "1"), ("p", 0.5, "1"), ("p", 0.5, "0"), ("p", 0.1, "0")], "g string, score double, label string"
    )
    assert clicks.auc_by(scored, ["g"]).first()["auc"] == pytest.approx(0.875)


def test_downsampling_is_reproducible_and_near_rate(spark):
    rows = [(dt.date(2026, 2, 1), f"r{i}", "0" if i % 5 else "1", []) for i in range(20000)]
    samples = spark.createDataFrame(rows, "day date, request_id string, label string, features array<struct<name:string,value:double>>")
    a = clicks.downsample_negatives(samples, 7)
    b = clicks.downsample_negatives(samples.repartition(13), 7)
    assert sorted(r[1] for r in a.collect()) == sorted(r[1] for r in b.collect())
    negatives = 16000
    kept = a.where("label = '0'").count()
    assert abs(kept - 0.1 * negatives) <= 3 * (negatives * 0.1 * 0.9) ** 0.5
    assert a.where("label = '1'").count() == 4000
    other = {r[1] for r in clicks.downsample_negatives(samples, 8).where("label = '0'").collect()}
    assert other != {r[1] for r in a.where("label = '0'").collect()}


def test_changed_docs_keeps_new_and_changed(spark):
    ts = dt.datetime(2026, 3, 1, tzinfo=UTC)
    # Payloads are base64 of short made-up texts.
    h1, h9, h3 = "aDE=", "aDk=", "aDM="
    crawl = spark.createDataFrame([("u1", h1, ts), ("u2", h9, ts), ("u3", h3, ts)], "url string, payload string, fetched_at timestamp")
    hashes = crawl.select("url", F.md5("payload").alias("content_md5")).where("url = 'u1'").unionByName(
        spark.createDataFrame([("u2", "0" * 32)], "url string, content_md5 string")
    )
    got = sorted(r["url"] for r in store.changed_docs(crawl, hashes).collect())
    assert got == ["u2", "u3"]


def test_rules_last_line_wins_and_conflicts_counted(spark):
    rows = [
        ("category_url_prefix", 1, "h.example/s/\tS"),
        ("category_url_prefix", 2, "H.EXAMPLE/s/box\tS:B\r"),
        ("category_url_prefix", 3, "h.example/s/\tS2"),
        ("index_scoring", 1, "# comment"),
        ("index_scoring", 2, ""),
        ("index_scoring", 3, "0\tDEFAULT\t*\t1\t0.5\t0.2\t0"),
    ]
    rules = load_rules(spark.createDataFrame(rows, "file string, line_no int, line string"))
    got = {(r["file"], r["key1"]): (r["value"], r["line_no"], r["n_lines"]) for r in rules.collect()}
    assert got[("category_url_prefix", "h.example/s/")] == (["S2"], 3, 2)
    assert got[("category_url_prefix", "h.example/s/box")] == (["S:B"], 2, 1)
    assert got[("index_scoring", "DEFAULT")] == (["0", "*", "1", "0.5", "0.2", "0"], 3, 1)


def test_upsert_ignores_order_and_batches(spark, small):
    crawl = spark.read.parquet(f"{small}/crawl_docs.parquet")
    whole = sorted(store.upsert_docs(crawl).collect())
    assert sorted(store.upsert_docs(crawl.unionAll(crawl).repartition(5)).collect()) == whole


def test_tuple_text_fields(spark, tmp_path):
    (tmp_path / "t.txt").write_text("(a,f(x),b)\n")
    row = formats.read_tuple_text(spark, [str(tmp_path)]).first()
    assert row["fields"] == ["a", "fx", "b"]


def test_publish_failure_leaves_nothing_visible(spark, tmp_path):
    good = spark.createDataFrame([(1,)], "k int")
    empty = spark.createDataFrame([], "k int")
    root = str(tmp_path / "snap")
    out = sinks.publish_snapshot(spark, {"a": (good, ["k"]), "b": (empty, ["k"])}, root, "v1", ["a", "b"])
    assert [r["published"] for r in out.collect()] == [False, False]
    assert sinks.current_version(spark, root) is None
    sinks.publish_snapshot(spark, {"a": (good, ["k"]), "b": (good, ["k"])}, root, "v2", ["a", "b"])
    assert sinks.current_version(spark, root) == "v2"


def test_later_store_version_wins_among_equal_fetches(spark):
    rows = [("a", "2026-03-01", 1, "old"), ("a", "2026-03-01", 2, "again"), ("b", "2026-03-02", 1, "new"), ("b", "2026-03-01", 2, "late")]
    df = spark.createDataFrame([(u, t, v, x, "h") for u, t, v, x in rows], "url string, fetched_at string, v int, title string, content_md5 string")
    assert {r["url"]: r["title"] for r in store.newest_versions(df, "v").collect()} == {"a": "again", "b": "new"}


def test_components_of_a_long_chain_in_random_order(spark):
    rng = np.random.default_rng(5)
    names = [int(x) for x in rng.permutation(5000)]
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src long, dst long")
    found = graph.connected_components(edges).groupBy("component", "component_size").count().collect()
    assert [tuple(r) for r in found] == [(0, 5000, 5000)]


def test_rules_may_be_absent(spark):
    docs = spark.createDataFrame([("http://h.example/a/1", None, None, None)], "url string, inlink_url string, breadcrumbs array<string>, site_label string")
    rules = load_rules(spark.createDataFrame([("index_scoring", 1, "0\tDEFAULT\t*\t1\t1\t1\t1")], "file string, line_no int, line string"))
    assert [tuple(r) for r in enrich.apply_rules(docs, rules).collect()] == [("http://h.example/a/1", None, None, None, None)]
    assert enrich.publisher_by_prefix(docs, rules).first()["publisher"] is None
    assert enrich.category_by_url_prefix(docs, rules).first()["category_path"] is None


def test_payload_with_a_trailing_newline_is_rejected(spark):
    df = spark.createDataFrame([("aGkaGk=\n",), ("aGkaGkx\n",), ("aGk=",)], "payload string")
    assert [r[0] for r in df.select(decode_payload(F.col("payload"))).collect()] == [None, None, "hi"]

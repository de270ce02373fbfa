"""Hand-worked cases for the text, label and sample column functions."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidings.functions import labels, samples, text


def one(spark, expr, **cols):
    row = spark.createDataFrame([tuple(cols.values())], ", ".join(f"{k} string" for k in cols))
    return row.select(expr.alias("out")).first()["out"]


def test_tokens_keep_marks_and_split_han(spark):
    got = one(spark, text.tokens(F.col("t")), t="Héllo, वर्ल्ड! 中文字 x中y 1²3")
    # Hindi vowel signs stay inside the word; a Han run becomes bigrams; ² is not a decimal digit.
    assert got == ["héllo", "वर्ल्ड", "中文", "文字", "x", "中", "y", "1", "3"]


def test_payload_validation(spark):
    cases = {"": "empty_input", "aGk=": None, "aGk": "decode_failed", "a=Gk": "decode_failed", "//79": "decode_failed"}
    for payload, reason in cases.items():
        assert one(spark, text.payload_reason(F.col("p")), p=payload) == reason, payload


def test_url_parts(spark):
    assert one(spark, text.url_host(F.col("u")), u="http://H.Example:8080/a/b") == "h.example"
    assert one(spark, text.url_authority(F.col("u")), u="http://h.example:80/p") == "h.example:80"
    assert one(spark, text.url_with_lower_host(F.col("u")), u="HTTP://H.EX:80/A") == "HTTP://h.ex:80/A"


def test_parse_scored_labels_skips_empty_and_splits_last_colon(spark):
    got = one(spark, labels.parse_scored_labels(F.col("p")), p="__label__a:b:0.5;;__label__c:1e-05;bad;__label__d:x;")
    assert [(e["label"], e["prob"]) for e in got] == [("a:b", 0.5), ("c", 1e-05)]


def _scored(pairs):
    return ";".join(f"__label__{a}:{p}" for a, p in pairs)


def test_select_categories_cases(spark):
    def pick(pairs):
        return one(spark, labels.select_categories(labels.parse_scored_labels(F.col("p"))), p=_scored(pairs))

    assert pick([("a", 0.6), ("b", 0.25), ("c", 0.15)]) == ["a", "b"]
    assert pick([("a", 0.12), ("b", 0.1)]) == ["a"]
    assert pick([("a", 0.05)]) == ["a"]
    assert pick([]) == []


def test_select_tags_cases(spark):
    def pick(pairs, title):
        expr = labels.select_tags(labels.parse_scored_labels(F.col("p")), F.col("t"))
        return one(spark, expr, p=_scored(pairs), t=title)

    assert pick([("a", 0.5), ("b", 0.06), ("c", 0.04), ("d", 0.0001)], "xdx") == ["a", "b", "d"]
    assert pick([(x, 0.1) for x in "abcdef"], "z") == ["a", "b", "c", "d", "e"]
    assert pick([("a", 0.001), ("b", 0.0005)], "b") == ["b"]


def test_sample_features_split_at_last_colon(spark):
    fields = samples.sample_fields(F.col("l"))
    got = one(spark, F.struct(fields.alias("f"), samples.sample_features(fields).alias("x")), l=" r1\t1\ta:1\tu:x:0\tnocolon\tb:zz \r")
    assert got["f"][:2] == ["r1", "1"]
    assert [(e["name"], e["value"]) for e in got["x"]] == [("a", 1.0), ("u:x", 0.0), ("b", None)]

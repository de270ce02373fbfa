"""Laws of the reports and training sets that have no reference SQL, and hand-worked cases of the others."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidings.operators import clicks, enrich, trending, videos
from tidings.plans import coverage
from tidings.plans.clicks import labelled_days, last_exposure_day, training_segments
from tidings.plans.ingest import rules_of, source_docs
from tidings.session import saved
from tidings.streaming.feed_ctr import FeedReport
from tidings.tables import read_table

UTC = dt.timezone.utc


def test_rule_usage_agrees_with_each_file_and_with_enrichment(spark, small):
    docs = saved(source_docs(read_table(spark, small, "crawl_docs")), "docs")
    rules = rules_of(spark, small)
    usage = coverage.run_rule_usage(spark, small).checkpoint()
    assert usage.where("n_decides > n_matched").count() == 0
    matched = {r["file"]: r["n"] for r in usage.groupBy("file").agg(F.sum("n_matched").alias("n")).collect()}
    alone = {
        "publisher_domain": enrich.publisher_by_domain(docs, rules).where("rule_domain is not null"),
        "publisher_prefix": enrich.publisher_by_prefix(docs, rules).where("rule_prefix is not null"),
        "category_inlink": enrich.category_by_inlink(docs, rules).where("category_path is not null"),
        "category_site_label": enrich.category_by_site_label(docs, rules).where("category_path is not null"),
        "category_crumbs": enrich.category_by_breadcrumb(docs, rules).where("category_path is not null"),
        "category_url_prefix": enrich.category_by_url_prefix(docs, rules).where("rule_prefix is not null"),
    }
    assert matched == {file: df.count() for file, df in alone.items()}
    decided = usage.groupBy(F.col("file").startswith("publisher").alias("p")).agg(F.sum("n_decides").alias("n"))
    applied = enrich.apply_rules(docs, rules)
    assert {r["p"]: r["n"] for r in decided.collect()} == {
        True: applied.where("publisher is not null").count(), False: applied.where("category_path is not null").count()
    }


def test_entries_match_whole_tokens_across_paragraphs(spark):
    # Made-up articles and list lines.
    corpus = spark.createDataFrame([("u1", ["red", "fox", "runs"]), ("u2", ["red", "foxes"]), ("u3", ["fox", "red"])], "url string, tokens array<string>")
    docs = spark.createDataFrame([(f"u{i}", dt.datetime(2026, 3, i, tzinfo=UTC)) for i in (1, 2, 3)], "url string, fetched_at timestamp")
    day = dt.datetime(2026, 3, 1, tzinfo=UTC)
    lines = [("a", day, 1, "old"), ("a", day + dt.timedelta(1), 4, " Red, fox\r"), ("a", day + dt.timedelta(1), 9, "!!"), ("b", day, 2, "red"), ("b", day, 3, ""), ("b", day, 5, "red")]
    lists = trending.current_lists(spark.createDataFrame(lines, "list string, snapshot_at timestamp, line_no long, line string"), day + dt.timedelta(5))
    found = trending.entry_articles(lists, docs, corpus)
    rows = sorted((r["list"], r["rank"], r["entry"], r["n_articles"], r["doc_rank"], r["url"]) for r in found.collect())
    assert rows == [
        ("a", 1, "Red, fox", 1, 1, "u1"), ("a", 2, "!!", 0, 0, None),
        ("b", 1, "red", 3, 1, "u3"), ("b", 1, "red", 3, 2, "u2"), ("b", 1, "red", 3, 3, "u1"),
    ]


def test_videos_half_an_hour_apart_are_related(spark):
    start = dt.datetime(2026, 3, 1, 0, 29, 59, tzinfo=UTC)
    clicked = [(1, 10, 0), (1, 11, 1800), (1, 12, 3601), (2, 10, 0), (2, 10, 5), (2, 11, 5)]
    log = spark.createDataFrame([(u, i, "click", start + dt.timedelta(seconds=s)) for u, i, s in clicked], "user_id long, item_id long, event_type string, event_ts timestamp")
    rows = [tuple(r) for r in videos.related_videos(log).collect()]
    assert sorted(rows) == [(10, 1, 11, 2, 1.0), (11, 1, 10, 2, 1.0)]


def test_feature_shift_ends(spark):
    schema = "features array<struct<name:string,value:double>>"
    old = spark.createDataFrame([([("same", 1.0), ("up", 1.0), ("gone", 1.0)],), ([("same", 3.0), ("up", 2.0), (None, 1.0)],), ([],)], schema)
    new = spark.createDataFrame([([("same", 3.0), ("same", 1.0), ("up", 5.0), ("new", float("nan"))],)], schema)
    rows = {r["name"]: (round(r["old_share"], 3), r["new_share"], r["shift"]) for r in clicks.feature_drift(old, new).collect()}
    assert rows == {"same": (0.667, 1.0, 0.0), "up": (0.667, 1.0, 1.0), "gone": (0.333, 0.0, None), "new": (0.0, 1.0, None)}


def test_every_segment_has_its_own_dictionary(spark, odd, tmp_path):
    day = last_exposure_day(read_table(spark, odd, "session_log"))
    kept = training_segments(spark, odd, day, day, str(tmp_path)).collect()
    original = {r["event_id"]: r for r in labelled_days(spark, odd, day, day).collect()}
    names = {}
    for r in spark.read.parquet(f"{tmp_path}/dictionary").collect():
        assert names.setdefault((r["platform"], r["area"], r["id"]), r["name"]) == r["name"]
    assert kept
    for r in kept:
        decoded = [(names[r["platform"], r["area"], f["id"]], f["value"]) for f in r["features"]]
        assert decoded == [(f["name"], f["value"]) for f in original[r["event_id"]]["features"] if f["name"] is not None]
    assert {e for e, r in original.items() if r["label"] != "0"} <= {r["event_id"] for r in kept}
    old = {(r["name"], r["id"]) for r in read_table(spark, odd, "feature_dictionary").collect()}
    assert all(old <= {(n, i) for (p, a, i), n in names.items() if (p, a) == s} for s in {(p, a) for p, a, _ in names})


def test_late_click_and_replayed_batch_in_feed_report(spark, tmp_path):
    shown = dt.datetime(2026, 3, 1, 23, 30, tzinfo=UTC)
    schema = "event_id long, user_id long, item_id long, event_type string, event_ts timestamp, platform string, area string"
    first = spark.createDataFrame([(1, 1, 7, "expose", shown, "web", None), (2, 1, 8, "expose", shown, "web", None)], schema)
    late = spark.createDataFrame([(3, 1, 7, "click", shown + dt.timedelta(days=1), None, None), (1, 1, 7, "expose", shown, "web", None)], schema)
    report = FeedReport(spark, str(tmp_path))
    report.update(first, 0)
    assert [r["clicked"] for r in report.table().collect()] == [0]
    for _ in range(2):
        report.update(late, 1)
    row = report.table().collect()
    assert [(r["exposures"], r["clicked"], r["ctr"]) for r in row] == [(2, 1, 0.5)]

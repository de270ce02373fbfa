"""Laws of the writing jobs: ingest, clusters, refresh decisions and LIBSVM round trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidings.plans import corpus
from tidings.sources import sinks

UTC = dt.timezone.utc


def test_strict_clusters_nest_in_loose_ones(spark, small):
    clusters = corpus.run_near_duplicate_clusters(spark, small)
    strict = clusters.where(F.col("threshold") == 0.95).select("url", F.col("cluster_id").alias("c95"))
    loose = clusters.where(F.col("threshold") == 0.9).select("url", F.col("cluster_id").alias("c90"))
    joined = strict.join(loose, "url", "left")
    assert joined.where(F.col("c90").isNull()).count() == 0
    assert joined.groupBy("c95").agg(F.countDistinct("c90").alias("n")).where("n > 1").count() == 0


def test_libsvm_round_trip(spark, tmp_path):
    rows = [
        (dt.date(2026, 2, 1), "1", [(1, 1.0), (9, 0.0), (1, 0.5)]),
        (dt.date(2026, 2, 1), "0", []),
        (dt.date(2026, 2, 2), "2", [(3, 1e-05), (4, -2.0)]),
    ]
    df = spark.createDataFrame(rows, "day date, label string, features array<struct<id:long,value:double>>")
    sinks.write_libsvm(df, str(tmp_path / "svm"))
    got = sorted((r["day"], r["line"]) for r in sinks.read_libsvm(spark, str(tmp_path / "svm")).collect())
    assert len(got) == 3 and [d for d, _ in got] == [dt.date(2026, 2, 1), dt.date(2026, 2, 1), dt.date(2026, 2, 2)]
    parsed = {line.split(" ")[0]: line for _, line in got}
    assert parsed["1"] == "1 1:1 9:0 1:0.5" and parsed["0"] == "0"
    value = parsed["2"].split(" ")[1].split(":")[1]
    assert float(value) == 1e-05 and parsed["2"].endswith("4:-2")

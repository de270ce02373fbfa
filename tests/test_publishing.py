"""Versions with competing writers, the features of every document, related lists with a blacklist, and the fresh index."""

from __future__ import annotations

import pytest
from tidings.plans import index
from tidings.plans.clicks import extend_stored_dictionary
from tidings.session import scratch_folder
from tidings.sources import sinks


def test_of_two_writers_one_fails_and_ids_stay_unique(spark):
    store = scratch_folder(spark, "dictionary")
    first = spark.createDataFrame([("a", 1), ("z", 7)], "name string, id long")

    def samples(*names: str):
        return spark.createDataFrame([([(n, 1.0) for n in names],)], "features array<struct<name: string, value: double>>")

    extend_stored_dictionary(samples("b", "a"), first, store)
    number = sinks.snapshot_number(spark, store)
    old = sinks.read_snapshot(spark, store)
    extend_stored_dictionary(samples("c"), first, store)  # meanwhile, another writer has read version 1
    with pytest.raises(sinks.VersionTaken):
        sinks.replace_snapshot(old, store, "late", number)
    extend_stored_dictionary(samples("d"), first, store)
    found = {r["name"]: r["id"] for r in sinks.read_snapshot(spark, store).collect()}
    assert found == {"a": 1, "z": 7, "b": 8, "c": 9, "d": 10} and sinks.snapshot_number(spark, store) == 3


def test_fresh_index_from_the_published_one(spark, odd):
    inputs = index.IndexInputs(spark, odd)
    full_as_of = inputs.as_of - index.FULL_LAG
    out = scratch_folder(spark, "index")
    index.build_full_index(inputs, full_as_of, f"{out}/full", "1")
    side_results = spark.read.parquet(f"{out}/full/tables/1/side_results")
    assert {"related", "cluster_95", "cluster_90", "topics", "embedding"} < set(side_results.columns)
    assert side_results.count() == spark.read.parquet(f"{out}/full/tables/1/features").count() == inputs.window(full_as_of, index.FULL_WINDOW).count()
    published = index.published_index(spark, f"{out}/full")
    found, again = (index.fresh_merge(inputs, inputs.as_of, full_as_of, full) for full in (published, None))
    assert found.count() > 0 and found.exceptAll(again).count() == again.exceptAll(found).count() == 0

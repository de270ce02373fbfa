"""The click model on made-up samples: splits against a plain search, both ways of growing trees, and the release check."""

from __future__ import annotations

import datetime as dt
import random
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidings.operators import boosting, clicks
from tidings.plans.clicks import ReleaseFailed, release_model
from tidings.session import scratch_folder

#: Feature ids as large as in a dictionary of a million names.
SCORE, PLACE, RARE = 7, 999_999, 1_000_000
KIND = "event_id long, label string, features array<struct<id: long, value: double>>"


def made_up_samples(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for event in range(n):
        score, place = rng.random(), rng.randrange(-3, 4)
        features = [(SCORE, score / 2), (SCORE, score / 2), (PLACE, float(place)), (rng.randrange(100, 900_000), 1.0), (50, None)]
        clicked = rng.random() < (0.8 if score > 0.6 and place <= 0 else 0.1)
        rows.append((event, "1" if clicked else "0", [f for f in features if f[1] != 0 and rng.random() < 0.95]))
    return rows + [(n, "0", []), (n + 1, "1", None)]


@pytest.fixture(scope="module")
def frame(spark):
    return boosting.training_frame(spark.createDataFrame(made_up_samples(1500, 1), KIND))


def test_repeated_and_missing_values(frame):
    first = frame.where(F.size("features") == 5).select("features", "x.*").first()
    values = dict(zip(first["ids"], first["values"], strict=True))
    assert first["ids"] == sorted(values) and values[50] == 0.0
    assert values[SCORE] == sum(f["value"] for f in first["features"] if f["id"] == SCORE)


def test_first_split_is_the_best_of_all(frame):
    rows = [(dict(zip(r["x"]["ids"], r["x"]["values"], strict=True)), r["target"]) for r in frame.collect()]
    tree = boosting.train(frame, rounds=1, depth=1).trees[0]

    def score(part: list[float]) -> float:
        return sum(0.5 - y for y in part) ** 2 / (len(part) / 4 + boosting.SHRINKAGE)

    best = 0.0
    for feature in {f for x, _ in rows for f in x}:
        values = [x.get(feature, 0.0) for x, _ in rows]
        for limit in set(boosting.ranged(np.array(values)).tolist()) | {0.0}:
            left, right = [y for v, (_, y) in zip(values, rows) if v <= limit], [y for v, (_, y) in zip(values, rows) if v > limit]
            if min(len(left), len(right)) >= 4:  # a second derivative of a quarter each
                best = max(best, score(left) + score(right) - score(left + right))
    assert tree.gain[0] == pytest.approx(best) and tree.feature[0] in (SCORE, PLACE)


def test_large_nodes_grow_like_small_ones(frame):
    at_once, by_level, mixed = (boosting.train(frame, rounds=3, depth=4, small=small) for small in (10_000, 1, 400))
    tables = [sorted(map(tuple, _paths(model))) for model in (at_once, by_level, mixed)]
    assert tables[0] == tables[1] == tables[2] and len(tables[0]) > 6


def _paths(model: boosting.ClickModel):
    """Every node by its way from the root, since nodes are numbered as they were found."""
    for number, tree in enumerate(model.trees):
        waiting = [(0, "")]
        while waiting:
            node, way = waiting.pop()
            yield number, way, tree.feature[node], tree.threshold[node], round(tree.value[node] if tree.feature[node] < 0 else tree.gain[node], 9)
            if tree.feature[node] >= 0:
                waiting += [(tree.left[node], way + "l"), (tree.right[node], way + "r")]


def test_predicts_clicks_on_new_samples_and_keeps_its_limits(spark, frame):
    model = boosting.train(frame, rounds=10, small=700)
    fresh = boosting.training_frame(spark.createDataFrame(made_up_samples(1000, 2), KIND))
    scored = boosting.model_probability(model, fresh)
    assert clicks.auc_by(scored.withColumn("all", F.lit(0)), ["all"], score="model_probability").first()["auc"] > 0.75
    assert all(g >= boosting.MIN_GAIN for tree in model.trees for g, f in zip(tree.gain, tree.feature, strict=True) if f >= 0)
    assert model.table(spark).where("feature_index is not null and leaf_value is not null").count() == 0


def test_nothing_to_learn_from(spark, frame):
    model = boosting.train(frame.limit(0), rounds=3)
    assert [tree.value for tree in model.trees] == [[0.0]] * 3
    assert {r["model_probability"] for r in boosting.model_probability(model, frame).collect()} == {0.5}


def test_release_is_checked_from_its_files(spark, frame):
    dictionary = spark.range(1, RARE + 1).select("id", F.concat(F.lit("f:"), "id").alias("name"))
    model = boosting.train(frame, rounds=4)
    nodes = boosting.node_table(model.table(spark), dictionary)
    assert boosting.feature_importance(nodes).agg(F.sum("importance")).first()[0] == pytest.approx(1)
    trained = SimpleNamespace(model=model, frame=frame, nodes=nodes, days=SimpleNamespace(dictionary=dictionary))
    released = scratch_folder(spark, "release")
    trees = release_model(spark, trained, dt.date(2026, 3, 30), released)
    assert trees.select("tree").distinct().count() == 4 and spark.read.json(f"{released}/_manifest").first()["day"] == "2026-03-30"
    other = boosting.ClickModel([replace(tree, value=[v + 0.01 for v in tree.value]) for tree in model.trees])
    trained.model, broken = other, scratch_folder(spark, "release")
    with pytest.raises(ReleaseFailed):
        release_model(spark, trained, dt.date(2026, 3, 30), broken)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.json(f"{broken}/_manifest")

"""Boosted-tree click model on sparse samples: training, the exported node table, scoring from it, importances.

Trees are grown with the first and second derivatives of the logistic loss.  A split must reduce the loss by
``MIN_GAIN`` and leave ``MIN_CHILD`` second derivatives on both sides; absent features count as 0.
Nothing is as long as the feature dictionary: samples keep only the features they have, and
derivatives are summed by node, feature and value range for the features that occur.

A level of a tree is one pass over the samples, whose sums are dealt to tasks by node and feature; each task
offers its best split for every node.  Nodes with few samples leave this loop: their samples are brought together,
node by node, and the rest of their subtree is grown in one task with the same functions.  Derivatives are summed as
whole multiples of ``UNIT``, so sums and trees don't depend on the order in which tasks finish.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.session import saved

ROUNDS = 30
DEPTH = 8
STEP = 0.2
MIN_GAIN = 1.0
MIN_CHILD = 1.0

#: Added to second derivatives, which draws the values of small leaves towards zero.
SHRINKAGE = 1.0

#: The fixed unit in which derivatives are summed.
UNIT = 2.0**-28

#: Values are put into ranges that differ by a 32nd to a 64th of the value.
RANGES = 64

#: Nodes with at most so many samples are finished in one task each.
SMALL_NODE = 50_000

#: After so many rounds, the margins of the samples are saved instead of worked out from all trees again.
SAVED_ROUNDS = 5

SPARSE = "struct<ids: array<long>, values: array<double>>"

@dataclass
class Split:
    """The best way to part a node: samples with at most ``threshold`` go left; ``sums`` are theirs."""

    gain: float
    feature: int
    threshold: float
    sums: tuple[int, int, int]


@dataclass
class Tree:
    """A tree as lists by node; a leaf has feature -1.  ``sums`` are derivatives in units and the number of samples."""

    feature: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)
    gain: list[float] = field(default_factory=list)
    sums: list[tuple[int, int, int]] = field(default_factory=list)

    def add(self, sums: tuple[int, int, int], step: float) -> int:
        """A new leaf."""
        new = (-1, 0.0, -1, -1, -step * sums[0] * UNIT / (sums[1] * UNIT + SHRINKAGE), 0.0, sums)
        for column, entry in zip(self.columns(), new, strict=True):
            column.append(entry)
        return len(self.feature) - 1

    def columns(self) -> tuple[list, ...]:
        return self.feature, self.threshold, self.left, self.right, self.value, self.gain, self.sums

    def part(self, node: int, split: Split, step: float) -> list[int]:
        """Makes a leaf an inner node; returns its two new leaves."""
        rest = tuple(a - b for a, b in zip(self.sums[node], split.sums, strict=True))
        self.feature[node], self.threshold[node], self.gain[node] = split.feature, split.threshold, split.gain
        self.left[node], self.right[node] = self.add(split.sums, step), self.add(rest, step)
        return [self.left[node], self.right[node]]

    def graft(self, node: int, rows: list) -> None:
        """Puts a subtree, grown elsewhere, in place of a leaf."""
        at = {0: node} | {row["at"]: len(self.feature) + row["at"] - 1 for row in rows if row["at"]}
        for row in sorted(rows, key=lambda r: r["at"]):
            entry = (row["feature"], row["threshold"], at.get(row["left"], -1), at.get(row["right"], -1), row["value"], row["gain"], (0, 0, 0))
            for column, value in zip(self.columns(), entry, strict=True):
                if row["at"]:
                    column.append(value)
                else:
                    column[node] = value

    def leaves(self, samples: Samples) -> np.ndarray:
        """The leaf of every sample."""
        feature, threshold, left, right = (np.array(column) for column in self.columns()[:4])
        at = np.zeros(samples.size, np.int64)
        while (inner := feature[at] >= 0).any():
            found = samples.ids == feature[at][samples.row]
            value = np.bincount(samples.row[found], samples.values[found], samples.size)
            at = np.where(inner, np.where(value <= threshold[at], left[at], right[at]), at)
        return at


@dataclass
class Samples:
    """Features of many samples: for each one present, the number of its sample, its id and its value."""

    size: int
    row: np.ndarray
    ids: np.ndarray
    values: np.ndarray

    @staticmethod
    def read(column: pa.StructArray) -> Samples:
        ids, values = column.flatten()
        sizes = ids.value_lengths().to_numpy(zero_copy_only=False)
        return Samples(len(column), np.repeat(np.arange(len(column)), sizes), ids.flatten().to_numpy(), values.flatten().to_numpy())


def sparse_features(features: Column | str) -> Column:
    """array<struct<id, value>> as sorted ids and their values; values of a repeated id are summed, nulls count as 0."""

    @F.arrow_udf(SPARSE)
    def pack(column: pa.Array) -> pa.Array:
        sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ids, values = column.flatten().flatten()
        row, ids = np.repeat(np.arange(len(column)), sizes), ids.to_numpy(zero_copy_only=False)
        order = np.lexsort((ids, row))
        row, ids, values = row[order], ids[order], np.nan_to_num(values.to_numpy(zero_copy_only=False).astype(float))[order]
        new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (ids[1:] != ids[:-1])])[: len(row)])
        offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row[new], minlength=len(column)))]), pa.int32())
        summed = np.add.reduceat(values, new) if len(new) else values
        lists = [pa.ListArray.from_arrays(offsets, pa.array(ids[new], pa.int64())), pa.ListArray.from_arrays(offsets, pa.array(summed, pa.float64()))]
        return pa.StructArray.from_arrays(lists, ["ids", "values"])

    return pack.asNondeterministic()(features)


def training_frame(samples: DataFrame) -> DataFrame:
    """The samples with their features as ``x`` (sparse) and a ``target`` of 1.0 for label '1'."""
    return saved(samples.withColumns({"x": sparse_features("features"), "target": (F.col("label") == "1").cast("double")}), "click-samples")


def ranged(values: np.ndarray) -> np.ndarray:
    """The upper end of each value's range; an end is never below its value and never passes the next end."""
    part, exponent = np.frexp(values)
    return np.ldexp(np.ceil(part * RANGES) / RANGES, exponent)


def _summed(node: np.ndarray, feature: np.ndarray, value: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, ...]:
    """One entry for each node, feature and value range, in this order, with its total."""
    order = np.lexsort((value, feature, node))
    node, feature, value = node[order], feature[order], value[order]
    new = np.ones(len(node), bool)
    new[1:] = (node[1:] != node[:-1]) | (feature[1:] != feature[:-1]) | (value[1:] != value[:-1])
    first = np.flatnonzero(new)
    return node[first], feature[first], value[first], np.add.reduceat(sums[:, order], first, axis=1) if len(first) else sums


def best_splits(node: np.ndarray, feature: np.ndarray, value: np.ndarray, sums: np.ndarray, totals: dict[int, tuple[int, int, int]]) -> dict[int, Split]:
    """The split with the highest gain for each node that has one; of equal ones that of the least feature and threshold.

    Takes sums by node, feature and value; samples without a feature are those that its sums lack in the node's totals.
    """
    node, feature, value, sums = _summed(node, feature, value, sums)
    if not len(node):
        return {}
    new = np.concatenate([[True], (node[1:] != node[:-1]) | (feature[1:] != feature[:-1])])
    first, group = np.flatnonzero(new), np.cumsum(new) - 1
    names, which = np.unique(node[first], return_inverse=True)
    whole = np.array([totals[int(name)] for name in names], np.int64).T[:, which]
    absent = whole - np.add.reduceat(sums, first, axis=1)
    running = np.cumsum(sums, axis=1)
    at_values = running - (running - sums)[:, first][:, group] + (value >= 0) * absent[:, group]
    at_zero = np.add.reduceat(sums * (value <= 0), first, axis=1) + absent
    left = np.concatenate([at_values, at_zero], axis=1)
    right = np.concatenate([whole[:, group], whole], axis=1) - left
    node, feature = np.concatenate([node, node[first]]), np.concatenate([feature, feature[first]])
    value = np.concatenate([value, np.zeros(len(first))])

    def score(part: np.ndarray) -> np.ndarray:
        return (part[0] * UNIT) ** 2 / (part[1] * UNIT + SHRINKAGE)

    gain = score(left) + score(right) - score(left + right)
    able = np.flatnonzero((left[1] * UNIT >= MIN_CHILD) & (right[1] * UNIT >= MIN_CHILD) & (gain >= MIN_GAIN))
    able = able[np.lexsort((value[able], feature[able], -gain[able], node[able]))]
    leading = able[np.concatenate([[True], node[able][1:] != node[able][:-1]])[: len(able)]]
    return {int(node[i]): Split(float(gain[i]), int(feature[i]), float(value[i]), tuple(left[:, i].tolist())) for i in leading}


def _grow_subtree(samples: Samples, derivatives: np.ndarray, depth: int, step: float) -> Tree:
    """A tree of at most ``depth`` levels of splits on samples that are all at hand."""
    tree = Tree()
    open_nodes = [tree.add(tuple(derivatives.sum(1).tolist()), step)]
    at, values = np.zeros(samples.size, np.int64), ranged(samples.values)
    for _ in range(depth):
        inside = np.isin(at, open_nodes)[samples.row]
        entries = samples.row[inside]
        found = best_splits(at[entries], samples.ids[inside], values[inside], derivatives[:, entries], {n: tree.sums[n] for n in open_nodes})
        open_nodes = [child for node, split in found.items() for child in tree.part(node, split, step)]
        if not open_nodes:
            break
        at = tree.leaves(samples)
    return tree


@dataclass
class ClickModel:
    """The trees of a model; its margin is the sum of their leaf values."""

    trees: list[Tree] = field(default_factory=list)

    def margins(self, samples: Samples, since: int = 0) -> np.ndarray:
        return sum((np.array(tree.value)[tree.leaves(samples)] for tree in self.trees[since:]), np.zeros(samples.size))

    def table(self, spark: SparkSession) -> DataFrame:
        """One row for each node; its size is that of the model."""
        rows = []
        for number, tree in enumerate(self.trees):
            for node, (feature, threshold, left, right, value, gain, _) in enumerate(zip(*tree.columns(), strict=True)):
                inner = feature >= 0
                split = (feature, float(threshold), left, right, None, float(gain)) if inner else (None, None, None, None, float(value), None)
                rows.append((number, node, *split))
        return spark.createDataFrame(rows, "tree int, node int, feature_index long, threshold double, left int, right int, leaf_value double, gain double")


def _with_derivatives(model: ClickModel, since: int, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Samples, np.ndarray]]:
    """Batches of (x, target, margin) with the derivatives of the loss, in units, and a count of one."""
    for batch in batches:
        samples = Samples.read(batch.column("x"))
        chance = 1 / (1 + np.exp(-batch.column("margin").to_numpy() - model.margins(samples, since)))
        slopes = np.stack([chance - batch.column("target").to_numpy(), chance * (1 - chance)])
        yield batch, samples, np.concatenate([np.rint(slopes / UNIT), np.ones((1, len(batch)))]).astype(np.int64)


def _level_splits(rows: DataFrame, model: ClickModel, since: int, tree: Tree, nodes: list[int]) -> dict[int, Split]:
    """The best splits of large nodes, from one pass over all samples."""
    totals = {node: tree.sums[node] for node in nodes}
    columns = ["node", "feature", "value", "slope", "curve", "n"]

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, samples, derivatives in _with_derivatives(model, since, batches):
            at = tree.leaves(samples)[samples.row]
            inside = np.isin(at, nodes)
            found = _summed(at[inside], samples.ids[inside], ranged(samples.values[inside]), derivatives[:, samples.row[inside]])
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in (*found[:3], *found[3])], columns)

    def best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[column.to_numpy() for column in batch.columns] for batch in batches]
        if parts:
            node, feature, value, *rest = (np.concatenate(column) for column in zip(*parts, strict=True))
            found = [(n, s.gain, -s.feature, -s.threshold, *s.sums) for n, s in best_splits(node, feature, value, np.stack(rest), totals).items()]
            if found:
                kinds = [pa.int64(), pa.float64(), pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], ["node", "gain", *columns[1:]])

    kind = "feature long, value double, slope long, curve long, n long"
    dealt = rows.select("x", "target", "margin").mapInArrow(sums, f"node long, {kind}").repartition("node", "feature")
    offered = dealt.mapInArrow(best, f"node long, gain double, {kind}")
    chosen = offered.groupBy("node").agg(F.max(F.struct("gain", *columns[1:])).alias("s")).select("node", "s.*").collect()
    return {r["node"]: Split(r["gain"], -r["feature"], -r["value"], (r["slope"], r["curve"], r["n"])) for r in chosen}


def _finish_small(rows: DataFrame, model: ClickModel, since: int, tree: Tree, depths: dict[int, int], step: float) -> None:
    """Grows the rest below small nodes, each in one task, and grafts it onto the tree."""
    nodes = list(depths)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, samples, derivatives in _with_derivatives(model, since, batches):
            at = tree.leaves(samples)
            placed = pa.RecordBatch.from_arrays([pa.array(at), batch.column("x"), *map(pa.array, derivatives)], ["node", "x", "slope", "curve", "n"])
            yield placed.filter(pa.array(np.isin(at, nodes)))

    def grow(table: pa.Table) -> pa.Table:
        node = table.column("node")[0].as_py()
        derivatives = np.stack([table.column(name).to_numpy() for name in ("slope", "curve", "n")])
        found = _grow_subtree(Samples.read(table.column("x").combine_chunks()), derivatives, depths[node], step)
        names = ["feature", "threshold", "left", "right", "value", "gain"]
        size = len(found.feature)
        return pa.table({"node": pa.array([node] * size, pa.int64()), "at": pa.array(range(size), pa.int64()), **dict(zip(names, found.columns()[:6], strict=True))})

    placed = rows.select("x", "target", "margin").mapInArrow(place, f"node long, x {SPARSE}, slope long, curve long, n long")
    grown = placed.groupBy("node").applyInArrow(grow, "node long, at long, feature long, threshold double, left long, right long, value double, gain double")
    by_node: dict[int, list] = {node: [] for node in nodes}
    for row in grown.collect():
        by_node[row["node"]].append(row)
    for node in sorted(by_node):
        tree.graft(node, by_node[node])


def train(frame: DataFrame, rounds: int = ROUNDS, depth: int = DEPTH, step: float = STEP, small: int = SMALL_NODE) -> ClickModel:
    """Trains on a ``training_frame``; without samples, every tree is one leaf of value 0."""
    model, since = ClickModel(), 0
    rows = frame.select("x", "target", F.lit(0.0).alias("margin"))
    size = rows.count()
    for number in range(rounds):
        tree = Tree()
        if size > small:
            tree.add(_totals(rows, model, since), step)
        else:
            tree.add((0, 0, size), step)
        open_nodes, depths = [0], {}
        for level in range(depth):
            depths |= {node: depth - level for node in open_nodes if 0 < tree.sums[node][2] <= small}
            large = [node for node in open_nodes if tree.sums[node][2] > small]
            if not large:
                break
            found = _level_splits(rows, model, since, tree, large)
            open_nodes = [child for node in sorted(found) for child in tree.part(node, found[node], step)]
        if depths:
            _finish_small(rows, model, since, tree, depths, step)
        model.trees.append(tree)
        if size > small and (number + 1) % SAVED_ROUNDS == 0 and number + 1 < rounds:
            rows = saved(rows.withColumn("margin", F.col("margin") + _margin(model, "x", since)), "click-margins")
            since = number + 1
    return model


def _totals(rows: DataFrame, model: ClickModel, since: int) -> tuple[int, int, int]:
    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, derivatives in _with_derivatives(model, since, batches):
            yield pa.RecordBatch.from_arrays([pa.array([total]) for total in derivatives.sum(1)], ["slope", "curve", "n"])

    sums = rows.select("x", "target", "margin").mapInArrow(add_up, "slope long, curve long, n long")
    return tuple(sums.agg(F.sum("slope"), F.sum("curve"), F.sum("n")).first())


def _margin(model: ClickModel, x: str, since: int = 0) -> Column:
    @F.arrow_udf("double")
    def add_up(column: pa.Array) -> pa.Array:
        return pa.array(model.margins(Samples.read(column), since))

    return add_up(x)


def model_probability(model: ClickModel, frame: DataFrame) -> DataFrame:
    """Adds ``model_probability``, the model's own probability of a click."""
    return frame.withColumn("model_probability", 1 / (1 + F.exp(-_margin(model, "x"))))


def node_table(trees: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The table of a model's trees with the ``feature`` names of their splits.

    Only the features that the trees split on are looked up: that set is bounded by the model's size.
    """
    used = F.broadcast(trees.where("feature_index is not null").select("feature_index").distinct())
    names = dictionary.select(F.col("id").alias("feature_index"), F.col("name").alias("feature")).join(used, "feature_index", "left_semi")
    named = trees.join(F.broadcast(names), "feature_index", "left")
    return named.select("tree", "node", "feature", "threshold", "left", "right", "leaf_value", "feature_index", "gain")


def score_trees(frame: DataFrame, nodes: DataFrame, key: str = "event_id", depth: int = DEPTH) -> DataFrame:
    """Adds ``tree_values`` (leaf value per tree) and ``table_probability`` from the node table alone.

    Every (sample, tree) pair starts at its tree's root and moves one level
    per step by joining the node table (broadcast: its size is the model's),
    going left when the sample's value is at most the threshold.  After ``depth`` steps every
    pair sits on a leaf; the leaf values are gathered per sample.
    """
    step_table = F.broadcast(nodes.select("tree", "node", "feature_index", "threshold", "left", "right", "leaf_value"))
    trees = nodes.agg(F.max("tree")).first()[0]
    values = F.map_from_arrays("x.ids", "x.values").alias("values")
    walk = frame.select(key, values, F.explode(F.sequence(F.lit(0), F.lit(trees))).alias("tree"), F.lit(0).alias("node"))
    for _ in range(depth):
        go_left = F.coalesce(F.try_element_at("values", "feature_index"), F.lit(0.0)) <= F.col("threshold")
        nxt = F.when(F.col("leaf_value").isNotNull(), F.col("node")).when(go_left, F.col("left")).otherwise(F.col("right"))
        walk = walk.join(step_table, ["tree", "node"]).select(key, "values", "tree", nxt.alias("node"))
    leaves = walk.join(step_table, ["tree", "node"]).groupBy(key).agg(F.sort_array(F.collect_list(F.struct("tree", "leaf_value"))).alias("leaves"))
    scored = leaves.select(key, F.col("leaves.leaf_value").alias("tree_values"))
    margin = F.aggregate("tree_values", F.lit(0.0), lambda total, value: total + value)
    return frame.join(scored, key).withColumn("table_probability", 1 / (1 + F.exp(-margin)))


def round_probabilities(scored: DataFrame) -> Column:
    """Probabilities after each boosting round: the first r tree values summed."""
    vals = F.col("tree_values")
    return F.transform(
        F.sequence(F.lit(1), F.size(vals)),
        lambda r: 1.0 / (1.0 + F.exp(-F.aggregate(F.slice(vals, 1, r), F.lit(0.0), lambda acc, v: acc + v))),
    )


def feature_importance(nodes: DataFrame) -> DataFrame:
    """(id, name, importance) for every feature used in a split: its share of all gains."""
    splits = nodes.where("feature_index is not null")
    total = splits.agg(F.sum("gain")).first()[0]
    gains = splits.groupBy(F.col("feature_index").alias("id"), F.col("feature").alias("name")).agg(F.sum("gain").alias("gain"))
    return gains.select("id", "name", (F.col("gain") / F.lit(total)).alias("importance"))

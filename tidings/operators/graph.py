"""Connected components of an undirected graph, each named by its least member.

Every node points to a parent, at first itself.  In each round an edge offers a
node the least grandparent among its neighbours; the node takes it, and so does
the node's current parent, so whole trees hook onto smaller ones at once.  Then
every node skips to its grandparent.  The number of rounds grows with the logarithm of
the longest path, in whatever order the names lie along it.  Each round's
parents are saved to the shared folder, so lineage stays short and a lost
executor costs at most one round.  Independent graphs (``groups``, e.g. one
per similarity threshold) are solved together in the same rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.session import saved

#: Far above what any graph needs (a path of a billion nodes takes about 40); reaching it means a fault.
MAX_ROUNDS = 200


class NoConvergence(RuntimeError):
    """Raised when components are still changing after the round limit."""


def connected_components(
    edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = MAX_ROUNDS, groups: list[str] | None = None
) -> DataFrame:
    """(groups..., node, component, component_size) for every node with at least one edge."""
    g = groups or []
    e = edges.select(*g, F.col(src).alias("u"), F.col(dst).alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v"))
    )
    both = saved(e.unionByName(e.select(*g, F.col("v").alias("u"), F.col("u").alias("v"))).distinct(), "edges")
    parents = saved(
        both.groupBy(*g, F.col("u").alias("node")).agg(F.min("v").alias("v")).select(*g, "node", F.least("node", "v").alias("parent")),
        "parents",
    )
    for _ in range(max_rounds):
        above = parents.select(*g, F.col("node").alias("parent"), F.col("parent").alias("grand"))
        known = parents.join(above, [*g, "parent"]).select(*g, "node", "parent", "grand")
        offered = both.join(known.select(*g, F.col("node").alias("v"), "grand"), [*g, "v"]).groupBy(*g, F.col("u").alias("node")).agg(
            F.min("grand").alias("offer")
        )
        offers = known.join(offered, [*g, "node"]).select(
            *g,
            F.explode(
                F.array(
                    F.struct("node", F.least("parent", "grand", "offer").alias("parent"), F.col("parent").alias("old")),
                    F.struct(F.col("parent").alias("node"), F.col("offer").alias("parent"), F.lit(None).alias("old")),
                )
            ).alias("to"),
        )
        taken = offers.groupBy(*g, F.col("to.node").alias("node")).agg(
            F.min("to.parent").alias("parent"), F.max("to.old").alias("old")
        )
        moved = saved(taken, "parents")
        parents = moved.drop("old")
        if moved.where(F.col("parent") != F.col("old")).isEmpty():
            sizes = parents.groupBy(*g, "parent").agg(F.count(F.lit(1)).alias("component_size"))
            return parents.join(sizes, [*g, "parent"]).select(
                *g, "node", F.col("parent").alias("component"), "component_size"
            )
    raise NoConvergence(f"components still changing after {max_rounds} rounds")

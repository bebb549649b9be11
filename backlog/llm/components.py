"""Connected components of large graphs with joins and group-bys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog.workspace import store


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b); nodes of one component share the root.

    Each round hooks every node to its smallest neighbour, follows the hooks
    once more and replaces the edges by edges between hooks, until none are
    left.  Nodes should be hashes: their order is then random, and every round
    removes a fixed share of the remaining nodes.  Only the question whether
    edges are left reaches Spark's driver.
    """
    edges = store(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "component_edges")
    roots = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        hooks = hooks.select("node", F.least("node", "low").alias("hook"))
        onward = hooks.select(F.col("node").alias("hook"), F.col("hook").alias("next"))
        hooks = store(hooks.join(onward, "hook").select("node", F.col("next").alias("root")), "component_hooks")
        if roots is None:
            roots = hooks
        else:
            moved = hooks.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = store(roots.join(moved, "root", "left").select("node", F.coalesce("next", "root").alias("root")),
                          "component_roots")
        at_a = hooks.select(F.col("node").alias("a"), F.col("root").alias("x"))
        at_b = hooks.select(F.col("node").alias("b"), F.col("root").alias("y"))
        moved = edges.join(at_a, "a").join(at_b, "b").where("x <> y")
        edges = store(moved.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct(),
                      "component_edges")
    return roots if roots is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("root"))

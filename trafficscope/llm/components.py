"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficscope.operators.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); root is the smallest node of its component.

    Each round gives a node the smallest root among its neighbours, then
    follows that root's own root, so long chains halve; edges move on to the
    roots and those within one component drop out.  Every round is written to
    the shared checkpoint folder.
    """
    edges = stage(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct())
    both = edges.union(edges.select("b", "a"))
    roots = stage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
                  .select("node", F.least("node", "root").alias("root")))
    while True:
        # A root that is itself below another root moves down to it.
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = stage(roots.join(above, "root").select("node", F.col("next").alias("root"),
                                                       (F.col("next") != F.col("root")).alias("changed")))
        roots = moved.select("node", "root")
        if moved.where("changed").isEmpty():
            named = roots.select(F.col("node").alias("a"), F.col("root").alias("ra"))
            edges = stage(edges.join(named, "a").select("b", "ra").join(named.select(F.col("a").alias("b"),
                                                                                     F.col("ra").alias("rb")), "b")
                          .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
                          .where("a != b").distinct())
            if edges.isEmpty():
                return roots
            lower = edges.groupBy(F.col("b").alias("root")).agg(F.min("a").alias("low"))
            roots = stage(roots.join(lower, "root", "left").select("node", F.coalesce("low", "root").alias("root")))

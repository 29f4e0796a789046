"""Connected components of a graph held in a table, by randomised contraction.

Each round puts the remaining vertices in a new random order and merges every vertex into the
first of its neighbours and itself. Expected work falls by a constant factor per round, whatever
the shape of the components. Vertices, edges and components stay in tables throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """For every vertex of ``edges`` (columns a and b) its component: columns node and root.

    ``root`` is one of the component's vertices. Repeated edges and loops change nothing.
    """
    rounds = []
    edges = written(edges.where("a <> b").distinct(), "edges")
    while not edges.isEmpty():
        seed = F.lit(len(rounds))
        both = edges.union(edges.select("b", "a"))
        first = F.min(F.struct(F.xxhash64(seed, "b").alias("order"), "b"))
        own = F.struct(F.xxhash64(seed, "a").alias("order"), F.col("a").alias("b"))
        merged = written(both.groupBy("a").agg(first.alias("first"))
                         .select(F.col("a").alias("node"), F.least("first", own)["b"].alias("root")), "merged")
        rounds.append(merged)
        for end in ("a", "b"):
            edges = edges.join(merged, edges[end] == merged["node"]).drop(end, "node").withColumnRenamed("root", end)
        edges = written(edges.where("a <> b").distinct(), "edges")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = rounds.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return found

"""Connected components by alternating large-star and small-star steps.

A large-star step links every larger neighbour of a vertex to the vertex's smallest neighbour, a small-star
step does the same with its smaller neighbours. Both keep the components. In the end each vertex is linked to
the smallest one of its component alone. Neighbours are never gathered: the smallest comes from an aggregate
that is combined before the shuffle, and is joined back to the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tables import written


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` lead from the larger to the smaller vertex."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return (edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a <> b"))


def star_components(edges: DataFrame) -> DataFrame:
    """For every vertex of ``edges`` (long columns a and b) but the smallest of its component: columns node and root.

    ``root`` is the smallest vertex of the component. Repeated edges and loops change nothing.
    """
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "stars")
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()) != before:
        before = now
        edges = written(_small_star(_large_star(edges)).distinct(), "stars")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))

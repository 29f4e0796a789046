"""Trips that follow nearly the same route.

A route is the set of grid cells that a trip passes. Trips with equal routes are compared
once. Of two routes with enough cells in common, both have a common cell among their
rarest ones, so routes meet only there: a busy cell that most trips pass brings no pairs
together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import grid_cell
from fleetlake.operators.devices import trip_readings


def trip_routes(vehicle: DataFrame, cells_per_degree: int = 20, min_cells: int = 3) -> DataFrame:
    """Trips with at least ``min_cells`` cells: ``trip`` (device and start), and ``route``, its cells in order."""
    cell = F.struct(grid_cell(F.col("pos.lat"), cells_per_degree).alias("lat"), grid_cell(F.col("pos.lon"), cells_per_degree).alias("lon"))
    return (trip_readings(vehicle).groupBy("deviceId", "_run").agg(F.array_sort(F.collect_set(cell)).alias("route"))
            .where(F.size("route") >= min_cells)
            .select(F.struct("deviceId", F.col("_run.timestamp").alias("start")).alias("trip"), "route"))


def similar_sets(sets: DataFrame, least: float) -> DataFrame:
    """Pairs of the distinct arrays in column ``route`` with a similarity of ``least`` or more: a, b, similarity.

    Similarity is the number of elements in both by that in either. Each pair comes once, in either order."""
    elements = sets.select("route", F.explode("route").alias("cell"))
    frequency = elements.groupBy("cell").agg(F.count("*").alias("n"))
    ranked = (elements.join(frequency, "cell").groupBy("route")
              .agg(F.array_sort(F.collect_list(F.struct("n", "cell"))).alias("ranked")))
    size = F.size("route")
    # A partner has at least this many of the cells, so one of the others and of the first is in both.
    needed = F.ceil(size * F.lit(least) - 1e-9).cast("int")
    rarest = ranked.select("route", F.explode(F.slice("ranked", 1, size - needed + 1)).alias("r")).select("route", "r.cell")
    a, b = (rarest.select("cell", F.col("route").alias(name)) for name in ("a", "b"))
    shared = F.size(F.array_intersect("a", "b"))
    met = a.join(b, "cell").where((F.col("a") < F.col("b")) & (F.size("a") >= F.size("b") * least - 1e-9)
                                  & (F.size("b") >= F.size("a") * least - 1e-9))
    return (met.withColumn("similarity", shared / (F.size("a") + F.size("b") - shared))
            .where(F.col("similarity") >= least).select("a", "b", "similarity").distinct())


def similar_routes(vehicle: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of different trips whose routes have a similarity of ``least`` or more, in any direction."""
    trips = trip_routes(vehicle)
    routes = trips.select("route").distinct()
    pairs = similar_sets(routes, least).union(routes.select("route", "route", F.lit(1.0)))
    first = trips.select(F.col("trip").alias("trip_a"), F.col("route").alias("a"))
    second = trips.select(F.col("trip").alias("trip_b"), F.col("route").alias("b"))
    # Two trips of one route meet in both orders, those of different ones in one.
    found = pairs.join(first, "a").join(second, "b").where((F.col("a") != F.col("b")) | (F.col("trip_a") < F.col("trip_b")))
    low, high = F.least("trip_a", "trip_b"), F.greatest("trip_a", "trip_b")
    return found.select(low["deviceId"].alias("device_a"), low["start"].alias("start_a"),
                        high["deviceId"].alias("device_b"), high["start"].alias("start_b"), "similarity")

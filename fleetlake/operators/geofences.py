"""Visits of vehicles to zones given as polygons.

Each zone is covered with grid cells first. A reading in a cell that no edge passes
through is known to be inside or outside; only readings in the cells along the border are
tested against the polygon itself. A zone's entries and exits come from comparing each
reading's zones with those of the device's previous reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.geo import grid_cell, position
from fleetlake.operators.devices import READING_ORDER, SLICE_SECONDS
from fleetlake.operators.sequence import BUCKET, running_max, time_bucket, with_previous

Corners = list[tuple[float, float]]


def fence_table(spark: SparkSession, fences: dict[str, Corners]) -> DataFrame:
    """One row per zone: its name and its edges, from each corner to the next."""
    rows = [(name, [(*a, *b) for a, b in zip(corners, [*corners[1:], corners[0]], strict=True)]) for name, corners in fences.items()]
    return spark.createDataFrame(
        rows, "fence string, edges array<struct<lat1: double, lon1: double, lat2: double, lon2: double>>")


def _inside(edges: Column, lat: Column, lon: Column) -> Column:
    """Whether a ray from the point crosses the polygon's edges an odd number of times."""
    def crossed(inside: Column, e: Column) -> Column:
        at = e["lon1"] + F.try_divide((e["lon2"] - e["lon1"]) * (lat - e["lat1"]), e["lat2"] - e["lat1"])
        return inside != (((e["lat1"] > lat) != (e["lat2"] > lat)) & F.coalesce(lon < at, F.lit(False)))

    return F.aggregate(edges, F.lit(False), crossed)


def covering_cells(fences: DataFrame, cells_per_degree: int = 50) -> DataFrame:
    """Per grid cell that a zone may reach into, its ``zones``: name, and edges if one passes near the cell.

    A zone without edges there has the cell inside it."""
    def span(axis: str) -> Column:
        ends = F.concat(F.transform("edges", lambda e: e[f"{axis}1"]), F.transform("edges", lambda e: e[f"{axis}2"]))
        return F.sequence(grid_cell(F.array_min(ends), cells_per_degree), grid_cell(F.array_max(ends), cells_per_degree))

    def near(low: Column, high: Column, a: Column, b: Column) -> Column:
        return (F.least(a, b) <= high) & (F.greatest(a, b) >= low)

    size = 1.0 / cells_per_degree
    cells = (fences.withColumn("cell_lat", F.explode(span("lat"))).withColumn("cell_lon", F.explode(span("lon")))
             .withColumn("lat", F.col("cell_lat") * size).withColumn("lon", F.col("cell_lon") * size))
    margin = size * 1e-6  # a cell's bounds are rounded

    def touches(e: Column) -> Column:
        """Whether the edge's box meets the cell, and not all of the cell's corners lie on one side of the edge."""
        sides = [(e["lat2"] - e["lat1"]) * (F.col("lon") + j - e["lon1"]) - (e["lon2"] - e["lon1"]) * (F.col("lat") + i - e["lat1"])
                 for i in (-margin, size + margin) for j in (-margin, size + margin)]
        return (near(F.col("lat") - margin, F.col("lat") + size + margin, e["lat1"], e["lat2"])
                & near(F.col("lon") - margin, F.col("lon") + size + margin, e["lon1"], e["lon2"])
                & (F.least(*sides) <= 0) & (F.greatest(*sides) >= 0))

    border = cells.withColumn("border", F.exists("edges", touches))
    reached = border.where(F.col("border") | _inside(F.col("edges"), F.col("lat") + size / 2, F.col("lon") + size / 2))
    zone = F.struct("fence", F.when(F.col("border"), F.col("edges")).alias("edges"))
    return reached.groupBy("cell_lat", "cell_lon").agg(F.collect_list(zone).alias("zones"))


def geofence_visits(vehicle: DataFrame, fences: DataFrame, cells_per_degree: int = 50) -> DataFrame:
    """One row per visit: a device's readings in a row inside one zone.

    ``exited`` is the time of the device's next reading after them, null if it has none."""
    placed = (vehicle.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
              .withColumn("pos", position("location")).where(F.col("pos").isNotNull())
              .withColumn("cell_lat", grid_cell(F.col("pos.lat"), cells_per_degree))
              .withColumn("cell_lon", grid_cell(F.col("pos.lon"), cells_per_degree)))
    hit = F.filter("zones", lambda z: z["edges"].isNull() | _inside(z["edges"], F.col("pos.lat"), F.col("pos.lon")))
    fenced = F.coalesce(F.transform(hit, lambda z: z["fence"]), F.array().cast("array<string>"))
    readings = (placed.join(covering_cells(fences, cells_per_degree), ["cell_lat", "cell_lon"], "left")
                .withColumn("inside", F.array_sort(fenced)).drop("zones", "pos", "cell_lat", "cell_lon"))
    steps = with_previous(readings, "deviceId", READING_ORDER, ["inside"], time_bucket("timestamp", SLICE_SECONDS),
                          distinct_rows=True, keep_bucket=True)
    before = F.coalesce("prev_inside", F.array().cast("array<string>"))
    seen = (steps.withColumn("fence", F.explode(F.array_union("inside", before)))
            .select("deviceId", *READING_ORDER, BUCKET, "fence", F.array_contains("inside", F.col("fence")).alias("is_in"),
                    F.array_contains(before, F.col("fence")).alias("was_in")))
    marked = seen.withColumn("_start", F.when(F.col("is_in") & ~F.col("was_in"), F.struct(*READING_ORDER)))
    runs = running_max(marked, ["deviceId", "fence"], READING_ORDER, "_start", F.col(BUCKET), "_run", inclusive=True)
    return runs.groupBy("fence", "deviceId", "_run").agg(
        F.min("timestamp").alias("entered"), F.max(F.when(~F.col("is_in"), F.col("timestamp"))).alias("exited"),
        F.count_if("is_in").alias("readings")).drop("_run")

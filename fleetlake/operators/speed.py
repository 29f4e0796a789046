"""Speed reports over the vehicle and GPS feeds.

The two feeds measure speed apart: ``vehicle_data.speed`` comes from the vehicle,
``gps_data.speed`` from the GPS unit. ``-1`` marks a sensor fault; reports that say so
leave negative speeds out, while the plain per-type average keeps every value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.geo import grid_cell, position


def _valid_speed(col: str = "speed"):
    return F.when(F.col(col) >= 0, F.col(col))


def avg_speed_by_vehicle_type(gps: DataFrame) -> DataFrame:
    """Mean GPS speed per vehicle type over all rows; null type is its own group."""
    return gps.groupBy("vehicle_type").agg(F.avg("speed").cast("double").alias("avg_speed"))


def avg_speed_by_make_model(vehicle: DataFrame) -> DataFrame:
    """Readings, mean and top speed per (make, model); faults left out of the speeds."""
    return vehicle.groupBy("make", "model").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(_valid_speed()).cast("double").alias("avg_speed"),
        F.max(_valid_speed()).alias("max_speed"),
    )


def vehicle_gps_speed_gap(vehicle: DataFrame, gps: DataFrame) -> DataFrame:
    """Vehicle speed against GPS speed at the same device and time, per GPS vehicle type."""
    v = vehicle.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()
                      & (F.col("speed") >= 0)).select("deviceId", "timestamp", F.col("speed").alias("v_speed"))
    g = gps.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()
                  & (F.col("speed") >= 0)).select("deviceId", "timestamp", "vehicle_type",
                                                   F.col("speed").alias("g_speed"))
    # Pairs multiply per tick; pre-count both sides by (tick, speed[, type]) so the join
    # emits one row per distinct combination with its multiplicity, not every pair.
    # Both sides are shuffled by tick once, for the counts and the join.
    v, g = (side.repartition("deviceId", "timestamp") for side in (v, g))
    vc = v.groupBy("deviceId", "timestamp", "v_speed").agg(F.count(F.lit(1)).alias("nv"))
    gc = g.groupBy("deviceId", "timestamp", "vehicle_type", "g_speed").agg(F.count(F.lit(1)).alias("ng"))
    pairs = vc.join(gc, ["deviceId", "timestamp"]).withColumn("w", F.col("nv") * F.col("ng"))
    diff = (F.col("v_speed") - F.col("g_speed")).cast("double")
    return pairs.groupBy("vehicle_type").agg(
        F.sum("w").alias("pairs"),
        (F.sum(F.abs(diff) * F.col("w")) / F.sum("w")).alias("avg_abs_gap"),
        (F.sum(diff * F.col("w")) / F.sum("w")).alias("avg_gap"),
    )


def speed_by_weather_condition(vehicle: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean vehicle speed per weather condition of the same device's tick."""
    v = (vehicle.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()
                       & (F.col("speed") >= 0))
         .groupBy("deviceId", "timestamp").agg(F.count(F.lit(1)).alias("nv"),
                                               F.sum("speed").alias("sv")))
    w = (weather.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
         .select("deviceId", "timestamp", "weather_condition").repartition("deviceId", "timestamp")
         .groupBy("deviceId", "timestamp", "weather_condition").agg(F.count(F.lit(1)).alias("nw")))
    pairs = v.join(w, ["deviceId", "timestamp"])
    return pairs.groupBy("weather_condition").agg(
        F.sum(F.col("nv") * F.col("nw")).alias("pairs"),
        (F.sum(F.col("sv") * F.col("nw")) / F.sum(F.col("nv") * F.col("nw"))).cast("double").alias("avg_speed"),
    )


def top_speed_devices(vehicle: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` devices with the highest top speed, ranked 1..n (ties by device id)."""
    per_device = (vehicle.where(F.col("deviceId").isNotNull() & F.col("speed").isNotNull())
                  .groupBy("deviceId").agg(F.max("speed").alias("max_speed")))
    top = per_device.orderBy(F.col("max_speed").desc(), F.col("deviceId").asc()).limit(n)
    w = Window.orderBy(F.col("max_speed").desc(), F.col("deviceId").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "deviceId", "max_speed")


def speed_rank_within_type(gps: DataFrame, max_rank: int = 3) -> DataFrame:
    """GPS readings ranked by speed within vehicle type (ties share a rank), rank <= max_rank.

    Every task first drops the rows that can't earn a rank among its own, so of the readings
    only the fastest of each task are shuffled by type.
    """
    by_speed = Window.partitionBy("vehicle_type").orderBy(F.col("speed").desc())
    return (gps.where(F.col("speed").isNotNull())
            .select("vehicle_type", "id", "deviceId", "timestamp", "speed", F.rank().over(by_speed).alias("rank"))
            .where(F.col("rank") <= max_rank))


def speed_limit_violations(vehicle: DataFrame, limits: DataFrame) -> DataFrame:
    """Readings (exact repeats once) faster than the limit of their 0.01-degree road cell.

    A position doesn't tell which of a cell's sections the vehicle is on, so the cell's limit is
    the highest of them. Limits are brought to one row per cell before the join."""
    cell_limits = (limits.where(F.col("speed_limit").isNotNull())
                   .groupBy("cell_lat", "cell_lon").agg(F.max("speed_limit").alias("speed_limit")))
    # Only readings above the lowest limit of all can be violations.
    lowest = cell_limits.agg(F.min("speed_limit")).scalar()
    readings = (vehicle.where(F.col("speed") > lowest).withColumn("_pos", position("location"))
                .where(F.col("_pos").isNotNull())
                .withColumn("cell_lat", grid_cell(F.col("_pos.lat"), 100))
                .withColumn("cell_lon", grid_cell(F.col("_pos.lon"), 100)).drop("_pos"))
    # Repeats are dropped among the violations only, far fewer rows than the readings.
    return (readings.join(cell_limits, ["cell_lat", "cell_lon"]).where(F.col("speed") > F.col("speed_limit")).distinct()
            .select("id", "deviceId", "timestamp", "location", "speed", "speed_limit"))


def approx_speed_quantiles_by_type(gps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 GPS speed per vehicle type (rank error <= n/accuracy)."""
    q = F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy)
    return (gps.where(F.col("speed").isNotNull())
            .groupBy("vehicle_type")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("vehicle_type", "readings",
                    *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]))


def device_daily_summary(vehicle: DataFrame) -> DataFrame:
    """Per device and UTC day: readings, mean and top valid speed, first and last reading."""
    return (vehicle.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("deviceId", F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg(_valid_speed()).cast("double").alias("avg_speed"),
                 F.max(_valid_speed()).alias("max_speed"),
                 F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))

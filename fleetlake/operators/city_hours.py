"""Hourly figures per city area from four feeds: what a record counts for, and the sums.

A record is one row of a feed, however often it was delivered. Its narrow form keeps the
hour, the area cell, the values that count, and a digest of the whole row by which equal
records are found.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import grid_cell, position

MART_FEEDS = ["vehicle_data", "traffic_data", "weather_data", "emergency_data"]
CELLS_PER_DEGREE = 10
AREA = ["hour", "cell_lat", "cell_lon"]


def _narrow(df: DataFrame, feed: str) -> DataFrame:
    placed = (df.where(F.col("timestamp").isNotNull()).withColumn("_pos", position("location"))
              .where(F.col("_pos").isNotNull()))
    # The hash skips nulls, so where they are is hashed too.
    digest = F.xxhash64(*df.columns, *(F.col(c).isNull() for c in df.columns))
    null = F.lit(None)
    return placed.select(
        F.date_trunc("hour", "timestamp").alias("hour"),
        grid_cell(F.col("_pos.lat"), CELLS_PER_DEGREE).alias("cell_lat"),
        grid_cell(F.col("_pos.lon"), CELLS_PER_DEGREE).alias("cell_lon"),
        F.lit(feed).alias("feed"), digest.alias("digest"),
        (F.col("deviceId") if feed == "vehicle_data" else null).cast("string").alias("vehicle"),
        (F.when(F.col("speed") >= 0, F.col("speed")) if feed == "vehicle_data" else null).cast("int").alias("speed"),
        (F.when(~F.isnan("AQI"), F.col("AQI")) if feed == "weather_data" else null).cast("double").alias("aqi"),
        (F.when(F.col("status") == "Active", F.col("incidentId")) if feed == "emergency_data" else null)
        .cast("string").alias("incident"))


def city_records(feeds: dict[str, DataFrame]) -> DataFrame:
    """Narrow records of all rows of ``feeds`` that have a time and a position; equal rows stay repeated."""
    return reduce(DataFrame.unionByName, [_narrow(df, name) for name, df in feeds.items()])


def city_hours(records: DataFrame) -> DataFrame:
    """One row per hour and area cell with a record; equal records count once."""
    return records.distinct().groupBy(*AREA).agg(
        F.count_distinct("vehicle").alias("vehicles"), F.avg("speed").alias("avg_speed"),
        F.count_if(F.col("feed") == "traffic_data").alias("sightings"), F.avg("aqi").alias("avg_aqi"),
        F.count_distinct("incident").alias("active_incidents"))

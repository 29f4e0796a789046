"""Ticks: one device at one exact event time, across the five feeds.

Both operators stack the feeds and group once by (deviceId, timestamp), so a tick is
assembled by one partial aggregation instead of a chain of outer joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.feeds import FEED_NAMES

# Columns each feed contributes to the wide tick row, as (source column, output name).
TICK_FIELDS = {
    "vehicle_data": [("location", "location"), ("speed", "speed"), ("direction", "direction")],
    "gps_data": [("speed", "gps_speed"), ("vehicle_type", "vehicle_type")],
    "traffic_data": [("location", "location"), ("cameraId", "cameraId")],
    "weather_data": [("location", "location"), ("weather_condition", "weather_condition"),
                     ("temperature", "temperature"), ("AQI", "AQI")],
    "emergency_data": [("location", "location"), ("incidentId", "incidentId"), ("type", "type"),
                       ("status", "status")],
}
LOCATION_ORDER = ["vehicle_data", "traffic_data", "weather_data", "emergency_data"]


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())


def tick_reassembly(feeds: dict[str, DataFrame]) -> DataFrame:
    """One wide row per tick. From each feed the tick's row with the least id (null ids
    last) supplies that feed's columns; a feed without the tick gives nulls.

    Rows of one id may differ. The greatest supplies the columns then, compared column by
    column with nulls lowest, so a value wins over a missing one. The ticks are shuffled
    once for both choices."""
    parts = []
    for name in FEED_NAMES:
        fields = TICK_FIELDS[name]
        rec = F.struct(*[F.col(src).alias(f"{name}__{out}") for src, out in fields])
        parts.append(_keyed(feeds[name]).select("deviceId", "timestamp", "id", rec.alias(name)))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    per_id = (stacked.repartition("deviceId", "timestamp").groupBy("deviceId", "timestamp", "id")
              .agg(*[F.max(name).alias(name) for name in FEED_NAMES]))

    def of_least_id(name: str):
        row = F.struct(F.col("id").isNull().alias("without"), F.col("id"), F.col(name).alias("row"))
        return F.min(F.when(F.col(name).isNotNull(), row))["row"].alias(name)

    first = per_id.groupBy("deviceId", "timestamp").agg(*[of_least_id(name) for name in FEED_NAMES])

    def pick(name: str, out: str):
        return F.col(f"{name}.{name}__{out}")

    location = F.coalesce(*[pick(n, "location") for n in LOCATION_ORDER])
    return first.select(
        "deviceId", "timestamp", location.alias("location"),
        pick("vehicle_data", "speed").alias("speed"), pick("vehicle_data", "direction").alias("direction"),
        pick("gps_data", "gps_speed").alias("gps_speed"), pick("gps_data", "vehicle_type").alias("vehicle_type"),
        pick("traffic_data", "cameraId").alias("cameraId"),
        pick("weather_data", "weather_condition").alias("weather_condition"),
        pick("weather_data", "temperature").alias("temperature"), pick("weather_data", "AQI").alias("AQI"),
        pick("emergency_data", "incidentId").alias("incidentId"), pick("emergency_data", "type").alias("type"),
        pick("emergency_data", "status").alias("status"))


def partial_ticks(feeds: dict[str, DataFrame]) -> DataFrame:
    """Ticks present in fewer than five feeds, with the count present and the names missing."""
    bits = {name: 1 << i for i, name in enumerate(FEED_NAMES)}
    tagged = reduce(DataFrame.unionByName, [
        _keyed(feeds[name]).select("deviceId", "timestamp", F.lit(bits[name]).alias("bit"))
        for name in FEED_NAMES])
    seen = tagged.groupBy("deviceId", "timestamp").agg(F.bit_or("bit").alias("seen"))
    full = (1 << len(FEED_NAMES)) - 1
    missing = F.concat_ws(",", *[F.when(F.col("seen").bitwiseAND(bits[n]) == 0, F.lit(n)) for n in FEED_NAMES])
    return (seen.where(F.col("seen") != full)
            .select("deviceId", "timestamp", F.bit_count("seen").cast("int").alias("feeds_present"),
                    missing.alias("missing")))

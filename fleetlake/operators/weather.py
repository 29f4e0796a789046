"""Weather readings, alone and against traffic-camera sightings and vehicle readings."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.geo import grid_cell, position
from fleetlake.operators.devices import SLICE_SECONDS
from fleetlake.operators.sequence import running_max, time_bucket

WEATHER_READINGS = ["temperature", "weather_condition", "windSpeed", "humidity", "precipitation", "AQI"]
SENSOR_FAULT_TEMPERATURE = -999.0
# US EPA air quality index: values above 100 are unhealthy for sensitive groups or worse.
UNHEALTHY_AQI = 100.0


def weather_traffic_join(weather: DataFrame, traffic: DataFrame) -> DataFrame:
    """Every (weather, traffic) pair at exactly the same event time; devices not compared."""
    w = weather.where(F.col("timestamp").isNotNull()).select(
        F.col("id").alias("weather_id"), F.col("deviceId").alias("weather_deviceId"),
        F.col("location").alias("weather_location"), "timestamp", *WEATHER_READINGS)
    t = traffic.where(F.col("timestamp").isNotNull()).select(
        F.col("id").alias("traffic_id"), F.col("deviceId").alias("traffic_deviceId"),
        F.col("location").alias("traffic_location"), "timestamp", "cameraId", "snapshot")
    return w.join(t, "timestamp").select(
        "weather_id", "weather_deviceId", "weather_location", "timestamp", *WEATHER_READINGS,
        "traffic_id", "traffic_deviceId", "traffic_location", "cameraId", "snapshot")


def weather_traffic_join_by_device(weather: DataFrame, traffic: DataFrame) -> DataFrame:
    """Every (weather, traffic) pair of the same device at exactly the same event time."""
    keys = F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()
    w = weather.where(keys).select(
        "deviceId", F.col("id").alias("weather_id"), F.col("location").alias("weather_location"),
        "timestamp", *WEATHER_READINGS)
    t = traffic.where(keys).select(
        "deviceId", "timestamp", F.col("id").alias("traffic_id"),
        F.col("location").alias("traffic_location"), "cameraId", "snapshot")
    return w.join(t, ["deviceId", "timestamp"]).select(
        "deviceId", "weather_id", "weather_location", "timestamp", *WEATHER_READINGS,
        "traffic_id", "traffic_location", "cameraId", "snapshot")


def _pair_counts(weather: DataFrame, traffic: DataFrame, keys: list[str]) -> DataFrame:
    """Pairs per weather condition, counted below the join: each side is first reduced to
    counts per join key, so equal keys multiply counts instead of emitting pairs."""
    not_null = [F.col(k).isNotNull() for k in keys]
    cond = not_null[0]
    for c in not_null[1:]:
        cond = cond & c
    w = weather.where(cond).groupBy(*keys, "weather_condition").agg(F.count(F.lit(1)).alias("nw"))
    t = traffic.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("nt"))
    return (w.join(t, keys).groupBy("weather_condition")
            .agg(F.sum(F.col("nw") * F.col("nt")).alias("incident_count")))


def traffic_count_by_weather(weather: DataFrame, traffic: DataFrame) -> DataFrame:
    """Weather-traffic pairs at equal event time per weather condition (``incident_count``)."""
    return _pair_counts(weather, traffic, ["timestamp"])


def traffic_count_by_weather_by_device(weather: DataFrame, traffic: DataFrame) -> DataFrame:
    """Pairs of the same device and exact time, per weather condition (``incident_count``)."""
    return _pair_counts(weather, traffic, ["deviceId", "timestamp"])


def weather_in_high_traffic_hours(traffic: DataFrame, weather: DataFrame,
                                  top_share: float = 0.1) -> DataFrame:
    """Weather readings per condition within the busiest hours by camera sightings.

    With H hours that have sightings, the threshold is the ceil((1 - top_share) * H)-th
    smallest hourly count; hours at or above it are high-traffic. The hourly table has one
    row per hour of the data's time span, so ranking it in one window is cheap.
    """
    hourly = (traffic.where(F.col("timestamp").isNotNull())
              .groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
              .agg(F.count(F.lit(1)).alias("sightings")))
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy("sightings"))
    # ceil((1 - share) * H) in exact decimal arithmetic.
    cut = F.ceil(F.count(F.lit(1)).over(everything).cast("decimal(20,0)")
                 * F.lit(Decimal(str(1.0 - top_share))))
    ranked = hourly.select("hour", "sightings", rank.alias("_r"), cut.alias("_cut"))
    threshold = F.max(F.when(F.col("_r") == F.col("_cut"), F.col("sightings"))).over(everything)
    busy = (ranked.withColumn("_threshold", threshold)
            .where(F.col("sightings") >= F.col("_threshold")).select("hour"))
    # Readings are counted per (hour, condition) before meeting the busy hours, so the
    # join is between two small tables and a crowded hour is one row, not its readings.
    per_hour = (weather.where(F.col("timestamp").isNotNull())
                .groupBy(F.date_trunc("hour", "timestamp").alias("hour"), "weather_condition")
                .agg(F.count(F.lit(1)).alias("_n")))
    return per_hour.join(busy, "hour").groupBy("weather_condition").agg(
        F.sum("_n").alias("readings"), F.count(F.lit(1)).alias("hours"))


def hourly_weather_by_area(weather: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Per UTC hour and area cell: readings, mean temperature (faults and NaN left out),
    mean AQI (NaN left out) and heaviest precipitation."""
    rows = (weather.where(F.col("timestamp").isNotNull())
            .withColumn("_p", position("location")).where(F.col("_p").isNotNull()))
    temp = F.when(~F.isnan("temperature") & (F.col("temperature") != SENSOR_FAULT_TEMPERATURE),
                  F.col("temperature"))
    aqi = F.when(~F.isnan("AQI"), F.col("AQI"))
    return rows.groupBy(
        F.date_trunc("hour", "timestamp").alias("hour"),
        grid_cell(F.col("_p.lat"), cells_per_degree).alias("cell_lat"),
        grid_cell(F.col("_p.lon"), cells_per_degree).alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("readings"), F.avg(temp).alias("avg_temperature"),
          F.avg(aqi).alias("avg_aqi"), F.max("precipitation").alias("max_precipitation"))


def aqi_exceedance_by_area(weather: DataFrame, threshold: float = UNHEALTHY_AQI,
                           cells_per_degree: int = 10) -> DataFrame:
    """Air quality per UTC day and area cell: positioned weather readings, those with an
    AQI above ``threshold`` (null and NaN never count), the hours holding at least one
    such reading, and the highest AQI (NaN left out).

    Readings are first reduced per (day, cell, hour) by a map-side-combined aggregate,
    so the day-level step sees at most 24 rows per cell and day, however many readings
    a busy cell has."""
    rows = (weather.where(F.col("timestamp").isNotNull())
            .withColumn("_p", position("location")).where(F.col("_p").isNotNull()))
    aqi = F.when(~F.isnan("AQI"), F.col("AQI"))
    hourly = rows.groupBy(
        F.to_date("timestamp").alias("day"),
        grid_cell(F.col("_p.lat"), cells_per_degree).alias("cell_lat"),
        grid_cell(F.col("_p.lon"), cells_per_degree).alias("cell_lon"),
        F.hour("timestamp").alias("_hour"),
    ).agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(aqi > F.lit(threshold), 1)).alias("_over"),
          F.max(aqi).alias("_max"))
    return hourly.groupBy("day", "cell_lat", "cell_lon").agg(
        F.sum("_n").alias("readings"), F.sum("_over").alias("unhealthy_readings"),
        F.count(F.when(F.col("_over") > 0, 1)).alias("unhealthy_hours"), F.max("_max").alias("max_aqi"))


def weather_condition_rollup(weather: DataFrame) -> DataFrame:
    """Readings per (UTC day, condition), per day, and in total, labelled by ``level``."""
    rolled = (weather.withColumn("day", F.to_date("timestamp"))
              .rollup("day", "weather_condition")
              .agg(F.count(F.lit(1)).alias("readings"), F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, F.lit("condition"))
             .when(F.col("_g") == 1, F.lit("day")).otherwise(F.lit("all")))
    return rolled.select("day", "weather_condition", level.alias("level"), "readings")


def weather_asof_vehicle(vehicle: DataFrame, weather: DataFrame, tolerance_seconds: int = 600,
                         slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Each vehicle reading with the same device's latest weather reading at or before it,
    at most ``tolerance_seconds`` older (ties to the greatest weather id), else nulls.

    An as-of join without pairs: vehicle and weather rows of a device are stacked in time
    order (weather first at equal times) and every vehicle row takes the greatest weather
    struct (time, id, readings) before it, a running maximum. The running maximum is
    computed per (device, ``slice_seconds`` slice) and carried across slices on the small
    per-slice table (``sequence.running_max``), so no partition holds more than one slice
    of one device. Matches older than the tolerance are then dropped.
    """
    keys = F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()
    w_type = "struct<t:timestamp,id:string,weather_condition:string,temperature:double>"
    v = vehicle.where(keys).select(
        "deviceId", "timestamp", F.lit(1).alias("_kind"), "id", F.lit(None).cast(w_type).alias("_w"))
    wx = weather.where(keys).select(
        "deviceId", "timestamp", F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("id"),
        F.struct(F.col("timestamp").alias("t"), "id", "weather_condition", "temperature").alias("_w"))
    stacked = v.unionByName(wx)
    matched = running_max(stacked, "deviceId", ["timestamp", "_kind"], "_w",
                          time_bucket("timestamp", slice_seconds), "_m").where(F.col("_kind") == 1)
    in_range = (F.unix_micros("timestamp") - F.unix_micros(F.col("_m.t"))) <= F.lit(tolerance_seconds * 1_000_000)
    m = F.when(in_range, F.col("_m"))
    return (matched.select("id", "deviceId", "timestamp", m.alias("_m"))
            .select("id", "deviceId", "timestamp", F.col("_m.t").alias("weather_timestamp"),
                    F.col("_m.weather_condition").alias("weather_condition"),
                    F.col("_m.temperature").alias("temperature")))


def incident_rate_by_weather(weather: DataFrame, emergency: DataFrame) -> DataFrame:
    """Incident reports per weather condition: for every weather reading, the emergency
    reports of the same device and exact time whose type is an incident (not 'None');
    per condition the readings, those reports and the reports per 1,000 readings.

    Reports are first counted per tick, so the join adds one count per weather row
    instead of pairing rows."""
    keys = F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()
    per_tick = (emergency.where(keys & (F.col("type") != F.lit("None")))
                .groupBy("deviceId", "timestamp").agg(F.count(F.lit(1)).alias("_reports")))
    readings = weather.where(keys).select("deviceId", "timestamp", "weather_condition")
    joined = readings.join(per_tick, ["deviceId", "timestamp"], "left")
    return (joined.groupBy("weather_condition")
            .agg(F.count(F.lit(1)).alias("weather_readings"),
                 F.coalesce(F.sum("_reports"), F.lit(0)).cast("bigint").alias("incident_reports"))
            .withColumn("reports_per_1000",
                        F.col("incident_reports") * F.lit(1000.0) / F.col("weather_readings")))

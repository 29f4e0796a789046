"""Streaming jobs over the landed tables, each run as a bounded replay.

A landed table is streamed in stored order with
``trigger(availableNow=True)``; the job drains it and returns the final result. Pointed
at a live source with a processing-time trigger, the same queries run continuously.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from fleetlake.feeds import FEED_NAMES, FEED_SCHEMAS
from fleetlake.session import join_path, new_work_dir, use_utc
from fleetlake.sources.lake import read_landed
from fleetlake.streaming import aggregations, alarms, changelog, dedupe, late_rows, sessions
from fleetlake.streaming.landing import start_parquet_sink
from fleetlake.streaming.runner import await_all
from fleetlake.streaming.sources import POSITION, stream_feed


def _changelog_job(spark: SparkSession, name: str, stream: DataFrame, keys: list[str], schema: str) -> DataFrame:
    work = new_work_dir(spark, name)
    out = join_path(work, "changelog")
    await_all([changelog.start_changelog(stream, out, join_path(work, "checkpoint"))])
    return changelog.latest(spark, out, keys, schema)


def stream_speed_tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute windows of GPS readings and mean speed per vehicle type."""
    use_utc(spark)
    stream = aggregations.speed_tumbling_windows(stream_feed(spark, data_dir, "gps_data"))
    return _changelog_job(spark, "gps-windows", stream, ["window_start", "vehicle_type"],
                          "window_start timestamp, window_end timestamp, vehicle_type string, "
                          "readings bigint, avg_speed double")


def stream_incident_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hour windows sliding every 15 minutes: reports and Active reports per type."""
    use_utc(spark)
    stream = aggregations.incident_sliding_counts(stream_feed(spark, data_dir, "emergency_data"))
    return _changelog_job(spark, "incident-windows", stream, ["window_start", "type"],
                          "window_start timestamp, window_end timestamp, type string, "
                          "reports bigint, active_reports bigint")


def stream_active_incident_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-incident state kept by a streaming aggregation: latest status, time, reports."""
    use_utc(spark)
    stream = aggregations.incident_state(stream_feed(spark, data_dir, "emergency_data"))
    return _changelog_job(spark, "incident-state", stream, ["incidentId"],
                          "incidentId string, status string, last_reported timestamp, "
                          "reports bigint, is_active boolean")


def stream_device_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device sessions closing after 30 minutes without a reading."""
    use_utc(spark)
    work = new_work_dir(spark, "sessions")
    q = sessions.start_sessions(stream_feed(spark, data_dir, "vehicle_data"), join_path(work, "data"),
                                join_path(work, "checkpoint"))
    await_all([q])
    return sessions.current_sessions(spark, join_path(work, "data"))


def stream_dedupe_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPS records passed once per id, the first arrival in stored order; appended to an
    output table."""
    use_utc(spark)
    work = new_work_dir(spark, "gps-dedupe")
    out = join_path(work, "gps_data")
    await_all([dedupe.start_first_arrivals(stream_feed(spark, data_dir, "gps_data"), out,
                                           join_path(work, "checkpoint"))])
    with_batch = StructType(FEED_SCHEMAS["gps_data"].fields + [StructField("batch", IntegerType())])
    return spark.read.schema(with_batch).parquet(out).drop("batch")


def stream_weather_traffic_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather and traffic streams joined on device and exact event time."""
    use_utc(spark)
    work = new_work_dir(spark, "weather-traffic")
    out = join_path(work, "pairs")
    joined = dedupe.weather_traffic_stream_join(
        stream_feed(spark, data_dir, "weather_data").drop(POSITION),
        stream_feed(spark, data_dir, "traffic_data").drop(POSITION))
    await_all([start_parquet_sink(joined, out, join_path(work, "checkpoint"))])
    return spark.read.schema(joined.schema).parquet(out)


def stream_late_rows_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle readings behind a one-hour watermark, split off to a late-rows table."""
    use_utc(spark)
    work = new_work_dir(spark, "late-rows")
    data = join_path(work, "data")
    q = late_rows.start_late_split(stream_feed(spark, data_dir, "vehicle_data"), data,
                                   join_path(work, "checkpoint"))
    await_all([q])
    late = spark.read.parquet(join_path(data, late_rows.LATE))
    return late.select("id", "deviceId", "timestamp", F.col("behind_seconds").cast("double"))


def silent_device_alarms(spark: SparkSession, data_dir: str, timeout: int = 1800) -> DataFrame:
    """Alarms for devices without a reading in any feed for more than ``timeout`` seconds."""
    use_utc(spark)
    work = new_work_dir(spark, "silent-devices")
    readings = [stream_feed(spark, data_dir, feed).select(F.lit(feed).alias("feed"), "deviceId", "timestamp") for feed in FEED_NAMES]
    await_all([alarms.start_alarms(reduce(DataFrame.unionByName, readings), join_path(work, "data"), join_path(work, "checkpoint"), timeout)])
    return alarms.current_alarms(spark, join_path(work, "data"))

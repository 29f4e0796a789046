"""Trip jobs: rebuild times and positions from the trip recorder's step log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import tracks
from fleetlake.session import use_utc
from fleetlake.sources.lake import read_table


def _trips(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, data_dir, "journeys"), read_table(spark, data_dir, "journey_steps")


def event_time_from_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of every logged step."""
    return tracks.event_time_from_gaps(*_trips(spark, data_dir))


def track_from_displacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every logged step."""
    return tracks.track_from_displacements(*_trips(spark, data_dir))


def route_waypoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned waypoints of every trip with a destination."""
    use_utc(spark)
    return tracks.route_waypoints(read_table(spark, data_dir, "journeys"))


def trip_until_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps each trip keeps before arriving."""
    return tracks.trip_until_arrival(*_trips(spark, data_dir))


def route_deviation_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each trip strays from its planned route."""
    return tracks.route_deviation_detection(*_trips(spark, data_dir))


def feed_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five feed records per logged step."""
    return tracks.feed_fan_out(*_trips(spark, data_dir))

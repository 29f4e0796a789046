"""Incident reports whose vehicle had just braked hard and stopped.

The pattern is a braking, then a stop, then a report, in a device's order of events. Each
part looks for the latest part before it, a running maximum per device and time slice, so
no events are joined in pairs and a device with many rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.devices import SLICE_SECONDS
from fleetlake.operators.sequence import BUCKET, running_max, time_bucket, with_previous


def braking_before_incidents(vehicle: DataFrame, emergency: DataFrame, least_drop: int = 30,
                             max_seconds: int = 300) -> DataFrame:
    """Reports preceded by a braking (speed lower by ``least_drop`` than in the reading before)
    and a stop, all within ``max_seconds``; with the times of the two."""
    known = F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()
    order, slice_ = ["timestamp", "id", "speed"], time_bucket("timestamp", SLICE_SECONDS)
    readings = with_previous(vehicle.where(known & (F.col("speed") >= 0)), "deviceId", order, ["timestamp", "speed"], slice_,
                             distinct_rows=True, keep_bucket=True)
    braking = F.when(F.col("prev_speed") - F.col("speed") >= least_drop, F.struct(*order, "prev_timestamp"))
    readings = readings.select("deviceId", *order, BUCKET, braking.alias("_braking"))
    stops = (running_max(readings, "deviceId", order, "_braking", F.col(BUCKET), "braking", inclusive=True)
             .where(F.col("speed") == 0).select("deviceId", "timestamp", F.struct(*order, "braking").alias("_stop")))

    reports = emergency.where(known & F.coalesce(F.col("type") != "None", F.lit(True))).distinct()
    reports = reports.select("deviceId", "timestamp", F.struct("id", "incidentId", "type").alias("report"))
    # A stop at the very time of a report counts: rows of equal time see each other.
    events = running_max(stops.unionByName(reports, allowMissingColumns=True), "deviceId", ["timestamp"], "_stop",
                         slice_, "stop", inclusive=True)
    since = F.unix_micros("timestamp") - F.unix_micros("stop.braking.prev_timestamp")
    return (events.where(F.col("report").isNotNull() & (since <= max_seconds * 1_000_000))
            .select("report.id", "report.incidentId", "deviceId", "timestamp", "report.type",
                    F.col("stop.braking.timestamp").alias("braked_at"), F.col("stop.timestamp").alias("stopped_at")))

"""Event-time window aggregations and per-incident state, as streaming aggregations.

All run in update mode into a changelog (``streaming.changelog``): state lives in the
checkpoint's state store, the watermark lets Spark drop window state older than the
allowed lateness, and the final result is independent of micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOWED_LATENESS = "3 days"


def speed_tumbling_windows(gps: DataFrame, width: str = "5 minutes",
                           lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """GPS readings and mean speed per event-time window and vehicle type."""
    return (gps.where(F.col("timestamp").isNotNull())
            .withWatermark("timestamp", lateness)
            .groupBy(F.window("timestamp", width).alias("w"), "vehicle_type")
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("avg_speed"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "vehicle_type", "readings", "avg_speed"))


def incident_sliding_counts(emergency: DataFrame, width: str = "60 minutes", slide: str = "15 minutes",
                            lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """Reports and Active reports per sliding event-time window and incident type."""
    return (emergency.where(F.col("timestamp").isNotNull())
            .withWatermark("timestamp", lateness)
            .groupBy(F.window("timestamp", width, slide).alias("w"), "type")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count(F.when(F.col("status") == F.lit("Active"), 1)).alias("active_reports"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "type", "reports", "active_reports"))


def incident_state(emergency: DataFrame) -> DataFrame:
    """Per incident: the latest report by event time (ties to the greatest status), its
    time and the number of reports. The state is kept for every incident, so an old
    report arriving late is still counted and never overrides a newer one."""
    return (emergency.where(F.col("incidentId").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("incidentId")
            .agg(F.max(F.struct("timestamp", "status")).alias("latest"),
                 F.count(F.lit(1)).alias("reports"))
            .select("incidentId", F.col("latest.status").alias("status"),
                    F.col("latest.timestamp").alias("last_reported"), "reports",
                    F.coalesce(F.col("latest.status") == F.lit("Active"), F.lit(False)).alias("is_active")))

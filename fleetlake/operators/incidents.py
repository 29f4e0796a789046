"""Emergency incident reports: filters, counts, geometry, resolution and current state.

Status and type are compared exactly as stored: ``'ACTIVE'`` and ``'Active '`` are not
``'Active'``, and ``'None'`` is an incident type, not a missing value.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import grid_cell, haversine_km, position
from fleetlake.operators.quantiles import median

ACTIVE, RESOLVED = "Active", "Resolved"

# Centre of the default search area (decimal degrees) and its radius.
DEFAULT_CENTRE = (32.7157, -117.1611)
DEFAULT_RADIUS_KM = 5.0
DEFAULT_FRAGMENT = "32.7157"

EMERGENCY_COLUMNS = ["id", "deviceId", "incidentId", "type", "location", "timestamp", "status"]


def active_incidents_in_area(emergency: DataFrame, fragment: str = DEFAULT_FRAGMENT) -> DataFrame:
    """Reports whose location text contains ``fragment`` and whose status is exactly Active."""
    return emergency.where(
        F.col("location").contains(fragment) & (F.col("status") == F.lit(ACTIVE))
    ).select(*EMERGENCY_COLUMNS)


def active_incidents_within_radius(emergency: DataFrame, centre: tuple[float, float] = DEFAULT_CENTRE,
                                   radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Active reports at most ``radius_km`` (great-circle) from ``centre``, with the distance."""
    lat0, lon0 = centre
    rows = emergency.where(F.col("status") == F.lit(ACTIVE)).withColumn("_p", position("location"))
    dist = haversine_km(F.lit(lat0), F.lit(lon0), F.col("_p.lat"), F.col("_p.lon"))
    return (rows.where(F.col("_p").isNotNull()).withColumn("distance_km", dist)
            .where(F.col("distance_km") <= radius_km)
            .select(*EMERGENCY_COLUMNS, "distance_km"))


def incident_counts_by_type_status(emergency: DataFrame) -> DataFrame:
    """Reports and distinct incidents per (type, status)."""
    return emergency.groupBy("type", "status").agg(
        F.count(F.lit(1)).alias("reports"), F.countDistinct("incidentId").alias("incidents"))


def incident_grid_counts(emergency: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Reports and active reports per grid cell (1/cells_per_degree degrees) and type."""
    rows = emergency.withColumn("_p", position("location")).where(F.col("_p").isNotNull())
    return rows.groupBy(
        grid_cell(F.col("_p.lat"), cells_per_degree).alias("cell_lat"),
        grid_cell(F.col("_p.lon"), cells_per_degree).alias("cell_lon"),
        "type",
    ).agg(F.count(F.lit(1)).alias("reports"),
          F.count(F.when(F.col("status") == F.lit(ACTIVE), 1)).alias("active_reports"))


def incident_resolution_times(emergency: DataFrame) -> DataFrame:
    """Per incident with an Active report: first Active time, first Resolved time at or
    after it (null if none) and the minutes between."""
    rows = emergency.where(F.col("incidentId").isNotNull() & F.col("timestamp").isNotNull())
    opened = (rows.where(F.col("status") == F.lit(ACTIVE))
              .groupBy("incidentId").agg(F.min("timestamp").alias("opened")))
    resolved = (rows.where(F.col("status") == F.lit(RESOLVED)).select("incidentId", "timestamp")
                .join(opened, "incidentId")
                .where(F.col("timestamp") >= F.col("opened"))
                .groupBy("incidentId").agg(F.min("timestamp").alias("resolved")))
    minutes = (F.unix_micros("resolved") - F.unix_micros("opened")) / F.lit(60_000_000.0)
    return (opened.join(resolved, "incidentId", "left")
            .select("incidentId", "opened", "resolved", minutes.alias("minutes_to_resolve")))


def incident_resolution_by_type(emergency: DataFrame) -> DataFrame:
    """Per incident type: incidents opened and resolved, and the time between.

    An incident's type is that of its first Active report; the greatest of several at that time."""
    rows = emergency.where(F.col("incidentId").isNotNull() & F.col("timestamp").isNotNull()
                           & (F.col("status") == F.lit(ACTIVE)))
    # One row per incident and time, then the earliest: ties are settled before the minimum.
    types = (rows.groupBy("incidentId", "timestamp").agg(F.max("type").alias("type"))
             .groupBy("incidentId").agg(F.min_by("type", "timestamp").alias("type")))
    # The type as a struct, as a missing type joins itself there.
    times = incident_resolution_times(emergency).join(types, "incidentId").withColumn("kind", F.struct("type"))
    middle = median(times, ["kind"], "minutes_to_resolve", F.floor("minutes_to_resolve"), "median_minutes")
    return times.groupBy("kind").agg(
        F.count(F.lit(1)).alias("opened"), F.count("resolved").alias("resolved"),
        (F.count("resolved") / F.count(F.lit(1))).alias("resolved_share"),
        F.avg("minutes_to_resolve").alias("mean_minutes"),
    ).join(middle, "kind", "left").select("kind.type", "opened", "resolved", "resolved_share", "mean_minutes", "median_minutes")


# --- current state of each incident ------------------------------------------------------
#
# The state is a mergeable aggregate: report count, first and last time, and the latest
# report as a struct ordered by (timestamp, status, type, deviceId). Two states of the same
# incident combine by sum / min / max / max, so new reports can be folded into a stored
# state without re-reading the reports that built it.

def incident_state_parts(emergency: DataFrame) -> DataFrame:
    """Per-incident partial state: ``incidentId, reports, first_reported, last_reported, latest``."""
    rows = emergency.where(F.col("incidentId").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy("incidentId").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("timestamp").alias("first_reported"),
        F.max("timestamp").alias("last_reported"),
        F.max(F.struct("timestamp", "status", "type", "deviceId")).alias("latest"),
    )


def merge_state_parts(parts: DataFrame) -> DataFrame:
    """Combine partial states of the same incident (several rows per incident allowed)."""
    return parts.groupBy("incidentId").agg(
        F.sum("reports").alias("reports"),
        F.min("first_reported").alias("first_reported"),
        F.max("last_reported").alias("last_reported"),
        F.max("latest").alias("latest"),
    )


def state_view(parts: DataFrame) -> DataFrame:
    """Flatten a state to the report columns."""
    return parts.select(
        "incidentId", F.col("latest.deviceId").alias("deviceId"), F.col("latest.type").alias("type"),
        F.col("latest.status").alias("status"), "first_reported", "last_reported",
        F.col("reports").cast("bigint").alias("reports"),
    )


def incident_latest_status(emergency: DataFrame) -> DataFrame:
    """Latest status, type and device of every incident, with first/last time and report count."""
    return state_view(incident_state_parts(emergency))


def incident_hotspot_clusters(emergency: DataFrame, k: int = 8, max_iter: int = 20,
                              seed: int = 7) -> DataFrame:
    """Group active incident positions into ``k`` hotspots with k-means (Spark ML).

    Each iteration assigns every position to its nearest centre and moves each centre to
    the mean of its members, distributed over the executors. Positions are clustered
    as points on the unit sphere, where nearness doesn't depend on longitude. One row per hotspot: ``cluster``, ``centre_lat``, ``centre_lon`` (mean of
    the members in degrees), ``members`` (active reports) and ``radius_km`` (distance of
    the farthest member from the centre).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    pts = (emergency.where(F.col("status") == F.lit(ACTIVE))
           .withColumn("_p", position("location")).where(F.col("_p").isNotNull())
           .select(F.col("_p.lat").alias("lat"), F.col("_p.lon").alias("lon"))
           .withColumn("x", F.cos(F.radians("lat")) * F.cos(F.radians("lon")))
           .withColumn("y", F.cos(F.radians("lat")) * F.sin(F.radians("lon")))
           .withColumn("z", F.sin(F.radians("lat"))))
    features = (VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts)
                .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        # Each iteration is a pass over the positions: keep them cached for the fit, so
        # the table is scanned and parsed once rather than once per iteration.
        model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features",
                       predictionCol="cluster").fit(features)
    finally:
        features.unpersist()
    members = model.transform(features).select("cluster", "lat", "lon")
    centres = members.groupBy("cluster").agg(
        F.avg("lat").alias("centre_lat"), F.avg("lon").alias("centre_lon"),
        F.count(F.lit(1)).alias("members"))
    # ``centres`` has exactly k rows: broadcast, so the members are not shuffled onto k keys.
    spread = (members.join(F.broadcast(centres), "cluster")
              .groupBy("cluster").agg(F.max(haversine_km(
                  F.col("lat"), F.col("lon"), F.col("centre_lat"), F.col("centre_lon"))).alias("radius_km")))
    return centres.join(spread, "cluster").select(
        F.col("cluster").cast("int"), "centre_lat", "centre_lon", "members", "radius_km")

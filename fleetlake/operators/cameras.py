"""Traffic-camera reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.geo import EARTH_RADIUS_KM, haversine_km, position


def heavy_hitter_cameras(traffic: DataFrame, share: float = 0.01) -> DataFrame:
    """Cameras holding at least ``share`` of all sightings (non-null camera), with their count.

    Counts per camera are exact: the aggregation combines map-side, so each task ships
    one row per camera it saw, however skewed the cameras are. The total is a scalar
    subquery: one global count, run once and used as a constant in the filter.
    """
    rows = traffic.where(F.col("cameraId").isNotNull())
    counts = rows.groupBy("cameraId").agg(F.count(F.lit(1)).alias("n"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    cut = total.cast("decimal(20,0)") * F.lit(Decimal(repr(share)))
    return (counts.where(F.col("n") >= cut)
            .select("cameraId", F.col("n").cast("double").alias("sightings_estimate")))


def camera_speed_profile(traffic: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Vehicle speeds seen by each traffic camera: every sighting paired with the same
    device's vehicle readings at exactly the same time (faults, negative speeds, left
    out); per camera the pairs, mean and top speed.

    Both sides are reduced per tick first (vehicle: readings, speed sum and top speed;
    traffic: sightings per camera), so repeated rows of one tick multiply counts instead
    of emitting every pair.
    """
    keys = F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()
    v = (vehicle.where(keys & (F.col("speed") >= 0))
         .groupBy("deviceId", "timestamp")
         .agg(F.count(F.lit(1)).alias("nv"), F.sum("speed").alias("sv"), F.max("speed").alias("mv")))
    t = (traffic.where(keys).groupBy("deviceId", "timestamp", "cameraId")
         .agg(F.count(F.lit(1)).alias("nt")))
    pairs = t.join(v, ["deviceId", "timestamp"])
    n = F.sum(F.col("nv") * F.col("nt"))
    return pairs.groupBy("cameraId").agg(
        n.alias("pairs"),
        (F.sum(F.col("sv") * F.col("nt")) / n).cast("double").alias("avg_speed"),
        F.max("mv").alias("max_speed"))


def _cell(value: Column, reach: float) -> Column:
    return F.floor(value / F.lit(2 * reach))


def _cells_in_reach(value: Column, reach: float) -> Column:
    """The one or two cells that hold everything within ``reach`` of ``value``."""
    return F.explode(F.sequence(_cell(value - reach, reach), _cell(value + reach, reach)))


def incident_nearest_camera(emergency: DataFrame, traffic: DataFrame, max_km: float = 0.5,
                            max_seconds: int = 300) -> DataFrame:
    """Every positioned incident report with the nearest camera sighting in space, at most
    ``max_km`` away and ``max_seconds`` before or after it, by any device; nulls if there is none.

    Of equally near sightings the one closest in time is taken, then the earlier one, then the
    least camera id. Repeated reports and sightings are searched once. A sighting at the very spot
    of the report can't be beaten, so those are found first, by one ordered pass per spot and time
    slice: busy spots, where many reports and sightings meet, never pair up. Only reports without
    one are joined with the sightings around them, by cells of space and time. These few reports
    are copied to the cells around them; of the sightings there is one copy.
    """
    reach = max_seconds * 1_000_000
    spot = ["lat", "lon", "at"]

    def placed(df: DataFrame) -> DataFrame:
        return (df.withColumn("_p", position("location")).where(F.col("_p").isNotNull() & F.col("timestamp").isNotNull())
                .withColumns({"lat": F.col("_p.lat"), "lon": F.col("_p.lon"), "at": F.unix_micros("timestamp")}))

    reports = placed(emergency).select("id", "incidentId", "timestamp", *spot)
    points = reports.select(*spot).distinct()
    sightings = (placed(traffic.where(F.col("cameraId").isNotNull()))
                 .groupBy(*spot).agg(F.min("cameraId").alias("cameraId"))
                 .select("lat", "lon", F.struct("at", "cameraId").alias("seen")))

    def match(distance: Column, seen: Column) -> Column:
        """A sighting as a value that sorts by preference, null if it is too far off."""
        apart = F.abs(seen["at"] - F.col("at"))
        return F.when((apart <= reach) & (distance <= max_km), F.struct(
            distance.alias("km"), apart.alias("apart"), seen["at"].alias("at"), seen["cameraId"].alias("cameraId")))

    rows = (points.select(*spot, _cell(F.col("at"), reach).alias("slice"), F.lit(None).cast(sightings.schema["seen"].dataType).alias("seen"))
            .unionByName(sightings.select("lat", "lon", F.col("seen.at").alias("at"),
                                          _cells_in_reach(F.col("seen.at"), reach).alias("slice"), "seen")))
    here = Window.partitionBy("lat", "lon", "slice")
    last, following = (F.last("seen", ignorenulls=True).over(here.orderBy(order)) for order in (F.col("at"), F.col("at").desc()))
    at_spot = (rows.withColumns({"last": last, "next": following}).where(F.col("seen").isNull())
               .select(*spot, F.least(*(match(F.lit(0.0), F.col(c)) for c in ("last", "next"))).alias("match")))

    def axes(lat: Column, lon: Column) -> dict[str, Column]:
        """The position in space, in km: without seams, unlike degrees."""
        flat = F.cos(F.radians(lat)) * EARTH_RADIUS_KM
        return {"x": flat * F.cos(F.radians(lon)), "y": flat * F.sin(F.radians(lon)), "z": F.sin(F.radians(lat)) * EARTH_RADIUS_KM}

    place = axes(F.col("lat"), F.col("lon"))
    searching = at_spot.where(F.col("match").isNull()).select(
        *spot, _cells_in_reach(F.col("at"), reach).alias("slice"), *(c.alias(f"_{n}") for n, c in place.items()))
    for axis in place:
        searching = searching.withColumn(axis, _cells_in_reach(F.col(f"_{axis}"), max_km))
    around = sightings.select(F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"), "seen", _cell(F.col("seen.at"), reach).alias("slice"),
                              *(_cell(c, max_km).alias(n) for n, c in place.items()))
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon"))
    nearby = (searching.join(around, ["slice", *place])
              .select(*spot, match(distance, F.col("seen")).alias("match"))
              .groupBy(*spot).agg(F.min("match").alias("match")))
    found = at_spot.unionByName(nearby).where(F.col("match").isNotNull())
    return reports.join(found, spot, "left").select(
        "id", "incidentId", "timestamp", "match.cameraId", F.timestamp_micros("match.at").alias("sighting_timestamp"),
        (F.col("match.km") * 1000).alias("distance_m"))

"""Per-device views of the fleet: positions, tracks, headings, stops, sessions and coverage.

Ordered per-device work goes through ``fleetlake.operators.sequence``, which windows by
(device, time slice) so a device with a large share of the rows is spread over many
tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.feeds import FEED_NAMES
from fleetlake.functions.geo import grid_cell, haversine_km, initial_bearing_deg, position
from fleetlake.operators.sequence import BUCKET, running_max, sessions, time_bucket, with_previous

# Width of the time slices that split a device's readings across window partitions.
# A device reports about once a minute, so ten minutes leave a tenth of the readings in
# the per-slice carry table, while a device id shared by much of the fleet still spreads
# over many window partitions.
SLICE_SECONDS = 600
READING_ORDER = ["timestamp", "id", "location"]


def _with_previous_position(vehicle: DataFrame, keep_slice: bool = False) -> DataFrame:
    """Vehicle readings with device, time and a usable position (exact repeats once),
    each with ``prev_timestamp`` and ``prev_pos`` of the device's previous reading. With
    ``keep_slice`` the rows keep their slice in ``BUCKET``, partitioned by (device, slice)."""
    readings = (vehicle.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
                .withColumn("pos", position("location")).where(F.col("pos").isNotNull()))
    steps = with_previous(readings, "deviceId", ["timestamp", "id", "location"], ["timestamp", "pos"],
                          time_bucket("timestamp", SLICE_SECONDS), distinct_rows=True,
                          keep_bucket=keep_slice)
    return steps.select("deviceId", "timestamp", "id", "location", "pos", "prev_timestamp", "prev_pos",
                        *([BUCKET] if keep_slice else []))


def device_last_known_position(vehicle: DataFrame) -> DataFrame:
    """Latest vehicle reading of every device (ties: greatest id, location, speed)."""
    latest = F.max(F.struct("timestamp", "id", "location", "speed"))
    return (vehicle.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("deviceId").agg(latest.alias("_r"))
            .select("deviceId", "_r.timestamp", "_r.id", "_r.location", "_r.speed"))


def device_track_distance(vehicle: DataFrame) -> DataFrame:
    """Readings and great-circle distance travelled per device, over consecutive positions."""
    steps = _with_previous_position(vehicle)
    step_km = haversine_km(F.col("prev_pos.lat"), F.col("prev_pos.lon"), F.col("pos.lat"), F.col("pos.lon"))
    return steps.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(F.sum(step_km), F.lit(0.0)).alias("distance_km"))


def heading_from_positions(vehicle: DataFrame) -> DataFrame:
    """Step length and initial bearing of each reading from the device's previous position."""
    steps = _with_previous_position(vehicle)
    a, b = F.col("prev_pos"), F.col("pos")
    step_km = haversine_km(a["lat"], a["lon"], b["lat"], b["lon"])
    same = (a["lat"] == b["lat"]) & (a["lon"] == b["lon"])
    bearing = F.when(a.isNotNull() & ~same, initial_bearing_deg(a["lat"], a["lon"], b["lat"], b["lon"]))
    return steps.select("deviceId", "timestamp", "id", step_km.alias("step_km"), bearing.alias("bearing_deg"))


def device_dwell_stops(vehicle: DataFrame, radius_m: float = 100.0, min_seconds: int = 600) -> DataFrame:
    """Stops: maximal runs of a device's consecutive positioned readings (exact repeats
    once, in time order) where every reading lies within ``radius_m`` of the one before
    it, lasting at least ``min_seconds`` from first to last reading.

    A reading farther than ``radius_m`` from its predecessor, or a device's first
    reading, starts a run; every reading belongs to the latest start at or before it, a
    running maximum over the same (device, minute slice) windows as the step lengths.
    One row per stop: device, first and last reading time, duration in seconds,
    readings, and the mean position of its readings as the centre.
    """
    steps = _with_previous_position(vehicle, keep_slice=True)
    a, b = F.col("prev_pos"), F.col("pos")
    still = a.isNotNull() & (haversine_km(a["lat"], a["lon"], b["lat"], b["lon"])
                             <= F.lit(radius_m / 1000.0))
    order = ["timestamp", "id", "location"]
    marked = steps.withColumn("_start", F.when(~still, F.struct(*[F.col(c) for c in order])))
    runs = running_max(marked, "deviceId", order, "_start", F.col(BUCKET), "_run", inclusive=True)
    stops = runs.groupBy("deviceId", "_run").agg(
        F.min("timestamp").alias("stop_start"), F.max("timestamp").alias("stop_end"),
        F.count(F.lit(1)).alias("readings"),
        F.avg("pos.lat").alias("centre_lat"), F.avg("pos.lon").alias("centre_lon"))
    duration = (F.unix_micros("stop_end") - F.unix_micros("stop_start")) / F.lit(1e6)
    return (stops.withColumn("duration_seconds", duration)
            .where(F.col("duration_seconds") >= F.lit(float(min_seconds)))
            .select("deviceId", "stop_start", "stop_end", "duration_seconds", "readings",
                    "centre_lat", "centre_lon"))


def shared_device_ids(vehicle: DataFrame, max_kmh: float = 300.0) -> DataFrame:
    """Per device id its readings and jumps: steps longer than ``max_kmh`` covers in their time.

    One vehicle can't jump, so ids with many jumps are shared by several vehicles."""
    a, b = F.col("prev_pos"), F.col("pos")
    hours = (F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")) / F.lit(3.6e9)
    jump = haversine_km(a["lat"], a["lon"], b["lat"], b["lon"]) > hours * F.lit(max_kmh)
    return _with_previous_position(vehicle).groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(jump).alias("jumps"),
        F.min(F.when(jump, F.col("timestamp"))).alias("first_jump"))


def trip_readings(vehicle: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Positioned readings (exact repeats once) with ``_run``, the first reading of their trip.

    A trip ends where a device has no reading for more than ``gap_seconds``."""
    steps = _with_previous_position(vehicle, keep_slice=True)
    waited = F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")
    starts = F.coalesce(waited > F.lit(gap_seconds * 1_000_000), F.lit(True))
    marked = steps.withColumn("_start", F.when(starts, F.struct(*READING_ORDER)))
    return running_max(marked, "deviceId", READING_ORDER, "_start", F.col(BUCKET), "_run", inclusive=True)


def origin_destination_matrix(vehicle: DataFrame, gap_seconds: int = 1800, cells_per_degree: int = 10) -> DataFrame:
    """Trips driven between grid cells, with their mean duration in minutes.

    A trip is a run of a device's positioned readings without a gap of more than
    ``gap_seconds``; runs that take no time are no trips."""
    runs, order = trip_readings(vehicle, gap_seconds), READING_ORDER
    reading = F.struct(*order, "pos")
    trips = (runs.groupBy("deviceId", "_run").agg(F.min(reading).alias("a"), F.max(reading).alias("b"))
             .where("a.timestamp < b.timestamp"))
    cells = [grid_cell(F.col(f"{end}.pos.{axis}"), cells_per_degree).alias(f"{name}_cell_{axis}")
             for end, name in (("a", "origin"), ("b", "dest")) for axis in ("lat", "lon")]
    minutes = (F.unix_micros("b.timestamp") - F.unix_micros("a.timestamp")) / F.lit(6e7)
    return trips.groupBy(*cells).agg(F.count(F.lit(1)).alias("trips"), F.avg(minutes).alias("avg_minutes"))


def device_sessions(vehicle: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Driving sessions per device: a gap of more than ``gap_seconds`` starts a new one."""
    rows = vehicle.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    out = sessions(rows, "deviceId", "timestamp", gap_seconds, new_when_equal=False)
    return out.select("deviceId", "session_start", F.col("last_reading").alias("session_end"), "readings")


def _device_time(feeds: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        df.select("deviceId", "timestamp", F.lit(name).alias("feed")) for name, df in feeds.items()])


def active_devices_per_day(feeds: dict[str, DataFrame]) -> DataFrame:
    """Distinct devices and readings across the five feeds per UTC day."""
    rows = _device_time(feeds).where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.countDistinct("deviceId").alias("devices"), F.count(F.lit(1)).alias("readings"))


def approx_distinct_devices_per_day(vehicle: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact readings and a HyperLogLog estimate of distinct devices per UTC day.

    The estimate is a DataSketches HLL sketch with 2^``lg_config_k`` registers (relative
    standard error about 1.04 / sqrt(2^14) = 0.8% at the default, exact for small
    counts). Each task builds one sketch per day and the sketches are unioned after the
    shuffle, so the state per day is a few kilobytes however many devices report. The
    sketch is a single binary buffer, which keeps planning and the aggregation cheaper
    than an equally precise ``approx_count_distinct``, whose buffer is thousands of
    columns."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("deviceId", lg_config_k))
    return (vehicle.where(F.col("timestamp").isNotNull())
            .groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), estimate.cast("double").alias("devices_estimate")))


def devices_missing_feed(feeds: dict[str, DataFrame]) -> DataFrame:
    """(device, feed) for every vehicle-reporting device never seen in one of the other feeds.

    One aggregation: each feed contributes a bit per device, OR-ed per device."""
    bits = {name: 1 << i for i, name in enumerate(FEED_NAMES)}
    tagged = reduce(DataFrame.unionByName, [
        df.where(F.col("deviceId").isNotNull()).select("deviceId", F.lit(bits[name]).alias("bit"))
        for name, df in feeds.items()])
    seen = tagged.groupBy("deviceId").agg(F.bit_or("bit").alias("seen"))
    others = [n for n in FEED_NAMES if n != "vehicle_data"]
    missing = F.filter(
        F.array(*[F.when((F.col("seen").bitwiseAND(bits[n])) == 0, F.lit(n)) for n in others]),
        lambda x: x.isNotNull())
    return (seen.where(F.col("seen").bitwiseAND(bits["vehicle_data"]) != 0)
            .select("deviceId", F.explode(missing).alias("missing_feed")))


def feed_freshness_by_device(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per device and feed: readings, the latest event time and how many seconds it trails
    the newest reading of the whole fleet in any feed (a silent sensor trails far).

    One aggregation per (device, feed), combined map-side; the fleet's newest time is a
    scalar subquery, one global maximum run once and used as a constant."""
    rows = _device_time(feeds).where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    per_feed = (rows.groupBy("deviceId", "feed")
                .agg(F.count(F.lit(1)).alias("readings"), F.max("timestamp").alias("last_event")))
    newest = rows.agg(F.max("timestamp")).scalar()
    lag = (F.unix_micros(newest) - F.unix_micros("last_event")) / F.lit(1e6)
    return per_feed.select("deviceId", "feed", "readings", "last_event", lag.alias("lag_seconds"))

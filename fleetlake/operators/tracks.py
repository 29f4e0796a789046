"""Trips: planned routes and the trip recorder's step log, rebuilt into feed records.

A trip (``journeys``) has a start time, an origin, an optional destination and a
planned number of equal route steps. Its recorder logs one wide row per step
(``journey_steps``): the seconds since the previous step, the degrees moved since the
previous position, and what each of the five feeds would carry for that step.

Steps are de-duplicated on (journey_id, seq), the log's key. A step's time is the
trip's start plus the running sum of the gaps up to and including it, its position the
origin plus the running sums of the displacements (the first step has already moved);
missing gaps and displacements count as zero. The running sums go through
``sequence.running_totals``, so even a very long trip is spread over many tasks.

The step log is shuffled once, by (trip, block of ``STEP_BLOCK`` steps): the
de-duplication, the running sums and the arrival cut all work inside that partitioning.
What crosses blocks (sums so far, the first arrival) and the trip's own columns travel
on small per-block tables joined back on (trip, block), so no trip's steps are ever
gathered by trip alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.feeds import DEFAULT_VEHICLE_TYPE, FEED_NAMES, LONG_COLUMNS
from fleetlake.functions.geo import haversine_km, location_text
from fleetlake.operators.sequence import BUCKET, running_totals

DEFAULT_ROUTE_STEPS = 250
# Steps per window partition when rebuilding a trip.
STEP_BLOCK = 4096

JOURNEY_COLUMNS = ["journey_id", "deviceId", "start_time", "origin_lat", "origin_lon",
                   "dest_lat", "dest_lon", "n_steps"]


def _rebuilt_in_blocks(journeys: DataFrame, steps: DataFrame) -> DataFrame:
    """Rebuilt steps with their block number in ``BUCKET``, partitioned by (trip, block)."""
    log = (steps.withColumn(BUCKET, F.floor(F.col("seq") / F.lit(STEP_BLOCK)).cast("bigint"))
           # Steps without a key never join their trip; stating it here keeps the rows'
           # and the carry table's inputs identical, so Spark shuffles them only once.
           .where(F.col("journey_id").isNotNull() & F.col(BUCKET).isNotNull())
           .repartition("journey_id", BUCKET)
           # The block is a function of seq, so this is the (journey_id, seq) key; grouping
           # on it inside the (trip, block) partitioning needs no further shuffle.
           .dropDuplicates(["journey_id", BUCKET, "seq"]))
    built = running_totals(
        log, "journey_id", ["seq"],
        {"_gap": F.col("gap_s").cast("bigint"), "_dlat": F.col("dlat"), "_dlon": F.col("dlon")},
        F.col(BUCKET), per_key=journeys.select(*JOURNEY_COLUMNS), keep_bucket=True,
    )
    start = F.unix_micros("start_time")
    return (built
            .withColumn("timestamp", F.timestamp_micros(start + F.col("_gap") * F.lit(1_000_000)))
            .withColumn("lat", F.col("origin_lat") + F.col("_dlat"))
            .withColumn("lon", F.col("origin_lon") + F.col("_dlon"))
            .drop("_gap", "_dlat", "_dlon"))


def rebuilt_steps(journeys: DataFrame, steps: DataFrame) -> DataFrame:
    """Every logged step that has a trip, with ``timestamp``, ``lat``, ``lon`` and the
    trip's columns added."""
    return _rebuilt_in_blocks(journeys, steps).drop(BUCKET)


def event_time_from_gaps(journeys: DataFrame, steps: DataFrame) -> DataFrame:
    """Event time of every step: trip start plus the gaps so far, the step's own included."""
    return rebuilt_steps(journeys, steps).select("journey_id", "seq", "timestamp")


def track_from_displacements(journeys: DataFrame, steps: DataFrame) -> DataFrame:
    """Position of every step: trip origin plus the displacements so far."""
    return rebuilt_steps(journeys, steps).select("journey_id", "seq", "lat", "lon")


def _arrived(lat: Column, lon: Column) -> Column:
    """At or past the destination on both axes, 'past' following the route's direction."""
    lat_ok = F.when(F.col("dest_lat") >= F.col("origin_lat"), lat >= F.col("dest_lat")).otherwise(lat <= F.col("dest_lat"))
    lon_ok = F.when(F.col("dest_lon") >= F.col("origin_lon"), lon >= F.col("dest_lon")).otherwise(lon <= F.col("dest_lon"))
    return F.col("dest_lat").isNotNull() & F.col("dest_lon").isNotNull() & lat_ok & lon_ok


def steps_until_arrival(journeys: DataFrame, steps: DataFrame) -> DataFrame:
    """Rebuilt steps strictly before each trip's first arrival (all, if it never arrives).

    The first arrival is found per (trip, block), reduced per trip on that small table,
    and joined back on (trip, block), where the steps already are."""
    built = _rebuilt_in_blocks(journeys, steps).withColumn("_arrived", _arrived(F.col("lat"), F.col("lon")))
    per_block = built.groupBy("journey_id", BUCKET).agg(
        F.min(F.when(F.col("_arrived"), F.col("seq"))).alias("_block_arrival"))
    first = per_block.select("journey_id", BUCKET, F.min("_block_arrival").over(
        Window.partitionBy("journey_id")).alias("_arrival_seq"))
    return (built.join(first, ["journey_id", BUCKET])
            .where(F.col("_arrival_seq").isNull() | (F.col("seq") < F.col("_arrival_seq")))
            .drop("_arrived", "_arrival_seq", BUCKET))


def trip_until_arrival(journeys: DataFrame, steps: DataFrame) -> DataFrame:
    """Kept steps with their time and position."""
    return steps_until_arrival(journeys, steps).select("journey_id", "seq", "timestamp", "lat", "lon")


def _route_steps() -> Column:
    return F.coalesce(F.col("n_steps"), F.lit(DEFAULT_ROUTE_STEPS))


def route_waypoints(journeys: DataFrame) -> DataFrame:
    """Waypoints 1..n on the straight (in degrees) line from origin to destination."""
    n = _route_steps()
    planned = journeys.where(F.col("dest_lat").isNotNull() & F.col("dest_lon").isNotNull() & (n >= 1))
    i = F.col("step")
    return (planned.select("journey_id", "origin_lat", "origin_lon", "dest_lat", "dest_lon",
                           n.alias("_n"), F.explode(F.sequence(F.lit(1), n)).alias("step"))
            .select("journey_id", "step",
                    (F.col("origin_lat") + (F.col("dest_lat") - F.col("origin_lat")) * i / F.col("_n")).alias("lat"),
                    (F.col("origin_lon") + (F.col("dest_lon") - F.col("origin_lon")) * i / F.col("_n")).alias("lon")))


def route_deviation_detection(journeys: DataFrame, steps: DataFrame) -> DataFrame:
    """How far each trip's recorded steps stray from the planned waypoints of the same
    number: steps compared, largest and mean great-circle deviation in km. The waypoint
    of step i is computed on the step's row, so no waypoint table is built."""
    built = rebuilt_steps(journeys, steps)
    n = _route_steps()
    comparable = built.where(F.col("dest_lat").isNotNull() & F.col("dest_lon").isNotNull()
                             & (F.col("seq") >= 1) & (F.col("seq") <= n))
    wlat = F.col("origin_lat") + (F.col("dest_lat") - F.col("origin_lat")) * F.col("seq") / n
    wlon = F.col("origin_lon") + (F.col("dest_lon") - F.col("origin_lon")) * F.col("seq") / n
    dev = haversine_km(F.col("lat"), F.col("lon"), wlat, wlon)
    return comparable.groupBy("journey_id").agg(
        F.count(F.lit(1)).alias("steps_compared"), F.max(dev).alias("max_deviation_km"),
        F.avg(dev).alias("mean_deviation_km"))


# --- feed records of each step ---------------------------------------------------------

def uuid_text(*parts: Column | str) -> Column:
    """UUID-shaped text (8-4-4-4-12 hex) of the md5 of the parts joined by ':'.
    The same parts always give the same id, so reruns and retried tasks agree."""
    h = F.md5(F.concat_ws(":", *[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def _feed_record(feed: str) -> Column:
    """The long-form struct of one feed's record for the current step row."""
    loc = location_text(F.col("lat"), F.col("lon"))
    values: dict[str, Column] = {
        "id": uuid_text(feed, F.col("journey_id"), F.col("seq")),
        "deviceId": F.col("deviceId"),
        "timestamp": F.col("timestamp"),
    }
    if feed == "vehicle_data":
        values.update(location=loc, speed=F.col("speed"), direction=F.col("direction"),
                      make=F.col("make"), model=F.col("model"), year=F.col("year"),
                      fueltype=F.col("fueltype"))
    elif feed == "gps_data":
        values.update(speed=F.col("gps_speed"), direction=F.col("direction"),
                      vehicle_type=F.coalesce(F.col("vehicle_type"), F.lit(DEFAULT_VEHICLE_TYPE)))
    elif feed == "traffic_data":
        values.update(location=loc, cameraId=F.col("cameraId"), snapshot=F.col("snapshot"))
    elif feed == "weather_data":
        values.update(location=loc, temperature=F.col("temperature"),
                      weather_condition=F.col("weather_condition"), windSpeed=F.col("windSpeed"),
                      humidity=F.col("humidity"), precipitation=F.col("precipitation"), AQI=F.col("AQI"))
    elif feed == "emergency_data":
        values.update(location=loc, incidentId=uuid_text("incident", F.col("journey_id"), F.col("seq")),
                      type=F.col("incident_type"), status=F.col("incident_status"))
    return F.struct(F.lit(feed).alias("feed"), F.col("journey_id"), F.col("seq"), *[
        values.get(name, F.lit(None)).cast(dtype).alias(name) for name, dtype in LONG_COLUMNS.items()])


def fan_out(rebuilt: DataFrame) -> DataFrame:
    """Five feed records per rebuilt step, in long form (feed, journey_id, seq, columns).
    One ``explode`` per step row: a single pass, no union of five plans."""
    records = F.array(*[_feed_record(feed) for feed in FEED_NAMES])
    return rebuilt.select(F.explode(records).alias("_r")).select("_r.*")


def feed_fan_out(journeys: DataFrame, steps: DataFrame) -> DataFrame:
    """Feed records of every logged step, arrived or not."""
    return fan_out(rebuilt_steps(journeys, steps))


def journeys_to_feed_records(journeys: DataFrame, steps: DataFrame) -> DataFrame:
    """Feed records of the steps each trip keeps before arriving."""
    return fan_out(steps_until_arrival(journeys, steps))

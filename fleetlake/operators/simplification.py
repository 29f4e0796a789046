"""Tracks with far fewer points, none of those dropped farther from the drawn line than a tolerance.

A trip is first drawn as one line from its first to its last reading. Of the readings
between two neighbouring points of the line, the farthest from it becomes a point too if
it is farther than the tolerance, until there is none. Stretches of few readings are
settled in one task each. A longer stretch, such as the endless trip of a device id that
many units share, is split at its farthest reading by an aggregate over all tasks first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.devices import READING_ORDER, SLICE_SECONDS, trip_readings
from fleetlake.operators.sequence import running_totals, time_bucket
from fleetlake.sources.tables import stored


def _distance(lat: Column, lon: Column, a: Column, b: Column) -> Column:
    """From a point to the line between two others, in degrees."""
    dlat, dlon = b["lat"] - a["lat"], b["lon"] - a["lon"]
    share = F.coalesce(F.try_divide((lat - a["lat"]) * dlat + (lon - a["lon"]) * dlon, dlat * dlat + dlon * dlon), F.lit(0.0))
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), share))
    return F.hypot(lat - a["lat"] - share * dlat, lon - a["lon"] - share * dlon)


def farthest_kept(lat: np.ndarray, lon: np.ndarray, tolerance: float) -> np.ndarray:
    """Numbers of the points, besides the first and last, that a line within ``tolerance`` needs."""
    kept, stretches = [], [(0, len(lat) - 1)]
    while stretches:
        a, b = stretches.pop()
        if b - a < 2:
            continue
        dlat, dlon, length = lat[b] - lat[a], lon[b] - lon[a], (lat[b] - lat[a]) ** 2 + (lon[b] - lon[a]) ** 2
        x, y = lat[a + 1:b] - lat[a], lon[a + 1:b] - lon[a]
        share = np.clip((x * dlat + y * dlon) / length, 0, 1) if length else np.zeros(b - a - 1)
        away = np.hypot(x - share * dlat, y - share * dlon)
        far = int(np.argmax(away))
        if away[far] > tolerance:
            kept.append(a + 1 + far)
            stretches += [(a, a + 1 + far), (a + 1 + far, b)]
    return np.sort(np.array(kept, np.int64))


def simplified_tracks(vehicle: DataFrame, tolerance: float = 0.0005, max_readings: int = 100_000) -> DataFrame:
    """The readings that each trip's simplified line runs through.

    A stretch of more than ``max_readings`` readings is split before one task gets it."""
    trips = trip_readings(vehicle).select("deviceId", "_run", *READING_ORDER, "pos.lat", "pos.lon")
    numbered = running_totals(trips, ["deviceId", "_run"], READING_ORDER, {"n": F.lit(1).cast("bigint")}, time_bucket("timestamp", SLICE_SECONDS))
    reading = F.struct("n", "lat", "lon", *READING_ORDER)
    rows = stored(numbered.select(F.struct("deviceId", F.col("_run.timestamp").alias("start")).alias("trip"), reading.alias("r")), "trip-readings")
    ends = rows.groupBy("trip").agg(F.min("r").alias("a"), F.max("r").alias("b"))
    kept = [ends.select("trip", F.explode(F.array_distinct(F.array("a", "b"))).alias("r"))]

    between = (F.col("r.n") > F.col("a.n")) & (F.col("r.n") < F.col("b.n"))
    open_rows = stored(rows.join(ends, "trip").where(between), "stretches")
    stretch = ["trip", "a", "b"]
    while True:
        sizes = open_rows.groupBy(*stretch).agg(
            F.count("*").alias("size"), F.max(F.struct(_distance(F.col("r.lat"), F.col("r.lon"), F.col("a"), F.col("b")).alias("away"),
                                                       (-F.col("r.n")).alias("first"), "r")).alias("far"))
        long = stored(sizes.where(F.col("size") > max_readings), "long-stretches")
        if long.isEmpty():
            break
        split = long.where(F.col("far.away") > tolerance)
        kept.append(split.select("trip", "far.r"))
        mine = open_rows.join(long, stretch, "left")
        left = F.col("r.n") < F.col("far.r.n")
        halves = mine.where(F.col("far").isNull() | ((F.col("far.away") > tolerance) & (F.col("r.n") != F.col("far.r.n")))).select(
            "trip", "r", F.when(F.col("far").isNull() | left, F.col("a")).otherwise(F.col("far.r")).alias("a"),
            F.when(F.col("far").isNull() | ~left, F.col("b")).otherwise(F.col("far.r")).alias("b"))
        open_rows = stored(halves, "stretches")

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The kept readings of each stretch; stretches come one after the other, each in order."""
        waiting = None
        for batch in batches:
            table = pa.concat_tables([t for t in (waiting, pa.Table.from_batches([batch])) if t is not None]).combine_chunks()
            ends = np.flatnonzero(np.diff(table["stretch"].to_numpy())) + 1
            done = int(ends[-1]) if len(ends) else 0  # the last stretch may go on
            yield from kept_of(table.slice(0, done), ends)
            waiting = table.slice(done)
        if waiting is not None:
            yield from kept_of(waiting, np.array([len(waiting)]))

    def kept_of(table: pa.Table, ends: np.ndarray) -> Iterator[pa.RecordBatch]:
        column = {c: table[c].to_numpy() for c in ("lat", "lon", "a_lat", "a_lon", "b_lat", "b_lon")}
        kept = [np.empty(0, np.int64)]
        for first, end in zip([0, *ends[:-1]], ends, strict=True) if len(table) else []:
            lat, lon = (np.concatenate([column[f"a_{c}"][first:first + 1], column[c][first:end], column[f"b_{c}"][first:first + 1]])
                        for c in ("lat", "lon"))
            kept.append(first + farthest_kept(lat, lon, tolerance) - 1)
        yield from table.take(pa.array(np.concatenate(kept))).select(["deviceId", *READING_ORDER]).to_batches()

    found = open_rows.select(F.xxhash64("trip", "a.n").alias("stretch"), "trip.deviceId", "r.*", *(
        F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("a", "b") for c in ("lat", "lon")))
    settled = (found.repartition("stretch").sortWithinPartitions("stretch", "n")
               .mapInArrow(settle, "deviceId string, timestamp timestamp, id string, location string"))
    for points in kept:
        settled = settled.unionByName(points.select("trip.deviceId", *(f"r.{c}" for c in READING_ORDER)))
    return settled.select("deviceId", "timestamp", "id", "location")

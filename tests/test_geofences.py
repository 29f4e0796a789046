"""Zone visits against a plain walk through the readings."""

import json
import random

from pyspark.sql import functions as F

from fleetlake.feeds import FEED_SCHEMAS
from fleetlake.operators.geofences import covering_cells, fence_table, geofence_visits
from fleetlake.plans import analytics
from fleetlake.sources.lake import read_table


def contains(corners, lat, lon):
    inside = False
    for (a, b), (c, d) in zip(corners, corners[1:] + corners[:1]):
        if (a > lat) != (c > lat) and lon < b + (d - b) * (lat - a) / (c - a):
            inside = not inside
    return inside


def expected_visits(rows, fences):
    tracks = {}
    for r in {tuple(r): r for r in rows}.values():
        try:
            lat, lon = json.loads(r.location)
        except (TypeError, ValueError):
            continue
        if r.deviceId is not None and r.timestamp is not None:
            tracks.setdefault(r.deviceId, []).append((r.timestamp, r.id is not None, r.id or "", r.location, lat, lon))
    visits = []
    for device, track in tracks.items():
        track.sort()
        for name, corners in fences.items():
            entered, n = None, 0
            for at, *_, lat, lon in track:
                if contains(corners, lat, lon):
                    entered, n = entered or at, n + 1
                elif n:
                    visits.append((name, device, entered, at, n))
                    entered, n = None, 0
            if n:
                visits.append((name, device, entered, None, n))
    return sorted(visits, key=str)


def test_visits_equal_a_plain_walk(spark, sf001):
    rows = read_table(spark, sf001, "vehicle_data").collect()
    found = analytics.geofence_visits(spark, sf001)
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected_visits(rows, analytics.DEFAULT_FENCES)


def test_concave_and_overlapping_zones(spark):
    # Made-up zones, one shaped like a comb, and a vehicle that jumps about.
    comb = [(0.0, 0.0), (0.0, 1.0), (0.9, 0.9), (0.1, 0.7), (0.95, 0.55), (0.1, 0.4), (1.0, 0.0)]
    fences, rng = {"comb": comb, "box": [(0.3, 0.3), (0.3, 0.8), (0.6, 0.8), (0.6, 0.3)]}, random.Random(3)
    rows = spark.range(600).select(
        F.col("id").cast("string").alias("id"), F.concat(F.lit("d"), F.col("id") % 3).alias("deviceId"),
        F.timestamp_seconds(F.col("id") * 70).alias("timestamp"),
        F.element_at(F.array(*(F.lit(json.dumps([rng.uniform(-0.1, 1.1), rng.uniform(-0.1, 1.1)])) for _ in range(600))),
                     (F.col("id") + 1).cast("int")).alias("location"))
    rows = rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in FEED_SCHEMAS["vehicle_data"] if f.name not in rows.columns})
    found = geofence_visits(rows, fence_table(spark, fences), cells_per_degree=20)
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected_visits(rows.collect(), fences)
    cells = covering_cells(fence_table(spark, fences), 20).select(F.explode("zones").alias("z")).collect()
    assert {r.z.edges is None for r in cells} == {True, False}

"""Camera reports on small hand-built rows, checked against plain pairing in Python."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

from fleetlake.operators.cameras import camera_speed_profile, heavy_hitter_cameras, incident_nearest_camera

T0 = datetime(2024, 3, 1, 8, 0, 0)
T1 = datetime(2024, 3, 1, 8, 0, 0, 500)   # half a millisecond later: a different tick
T2 = datetime(2024, 3, 1, 9, 0, 0)

# Made up for the test: (deviceId, timestamp, cameraId); the repeated row is a re-delivered sighting.
SIGHTINGS = [
    ("d1", T0, "cam-1"), ("d1", T0, "cam-1"), ("d1", T1, "cam-2"), ("d2", T0, "cam-1"),
    ("d2", T2, None), ("d3", T2, "cam-3"), (None, T0, "cam-1"), ("d1", None, "cam-1"),
]
# Made up for the test: (deviceId, timestamp, speed); -1 is a sensor fault, null a missing value.
READINGS = [
    ("d1", T0, 40), ("d1", T0, 60), ("d1", T1, -1), ("d2", T0, 30), ("d2", T2, 55),
    ("d2", T2, None), ("d3", T1, 70), (None, T0, 99), ("d1", None, 80),
]


def _frames(spark):
    traffic = spark.createDataFrame(SIGHTINGS, "deviceId string, timestamp timestamp, cameraId string")
    vehicle = spark.createDataFrame(READINGS, "deviceId string, timestamp timestamp, speed int")
    return traffic.repartition(3), vehicle.repartition(2)


def _brute_force():
    speeds = defaultdict(list)
    for cam_dev, cam_ts, cam in SIGHTINGS:
        for dev, ts, speed in READINGS:
            if None in (cam_dev, cam_ts, dev, ts, speed) or speed < 0:
                continue
            if (cam_dev, cam_ts) == (dev, ts):
                speeds[cam].append(speed)
    return {cam: (len(s), sum(s) / len(s), max(s)) for cam, s in speeds.items()}


def test_camera_speed_profile_matches_pairing(spark):
    traffic, vehicle = _frames(spark)
    out = {r.cameraId: (r.pairs, r.avg_speed, r.max_speed)
           for r in camera_speed_profile(traffic, vehicle).collect()}
    assert out == _brute_force()
    # cam-1: the repeated d1 sighting pairs twice with both d1 readings, d2 once.
    assert out["cam-1"] == (5, (40 + 60 + 40 + 60 + 30) / 5, 60)
    assert "cam-2" not in out and "cam-3" not in out


def test_heavy_hitters_use_the_non_null_total(spark):
    traffic, _ = _frames(spark)
    # 7 sightings have a camera; cam-1 holds 5 of them, cam-2 and cam-3 one each.
    out = {r.cameraId: r.sightings_estimate
           for r in heavy_hitter_cameras(traffic, share=0.5).collect()}
    assert out == {"cam-1": 5.0}


def _metres(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    return 2 * 6371000 * math.asin(math.sqrt(
        math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))


def test_nearest_camera_against_all_pairs(spark):
    """Made-up reports and sightings around a city, the date line and near a pole, some at one spot."""
    rng = random.Random(4)

    def rows(n):
        for i in range(n):
            lat, lon = rng.choice([(32.7, -117.1), (10.0, 179.999), (89.99, 0.0)])
            lat, lon = lat + rng.randrange(4) * 0.0021, lon + rng.randrange(4) * 0.0017
            yield i, (lat, lon - 360 if lon > 180 else lon), T0 + timedelta(seconds=rng.randrange(0, 2400, 20))

    reports, sightings = list(rows(150)), list(rows(60))
    emergency = spark.createDataFrame(
        [(str(i), "i", f"[{a},{b}]", t) for i, (a, b), t in reports] + [("x", "i", None, T0), ("y", "i", "[1,2]", None), ("z", "i", "[1,2]", T0)],
        "id string, incidentId string, location string, timestamp timestamp")
    traffic = spark.createDataFrame([(f"cam-{i % 7}", f"[{a},{b}]", t) for i, (a, b), t in sightings] + [(None, "[1,2]", T0)],
                                    "cameraId string, location string, timestamp timestamp")
    found = {r.id: r for r in incident_nearest_camera(emergency, traffic).collect()}
    assert len(found) == 151 and found["z"].cameraId is None
    at_spot = nearby = 0
    for i, here, t in reports:
        near = [(round(_metres(here, there), 7), abs(s - t), s, f"cam-{k % 7}") for k, there, s in sightings
                if abs(s - t) <= timedelta(seconds=300) and _metres(here, there) <= 500]
        row = found[str(i)]
        if not near:
            assert row.cameraId is None and row.distance_m is None
            continue
        assert math.isclose(row.distance_m, min(near)[0], abs_tol=1e-4)
        if min(near)[0] == 0:
            assert (row.sighting_timestamp, row.cameraId) == min(near)[2:]
        at_spot, nearby = at_spot + (min(near)[0] == 0), nearby + (min(near)[0] > 0)
    assert at_spot > 5 and nearby > 5


def test_nearest_camera_with_repeated_and_missing_rows(spark):
    """Made-up reports: one comes twice, one has no ids, and one sighting is 111 m and a minute away."""
    rows = [("r", "i", "[10.0,20.0]", T0)] * 2 + [(None, None, "[10.0,20.0]", T0), ("far", "i", "[11.0,20.0]", T0)]
    emergency = spark.createDataFrame(rows, "id string, incidentId string, location string, timestamp timestamp")
    seen = T0 + timedelta(minutes=1)
    traffic = spark.createDataFrame([("cam", "[10.001,20.0]", seen)] * 2 + [(None, "[10.0,20.0]", T0), ("cam", None, T0)],
                                    "cameraId string, location string, timestamp timestamp")
    found = incident_nearest_camera(emergency, traffic).collect()
    assert sorted((r.id or "", r.cameraId, r.sighting_timestamp, r.distance_m and round(r.distance_m)) for r in found) == [
        ("", "cam", seen, 111), ("far", None, None, None), ("r", "cam", seen, 111), ("r", "cam", seen, 111)]
    assert {r.cameraId for r in incident_nearest_camera(emergency, traffic.limit(0)).collect()} == {None}
    assert incident_nearest_camera(emergency.limit(0), traffic).count() == 0

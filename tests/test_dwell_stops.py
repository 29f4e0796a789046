"""Dwell stops on small hand-built tracks, checked against a plain scan in Python."""

import math
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from fleetlake.operators.devices import device_dwell_stops

T0 = datetime(2024, 3, 1, 8, 0, 30)


def _loc(lat, lon):
    return f"[{lat!r},{lon!r}]"


def _track():
    """(id, deviceId, timestamp, location, speed) rows of a drive with three halts, made up
    for the test, including deliberately broken location text."""
    rows, t, lat, lon, n = [], T0, 33.0, -117.0, 0

    def add(dt_s, dlat, dlon, device="d1", location=None, speed=30):
        nonlocal t, lat, lon, n
        t, lat, lon, n = t + timedelta(seconds=dt_s), lat + dlat, lon + dlon, n + 1
        rows.append((f"r{n:03d}", device, t, location or _loc(lat, lon), speed))

    for _ in range(4):                   # driving: about 550 m per step
        add(45, 0.005, 0.0)
    for i in range(15):                  # 15-minute halt from the arrival, 10-15 m steps, crossing minutes
        add(60, 0.0001 * (-1) ** i, 0.00005)
    rows.append(rows[-1])                # a re-delivered copy of the last halt reading
    add(30, 0.0, 0.0, location="[1.0]")  # unusable locations are skipped, not run breaks
    add(5, 0.0, 0.0, location="not json")
    for _ in range(3):
        add(40, 0.006, 0.0)
    for _ in range(5):                   # a 5-minute halt: too short
        add(60, 0.0, 0.0)
    add(40, 0.01, 0.0)
    for _ in range(10):                  # exactly 10 minutes: counts
        add(60, 0.00002, 0.0)
    add(40, 0.01, 0.0)
    rows.append(("x1", "d2", T0, _loc(10.0, 10.0), 5))    # one reading: no stop
    rows.append(("x2", None, T0, _loc(33.0, -117.0), 5))  # no device: ignored
    rows.append(("x3", "d1", None, _loc(33.0, -117.0), 5))  # no time: ignored
    return rows


def _haversine_km(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = math.radians(b[0] - a[0]), math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def _brute_force(rows, radius_km=0.1, min_seconds=600):
    by_device = defaultdict(set)
    for r in rows:
        if r[1] is None or r[2] is None or not r[3].startswith("[") or r[3].count(",") != 1:
            continue
        by_device[r[1]].add(r)
    stops = []
    for device, readings in by_device.items():
        ordered = sorted(readings, key=lambda r: (r[2], r[0], r[3]))
        runs, prev = [], None
        for r in ordered:
            pos = tuple(float(x) for x in r[3].strip("[]").split(","))
            if prev is None or _haversine_km(prev, pos) > radius_km:
                runs.append([])
            runs[-1].append((r[2], pos))
            prev = pos
        for run in runs:
            seconds = (run[-1][0] - run[0][0]).total_seconds()
            if seconds >= min_seconds:
                stops.append((device, run[0][0], run[-1][0], seconds, len(run),
                              sum(p[0] for _, p in run) / len(run), sum(p[1] for _, p in run) / len(run)))
    return sorted(stops)


@pytest.mark.parametrize("parts", [1, 7])
def test_dwell_stops_match_a_plain_scan(spark, parts):
    rows = _track()
    df = spark.createDataFrame(
        rows, "id string, deviceId string, timestamp timestamp, location string, speed int").repartition(parts)
    got = sorted(tuple(r) for r in device_dwell_stops(df).collect())
    want = _brute_force(rows)
    assert [g[:5] for g in got] == [w[:5] for w in want]
    for g, w in zip(got, want):
        assert g[5] == pytest.approx(w[5], abs=1e-9) and g[6] == pytest.approx(w[6], abs=1e-9)
    # The 15-minute halt (16 readings, the copy once) and the 10-minute one; not the 5-minute one.
    assert [(g[3], g[4]) for g in got] == [(900.0, 16), (600.0, 11)]

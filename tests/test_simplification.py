"""Simplified tracks against the rule applied to each trip by itself."""

import math

import pytest

from fleetlake.operators.devices import trip_readings
from fleetlake.operators.simplification import simplified_tracks
from fleetlake.sources.lake import read_table


def away(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    length = dx * dx + dy * dy
    t = max(0.0, min(1.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / length)) if length else 0.0
    return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


@pytest.mark.parametrize("max_readings", [100_000, 20])
def test_kept_points_follow_the_rule(spark, sf0001, max_readings):
    vehicle, trips = read_table(spark, sf0001, "vehicle_data"), {}
    for r in trip_readings(vehicle).collect():
        key = (r.timestamp, r.id is not None, r.id or "", r.location)
        trips.setdefault((r.deviceId, r._run), []).append((key, (r.pos.lat, r.pos.lon)))
    expected = []
    for (device, _), rows in trips.items():
        rows.sort()
        kept = {0, len(rows) - 1}
        while True:
            order, new = sorted(kept), set()
            for a, b in zip(order, order[1:]):
                far = max(range(a + 1, b), key=lambda i: (away(rows[i][1], rows[a][1], rows[b][1]), -i), default=None)
                if far is not None and away(rows[far][1], rows[a][1], rows[b][1]) > 0.0005:
                    new.add(far)
            if not new:
                break
            kept |= new
        expected += [(device, *rows[i][0]) for i in kept]
    found = [(r.deviceId, r.timestamp, r.id is not None, r.id or "", r.location) for r in simplified_tracks(vehicle, max_readings=max_readings).collect()]
    assert sorted(found) == sorted(expected) and len(found) < sum(map(len, trips.values()))

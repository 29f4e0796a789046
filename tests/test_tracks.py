"""Trip rebuilding: arrival edge cases on made-up trips, and route waypoints."""

import datetime as dt

from fleetlake.operators import tracks

JOURNEY = "journey_id bigint, deviceId string, start_time timestamp, origin_lat double, origin_lon double, dest_lat double, dest_lon double, n_steps int"
STEP = "journey_id bigint, seq int, gap_s int, dlat double, dlon double"
T0 = dt.datetime(2024, 3, 1)


def _kept(spark, trips, steps):
    j = spark.createDataFrame(trips, JOURNEY)
    s = spark.createDataFrame(steps, STEP)
    return sorted((r.journey_id, r.seq) for r in tracks.trip_until_arrival(j, s).collect())


def test_arrival_edge_cases(spark):
    # Made-up trips from (0, 0) towards (1, -1) (north-west), one case each.
    trips = [(i, "dev", T0, 0.0, 0.0, 1.0, -1.0, 4) for i in range(1, 6)]
    trips.append((6, "dev", T0, 0.0, 0.0, None, None, 4))
    steps = [
        (1, 1, 30, 1.0, 0.0), (1, 2, 30, 0.0, 0.0),          # meets the latitude bound only: kept
        (2, 1, 30, 0.5, -0.5), (2, 2, 30, 0.5, -0.5), (2, 3, 30, 0.0, 0.0),  # lands on both: dropped from 2
        (3, 1, 30, 2.0, -2.0), (3, 2, 30, -2.0, 2.0),        # arrives at once then leaves: nothing kept
        (4, 1, 30, 0.1, -0.1), (4, 1, 30, 0.1, -0.1), (4, 2, None, None, None),  # repeats once, nulls 0
        (5, 1, 30, 0.0, 0.0),
        (6, 1, 30, 5.0, -5.0),                               # no destination: never arrives
        (7, 1, 30, 0.0, 0.0),                                # no trip row: ignored
    ]
    assert _kept(spark, trips, steps) == [(1, 1), (1, 2), (2, 1), (4, 1), (4, 2), (5, 1), (6, 1)]


def test_times_and_positions(spark):
    j = spark.createDataFrame([(1, "dev", T0, 10.0, 20.0, None, None, None)], JOURNEY)
    s = spark.createDataFrame([(1, 2, 60, 0.5, None), (1, 1, 30, 1.0, 1.0), (1, 3, None, None, -1.0)], STEP)
    rows = sorted(tracks.rebuilt_steps(j, s).select("seq", "timestamp", "lat", "lon").collect())
    assert [(r.seq, r.timestamp, r.lat, r.lon) for r in rows] == [
        (1, T0 + dt.timedelta(seconds=30), 11.0, 21.0),
        (2, T0 + dt.timedelta(seconds=90), 11.5, 21.0),
        (3, T0 + dt.timedelta(seconds=90), 11.5, 20.0)]


def test_waypoints_end_at_destination(spark):
    j = spark.createDataFrame([(1, "d", T0, 0.0, 0.0, 2.0, -4.0, None), (2, "d", T0, 0.0, 0.0, 1.0, 1.0, 4),
                               (3, "d", T0, 0.0, 0.0, None, 1.0, 4), (4, "d", T0, 0.0, 0.0, 1.0, 1.0, 0)], JOURNEY)
    w = tracks.route_waypoints(j)
    assert w.where("journey_id = 1").count() == 250 and w.where("journey_id = 2").count() == 4
    assert w.where("journey_id in (3, 4)").count() == 0
    last = w.where("journey_id = 1 and step = 250").first()
    assert (last.lat, last.lon) == (2.0, -4.0)

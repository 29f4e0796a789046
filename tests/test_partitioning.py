"""Results do not depend on how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import devices, maintenance, ticks, tracks, weather
from fleetlake.sources.lake import read_feeds, read_table

OPERATORS = {
    "device_track_distance": lambda f, t: devices.device_track_distance(f["vehicle_data"]),
    "heading_from_positions": lambda f, t: devices.heading_from_positions(f["vehicle_data"]),
    "device_sessions": lambda f, t: devices.device_sessions(f["vehicle_data"]),
    "device_dwell_stops": lambda f, t: devices.device_dwell_stops(f["vehicle_data"]),
    "weather_asof_vehicle": lambda f, t: weather.weather_asof_vehicle(f["vehicle_data"], f["weather_data"]),
    "tick_reassembly": lambda f, t: ticks.tick_reassembly(f),
    "partial_ticks": lambda f, t: ticks.partial_ticks(f),
    "dedupe_by_id": lambda f, t: maintenance.dedupe_by_id(f["vehicle_data"]),
    "trip_until_arrival": lambda f, t: tracks.trip_until_arrival(*t),
}


def _spread(df, how):
    if how == "one":
        return df.coalesce(1)
    return df.repartition(17, F.rand(7))


def _rounded(df):
    """Doubles to 9 places: sums of floats may differ in the last places with the order."""
    return df.select(*[F.round(f.name, 9).alias(f.name) if f.dataType.simpleString() == "double"
                       else F.col(f.name) for f in df.schema.fields])


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_same_result_for_any_partitioning(spark, name):
    from tests.conftest import data_root

    folder = str(data_root() / "odd")
    feeds = read_feeds(spark, folder)
    trips = (read_table(spark, folder, "journeys"), read_table(spark, folder, "journey_steps"))
    base = OPERATORS[name](feeds, trips)
    for how in ("one", "many"):
        spread_feeds = {k: _spread(v, how) for k, v in feeds.items()}
        spread_trips = tuple(_spread(x, how) for x in trips)
        other = OPERATORS[name](spread_feeds, spread_trips)
        base_r, other_r = _rounded(base), _rounded(other)
        assert base_r.count() == other_r.count()
        assert base_r.exceptAll(other_r).count() == 0

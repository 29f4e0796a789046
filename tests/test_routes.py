"""Similar routes against a comparison of all trips."""

from itertools import combinations

from fleetlake.operators.routes import similar_sets, trip_routes
from fleetlake.plans import analytics
from fleetlake.sources.lake import read_table
from tests.conftest import data_root


def test_pairs_equal_those_of_all_trips(spark):
    folder = str(data_root() / "sf0.1")
    trips = {(r.trip.deviceId, r.trip.start): {tuple(c) for c in r.route} for r in trip_routes(read_table(spark, folder, "vehicle_data")).collect()}
    expected = {(*a, *b): len(trips[a] & trips[b]) / len(trips[a] | trips[b]) for a, b in combinations(sorted(trips), 2)}
    found = analytics.similar_routes(spark, folder).collect()
    assert found and len(found) == len({tuple(r)[:4] for r in found})
    assert {tuple(r)[:4]: r.similarity for r in found} == {k: v for k, v in expected.items() if v >= 0.5}


def test_sets_that_only_share_busy_cells_are_not_paired(spark):
    busy = [1, 2, 3]
    sets = [[*busy, 10 * i, 10 * i + 1, 10 * i + 2, 10 * i + 3] for i in range(1, 30)] + [[*busy, 10, 11, 12, 99]]
    found = similar_sets(spark.createDataFrame([(sorted(s),) for s in sets], "route array<int>"), 0.5).collect()
    assert [(sorted([r.a, r.b]), r.similarity) for r in found] == [([[*busy, 10, 11, 12, 13], [*busy, 10, 11, 12, 99]], 0.75)]

"""Every query that has reference SQL returns the same multiset of rows as that SQL."""

import pytest

from fleetlake.plans import analytics, maintenance, streams, tracks
from fleetlake.plans.reference import reference_names, reference_sql
from tests.compare import assert_same, duckdb_rows, spark_rows

MODULES = (analytics, tracks, streams, maintenance)
JOBS = {name: next(getattr(m, name) for m in MODULES if hasattr(m, name)) for name in reference_names()}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, scale):
    from tests.conftest import data_root

    data_dir = str(data_root() / scale)
    result = spark_rows(JOBS[name](spark, data_dir))
    expected = duckdb_rows(data_dir, reference_sql(name))
    assert_same(result, expected, rel=1e-9, abs_tol=1e-6)

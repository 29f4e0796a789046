"""Physical plans keep the shapes that let the jobs scale.

Plans are taken with automatic broadcasts and adaptive execution off, as they would be
planned for tables far larger than any broadcast threshold.
"""

import re
from contextlib import contextmanager

import pytest

from fleetlake.operators.routes import trip_routes
from fleetlake.plans import analytics, tracks
from fleetlake.sources.lake import read_table

AT_SCALE = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}

# Every batch job of the analytics and trip modules: functions of (spark, data_dir).
BATCH_JOBS = [getattr(m, name) for m in (analytics, tracks) for name in sorted(vars(m))
              if not name.startswith("_") and callable(getattr(m, name))
              and getattr(getattr(m, name), "__module__", "") == m.__name__]


@contextmanager
def _conf(spark, values):
    old = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _plan(spark, job, folder):
    with _conf(spark, AT_SCALE):
        return job(spark, folder)._jdf.queryExecution().executedPlan().toString()


def _reads(plan, table):
    return len(re.findall(rf"FileScan parquet \[[^\]]*\][^\n]*/{table}\.parquet\]", plan))


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_pair_producing_joins(spark, sf0001, job):
    plan = _plan(spark, job, sf0001)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_sessions_read_the_readings_once(spark, sf0001):
    assert _reads(_plan(spark, analytics.device_sessions, sf0001), "vehicle_data") == 1


def test_trip_rebuild_reads_and_shuffles_the_step_log_once(spark, sf0001):
    plan = _plan(spark, tracks.event_time_from_gaps, sf0001)
    assert _reads(plan, "journey_steps") == 1
    assert "ReusedExchange" in plan
    # The step rows are never shuffled by trip alone.
    assert not re.search(r"Exchange hashpartitioning\(journey_id#\d+L, \d+\), REPARTITION_BY_COL", plan)


def test_fleet_totals_are_scalar_subqueries(spark, sf0001):
    plan = _plan(spark, analytics.approx_top_cameras, sf0001)
    assert "Subquery" in plan and "Join" not in plan


def test_speed_ranking_shuffles_only_the_fastest_readings(spark, sf0001):
    plan = _plan(spark, analytics.speed_rank_within_type, sf0001)
    assert _reads(plan, "gps_data") == 1 and plan.count("Exchange") == 1
    # Ranks are limited before the shuffle (further down in the plan) and after it.
    assert plan.rindex("WindowGroupLimit") > plan.index("Exchange")


@pytest.mark.parametrize("job", [analytics.vehicle_gps_speed_gap, analytics.speed_by_weather_condition],
                         ids=lambda j: j.__name__)
def test_ticks_are_shuffled_once_for_counts_and_join(spark, sf0001, job):
    # One shuffle for each side and one for the result's groups.
    assert _plan(spark, job, sf0001).count("Exchange") == 3


def test_nearest_camera_shuffles_reports_and_sightings_once_for_each_spot(spark, sf0001):
    plan = _plan(spark, analytics.incident_nearest_camera, sf0001)
    # The other time, sightings are read for the search around spots, reports for the result.
    assert _reads(plan, "traffic_data") == _reads(plan, "emergency_data") == 2

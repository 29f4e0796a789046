"""Approximate reports stay within their stated bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from fleetlake.plans import analytics
from fleetlake.sources.lake import read_table


def test_distinct_devices_within_five_percent(spark, sf001):
    got = {r.day: r for r in analytics.approx_distinct_devices_per_day(spark, sf001).collect()}
    exact = (read_table(spark, sf001, "vehicle_data").where("timestamp is not null")
             .groupBy(F.to_date("timestamp").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("deviceId").alias("d")).collect())
    assert len(got) == len(exact)
    for r in exact:
        assert got[r.day].readings == r.n
        assert abs(got[r.day].devices_estimate - r.d) <= 0.05 * r.d


def test_speed_quantile_ranks(spark, sf001):
    rows = read_table(spark, sf001, "gps_data").where("speed is not null").select("vehicle_type", "speed").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.vehicle_type, []).append(r.speed)
    for r in analytics.approx_speed_quantiles_by_type(spark, sf001).collect():
        values = sorted(groups[r.vehicle_type])
        n = len(values)
        assert r.readings == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ok = [i + 1 for i, v in enumerate(values) if v == got]
            assert ok and min(abs(i - target) for i in ok) <= 0.01 * n + 1e-9


def test_heavy_hitter_cameras(spark, sf001):
    counts = {r.cameraId: r[1] for r in read_table(spark, sf001, "traffic_data")
              .where("cameraId is not null").groupBy("cameraId").count().collect()}
    total = sum(counts.values())
    got = {r.cameraId: r.sightings_estimate for r in analytics.approx_top_cameras(spark, sf001).collect()}
    for cam, n in counts.items():
        if n >= 0.01 * total:
            assert cam in got and abs(got[cam] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert cam not in got


def test_hotspot_clusters_cover_active_positions(spark, sf001):
    clusters = analytics.incident_hotspot_clusters(spark, sf001).collect()
    from fleetlake.functions.geo import position
    active = (read_table(spark, sf001, "emergency_data").where(F.col("status") == "Active")
              .where(position("location").isNotNull()).count())
    assert sum(c.members for c in clusters) == active
    assert 1 <= len(clusters) <= 8
    assert all(-90 <= c.centre_lat <= 90 and c.radius_km >= 0 for c in clusters)

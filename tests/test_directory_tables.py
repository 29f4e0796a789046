"""Tables stored as directories of files, and positions that are missing."""

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import devices, incidents, messages
from fleetlake.plans import analytics, maintenance, streams
from fleetlake.session import new_work_dir

TABLES = ["vehicle_data", "gps_data", "traffic_data", "weather_data", "emergency_data", "feed_messages"]


@pytest.fixture(scope="module")
def as_directories(spark, sf0001):
    folder = new_work_dir(spark, "directories")
    for name in TABLES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    
    streams.stream_speed_tumbling_windows, streams.stream_incident_sliding_counts,
    streams.stream_active_incident_state, streams.stream_device_session_windows, streams.stream_weather_traffic_join])
def test_streams_read_directories_like_files(spark, sf0001, as_directories, job):
    one, many = job(spark, sf0001).collect(), job(spark, as_directories).collect()
    assert one and sorted(map(str, one)) == sorted(map(str, many))


def test_deduplication_and_late_rows_read_directories(spark, sf0001, as_directories):
    ids = {r.id for r in streams.stream_dedupe_by_id(spark, as_directories).collect()}
    assert ids == {r.id for r in analytics.read_table(spark, sf0001, "gps_data").where("id is not null").collect()}
    streams.stream_late_rows_dropped(spark, as_directories).collect()


def test_first_reading_has_no_step(spark):
    rows = [("a", "d", "2024-03-01 00:00:00", "[0,0]"), ("b", "d", "2024-03-01 00:20:00", "[0,1]"),
            ("c", "alone", "2024-03-01 00:00:00", "[5,5]")]
    vehicle = spark.createDataFrame(rows, "id string, deviceId string, t string, location string").select(
        "id", "deviceId", F.col("t").cast("timestamp").alias("timestamp"), "location")
    assert {r.id: r.step_km and round(r.step_km, 1) for r in devices.heading_from_positions(vehicle).collect()} == {
        "a": None, "b": 111.2, "c": None}
    assert {r.deviceId: round(r.distance_km, 1) for r in devices.device_track_distance(vehicle).collect()} == {
        "d": 111.2, "alone": 0.0}
    assert {r.deviceId: r.jumps for r in devices.shared_device_ids(vehicle).collect()} == {"d": 1, "alone": 0}


def test_not_a_number_is_a_valid_value(spark):
    text = '{"id":"x","deviceId":"d","timestamp":"2024-03-01T00:00:00","AQI":NaN,"odd":1}'
    rows = spark.createDataFrame([("weather_data", text)], "topic string, value string").withColumn(
        "value", F.col("value").cast("binary"))
    assert messages.classify_messages(rows).head().reason is None
    assert ("odd", "unknown") in {(r.field, r.kind) for r in messages.payload_schema_drift(rows).collect()}


def test_updates_outlive_registration(spark, sf0001):
    updated = maintenance.upsert_feed_by_id(spark, sf0001).count()
    report = {r.table_name: r.rows for r in maintenance.lake_catalog_register(spark, sf0001).collect()}
    assert report["emergency_data"] == updated == maintenance.upsert_feed_by_id(spark, sf0001).count()


def test_hotspots_far_from_the_meridian(spark):
    rows = [(f"[{lat + i * 0.001},{-117.0 + i * 0.001}]", "Active") for lat in (32.0, 33.0, 34.0) for i in range(20)]
    found = incidents.incident_hotspot_clusters(spark.createDataFrame(rows, "location string, status string"), k=3)
    assert sorted((round(r.centre_lat), r.members) for r in found.collect()) == [(32, 20), (33, 20), (34, 20)]

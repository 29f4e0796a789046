"""Table maintenance: upserts, incident-state merges, compaction, partitioning, quarantine, catalog."""

import json

import pytest
from pyspark.sql import functions as F

from fleetlake.feeds import FEED_NAMES, FEED_SCHEMAS
from fleetlake.functions.codec import decode_messages
from fleetlake.operators import incidents
from fleetlake.plans import maintenance
from fleetlake.session import join_path, new_work_dir
from fleetlake.sources import catalog, tables
from fleetlake.sources.lake import read_table, table_path


def _incoming(spark, folder):
    b = read_table(spark, folder, "feed_messages").where(F.col("topic") == "emergency_data")
    return decode_messages(b.select(F.col("timestamp").alias("broker"), "offset", "value"),
                           FEED_SCHEMAS["emergency_data"], keep=("broker", "offset"))


def test_upsert_brute_force(spark, sf001):
    got = {r.id: r.asDict() for r in maintenance.upsert_feed_by_id(spark, sf001).collect()}
    stored = read_table(spark, sf001, "emergency_data").where("id is not null").collect()
    incoming = _incoming(spark, sf001).where("id is not null").collect()
    want = {}
    for r in stored:
        d = r.asDict()
        cur = want.get(d["id"])
        key = lambda x: (x["timestamp"] is not None, x["timestamp"] or 0)
        if cur is None or key(d) > key(cur):
            want[d["id"]] = d
    latest = {}
    for r in incoming:
        if r.id not in latest or (r.broker, r.offset) > (latest[r.id].broker, latest[r.id].offset):
            latest[r.id] = r
    for i, r in latest.items():
        want[i] = {k: r[k] for k in FEED_SCHEMAS["emergency_data"].fieldNames()}
    assert set(got) == set(want)
    for i in latest:
        assert got[i] == want[i]
    assert all(got[i]["timestamp"] == want[i]["timestamp"] for i in want)


def test_merge_incident_status_equals_state_over_both(spark, sf001):
    got = maintenance.merge_incident_status(spark, sf001)
    both = read_table(spark, sf001, "emergency_data").unionByName(
        _incoming(spark, sf001).drop("broker", "offset"))
    want = incidents.incident_latest_status(both)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_merge_rerun_changes_nothing(spark, sf0001):
    work = new_work_dir(spark, "merge-rerun")
    root = join_path(work, "versions")
    first = tables.new_version_dir(root)
    incidents.incident_state_parts(read_table(spark, sf0001, "emergency_data")).write.parquet(join_path(first, "state"))
    spark.createDataFrame([], "topic string, partition int, offset bigint").write.parquet(join_path(first, "applied"))
    backlog = read_table(spark, sf0001, "feed_messages").where(F.col("topic") == "emergency_data")
    once = maintenance.fold_incident_messages(spark, first, backlog, root)
    twice = maintenance.fold_incident_messages(spark, once, backlog, root)
    a = spark.read.parquet(join_path(once, "state"))
    b = spark.read.parquet(join_path(twice, "state"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_compaction_keeps_rows_and_reduces_files(spark, sf001):
    work = new_work_dir(spark, "compact-test")
    source = join_path(work, "small")
    rows = read_table(spark, sf001, "vehicle_data")
    rows.repartition(40).write.parquet(source)
    name = catalog.register_table(spark, "vehicle_data", source)
    before = tables.data_file_count(spark, name)
    tables.compact(spark, name, join_path(work, "versions"))
    after = tables.data_file_count(spark, name)
    assert before == 40 and after == 1
    got = spark.table(name)
    assert got.count() == rows.count() and got.exceptAll(rows).count() == 0
    assert got.schema == rows.schema


def test_compaction_of_rows_that_compress_well_keeps_to_the_file_size(spark):
    work = new_work_dir(spark, "compact-size")
    source = join_path(work, "small")
    # Made-up readings of vehicles that stand still.
    rows = spark.range(0, 400_000, 1, 8).select(
        F.format_string("dev-%07d", F.expr("id div 5000")).alias("deviceId"),
        F.format_string("[33.1,-117.%05d]", F.expr("id div 100")).alias("location"))
    rows.write.parquet(source)
    name = catalog.register_table(spark, "calm_fleet", source)

    def sizes():
        files = spark.table(name).select("_metadata.file_path", "_metadata.file_size").distinct().collect()
        return [r.file_size for r in files]

    target = int(sum(sizes()) * 0.6)
    tables.compact(spark, name, join_path(work, "versions"), target)
    assert len(sizes()) == 2 and max(sizes()) <= target
    got = spark.table(name)
    assert got.count() == 400_000 and got.exceptAll(rows).isEmpty()


def test_partitioned_landing_law(spark, sf001):
    report = maintenance.partitioned_landing_by_date(spark, sf001)
    sums = {r.feed: r[1] for r in report.groupBy("feed").agg(F.sum("rows")).collect()}
    for feed in FEED_NAMES:
        assert sums[feed] == read_table(spark, sf001, feed).count()
    nulls = report.where(F.col("event_date").isNull()).count()
    assert nulls == sum(1 for f in FEED_NAMES if read_table(spark, sf001, f).where("timestamp is null").count())


def test_quarantine_law_and_reasons(spark, sf001):
    quarantine = maintenance.decode_with_quarantine(spark, sf001)
    backlog = read_table(spark, sf001, "feed_messages")
    per_topic = {r.topic: r[1] for r in backlog.groupBy("topic").count().collect()}
    bad = {r.topic: r[1] for r in quarantine.groupBy("topic").count().collect()}
    assert quarantine.select("topic", "partition", "offset").distinct().count() == quarantine.count()
    assert all(bad.get(t, 0) <= n for t, n in per_topic.items())
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {
        "no_value", "not_object", "bad_field", "missing_key"}


def test_quarantine_reason_cases(spark):
    from fleetlake.operators.messages import classify_messages

    # Made-up messages, one per case.
    cases = [
        (None, "no_value"), ("", "no_value"), ("[1]", "not_object"), ('{"id":"a"', "not_object"),
        ('{"id":"a","deviceId":"d","timestamp":"2024-01-01T00:00:00","speed":"7"}', "bad_field"),
        ('{"id":"a","deviceId":"d","timestamp":"soon"}', "bad_field"),
        ('{"id":"a","deviceId":"d","timestamp":"2024-01-01T00:00:00","speed":null,"vehicle_type":5}', None),
        ('{"ID":"a","deviceId":"d","timestamp":"2024-01-01T00:00:00"}', "missing_key"),
        ('{"id":"a","deviceId":"d","timestamp":"2024-01-01T00:00:00","extra":1}', None),
        ("{}", "missing_key"),
    ]
    df = spark.createDataFrame([("gps_data", i, i, v) for i, (v, _) in enumerate(cases)],
                               "topic string, partition int, offset bigint, value string").withColumn(
        "value", F.col("value").cast("binary"))
    got = {r.offset: r.reason for r in classify_messages(df).collect()}
    assert [got[i] for i in range(len(cases))] == [r for _, r in cases]


def test_catalog_register_and_refresh(spark, sf0001):
    report = {r.table_name: r for r in maintenance.lake_catalog_register(spark, sf0001).collect()}
    assert set(report) == set(FEED_NAMES)
    assert report["gps_data"].rows == read_table(spark, sf0001, "gps_data").count()
    # A registered directory sees appended files after a refresh.
    work = new_work_dir(spark, "catalog")
    path = join_path(work, "gps_data")
    read_table(spark, sf0001, "gps_data").limit(10).write.parquet(path)
    name = catalog.register_table(spark, "gps_data", path)
    assert spark.table(name).count() == 10
    read_table(spark, sf0001, "gps_data").limit(5).write.mode("append").parquet(path)
    catalog.refresh(spark, [name])
    assert spark.table(name).count() == 15
    assert maintenance.lake_sql_scan(spark, sf0001).count() == 5

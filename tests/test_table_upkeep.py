"""Tables that are rewritten while landing goes on, and erasure of a device's rows."""

import pyarrow.dataset as ds
from pyspark.sql import functions as F

from fleetlake.feeds import FEED_NAMES
from fleetlake.plans import maintenance
from fleetlake.session import join_path, new_work_dir
from fleetlake.sources import catalog, fs, tables
from fleetlake.sources.lake import read_table


def test_rows_landed_after_a_rewrite_are_visible_by_name(spark, sf0001):
    work = new_work_dir(spark, "upkeep")
    path, rows = join_path(work, "gps_data"), read_table(spark, sf0001, "gps_data").limit(30).cache()
    rows.limit(10).write.parquet(path)
    name = catalog.register_table(spark, "gps_data", path)
    tables.compact(spark, name, join_path(work, "versions"))
    for total in (15, 20):
        rows.limit(5).write.mode("append").parquet(path)
        catalog.refresh(spark, [name])
        catalog.refresh(spark, [name])
        assert spark.table(name).count() == total
    tables.compact(spark, name, join_path(work, "versions"))
    catalog.refresh(spark, [name])
    assert spark.table(name).count() == 20
    # A run that stopped after writing new rows aside is completed, and nothing is taken in twice.
    rows.limit(1).write.mode("append").parquet(path)
    version = tables.location(spark, name)
    new = set(spark.read.parquet(path).inputFiles()) - tables._covered(spark, version)
    spark.read.parquet(*new).write.parquet(join_path(version, "_arriving", "stopped", "rows"))
    fs.write_text(spark, join_path(version, "_arriving", "stopped", "files"), "\n".join(new))
    catalog.refresh(spark, [name])
    catalog.refresh(spark, [name])
    assert spark.table(name).count() == 21


def test_incident_state_is_a_registered_table(spark, sf0001):
    once = maintenance.merge_incident_status(spark, sf0001)
    before = tables.location(spark, maintenance.INCIDENT_STATE)
    again = maintenance.merge_incident_status(spark, sf0001)
    assert tables.location(spark, maintenance.INCIDENT_STATE) == before
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()


def test_erased_rows_are_in_no_file(spark, sf001):
    devices = ("dev-0000001", "dev-0000000", "no such device")
    report = {r.feed: r for r in maintenance.erase_device_records(spark, sf001, devices).collect()}
    for feed in FEED_NAMES:
        landed = read_table(spark, sf001, feed)
        gone = F.coalesce(F.col("deviceId").isin(*devices), F.lit(False))
        assert (report[feed].rows_erased, report[feed].rows_kept) == (landed.where(gone).count(), landed.where(~gone).count())
        left = spark.table(f"{feed}_by_device").drop("device_part")
        assert left.exceptAll(landed.where(~gone)).isEmpty() and left.count() == report[feed].rows_kept
        root = catalog.versions_root(spark, f"{feed}_by_device").removeprefix("file:")
        files = ds.dataset(root, format="parquet", exclude_invalid_files=True)
        assert not set(devices) & set(files.to_table(columns=["deviceId"])["deviceId"].to_pylist())
    again = maintenance.erase_device_records(spark, sf001, devices).collect()
    assert all((r.rows_erased, r.rows_kept) == (0, report[r.feed].rows_kept) for r in again)

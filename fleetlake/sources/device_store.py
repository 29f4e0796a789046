"""Feed tables stored by device, so that a device's rows can be erased for good.

Each table is partitioned by a number computed from the device id. All rows of a device
then lie in one partition, and erasing it rewrites that one alone. The rewritten
partition is put in place by one catalog change: readers find a whole table before,
during and after it. Then the old files are deleted, so no copy of the erased rows is
left.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import join_path
from fleetlake.sources import catalog, fs, tables

PARTITION = "device_part"
PARTITIONS = 64
_written: set[str] = set()  # folders that this process has written


def _part(device: str) -> Column:
    return F.pmod(F.xxhash64(device), F.lit(PARTITIONS)).cast("int")


def store_by_device(spark: SparkSession, name: str, rows: DataFrame, source: str) -> str:
    """Table ``name`` with ``rows``, partitioned by device, unless it has been made from ``source`` before.

    A device with a large share of the rows has many files in its partition, each written by
    another task. A table of other data is replaced, and the files that this process wrote for
    it are deleted: no later erasure would reach them."""
    if catalog.source_of(spark, name) == source:
        return name
    versions = catalog.versions_root(spark, name)
    former = [path for path in list(_written) if path.startswith(f"{versions}/")]
    root = tables.new_version_dir(versions)
    (rows.withColumn(PARTITION, _part("deviceId")).hint("rebalance", PARTITION)
     .write.partitionBy(PARTITION).parquet(root))
    _written.update(join_path(root, f"{PARTITION}={i}") for i in range(PARTITIONS))
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    quoted = source.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}, {PARTITION} INT) USING parquet PARTITIONED BY ({PARTITION}) LOCATION '{root}' "
              f"TBLPROPERTIES ('{catalog.SOURCE_PROPERTY}' = '{quoted}')")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    for path in former:
        fs.remove_tree(spark, path)
        _written.discard(path)
    return name


def erase_devices(spark: SparkSession, name: str, devices: list[str]) -> tuple[int, int]:
    """Erase the rows of ``devices`` (exact ids) from a table of `store_by_device`; rows erased and kept.

    Rows without a device are kept. Old files that another process wrote are not deleted
    but named in a warning, for the table's owner to remove."""
    wanted = spark.createDataFrame([(d,) for d in sorted(set(devices))], "deviceId string")
    affected = sorted(r.part for r in wanted.select(_part("deviceId").alias("part")).distinct().collect())
    stored = {r.partition for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    columns = [c for c in spark.table(name).columns if c != PARTITION]
    erased = 0
    for part in affected:
        if f"{PARTITION}={part}" not in stored:
            continue
        rows = spark.table(name).where(F.col(PARTITION) == part).select(*columns)
        kept = rows.join(wanted, "deviceId", "left_anti").select(*columns)
        gone = rows.join(wanted, "deviceId", "left_semi").count()
        if not gone:
            continue
        details = spark.sql(f"DESCRIBE TABLE EXTENDED {name} PARTITION ({PARTITION}={part})").collect()
        old = next(r[1] for r in details if r[0] == "Location").removeprefix("file:")
        new = join_path(tables.new_version_dir(catalog.versions_root(spark, name)), f"{PARTITION}={part}")
        kept.write.parquet(new)
        _written.add(new)
        spark.sql(f"ALTER TABLE {name} PARTITION ({PARTITION}={part}) SET LOCATION '{new}'")
        spark.catalog.refreshTable(name)
        if old in {path.removeprefix("file:") for path in _written}:
            fs.remove_tree(spark, old)
        else:
            warnings.warn(f"erased rows are still in {old}, which an earlier run wrote: delete it", stacklevel=2)
        erased += gone
    return erased, spark.table(name).count()

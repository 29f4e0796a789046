"""Tables for reports that are kept current as messages arrive.

The hourly city table is a folder of updates. Each update holds the narrow records that
it brought, the hours they belong to, computed anew from all records of those hours, and
how far it has read the topics. It counts once its name is in the commit list, so an
update that was interrupted has no effect and is simply done again. For each hour, the
latest update that has it is valid. Nothing is changed in place, and an update costs as
much as the hours it touches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.city_hours import AREA, MART_FEEDS, city_hours, city_records
from fleetlake.session import join_path, new_work_dir, use_utc
from fleetlake.sources import fs
from fleetlake.sources.lake import BACKLOG_TABLE, read_feeds, read_table
from fleetlake.streaming.landing import decode_feed

APPLIED_SCHEMA = "topic string, partition int, max_offset bigint"


def _updates(spark: SparkSession, root: str) -> list[str]:
    """Folders of the committed updates, oldest first."""
    names = sorted(n for n in fs.list_names(spark, join_path(root, "commits")) if not n.startswith((".", "_")))
    return [join_path(root, "updates", fs.read_text(spark, join_path(root, "commits", n)) or "") for n in names]


def _add_update(spark: SparkSession, root: str, records: DataFrame, applied: DataFrame) -> None:
    """Write and commit an update for new ``records``."""
    before, name = _updates(spark, root), uuid.uuid4().hex[:12]
    here = join_path(root, "updates", name)
    # Written by hour, so that later updates of an hour read little else.
    records.distinct().hint("rebalance", "hour").sortWithinPartitions("hour").write.parquet(join_path(here, "records"))
    new = spark.read.parquet(join_path(here, "records"))
    every = spark.read.schema(new.schema).parquet(*(join_path(u, "records") for u in [*before, here]))
    touched = new.select("hour").distinct()
    hours = city_hours(every.join(touched, "hour", "left_semi")) if before else city_hours(new)
    hours.withColumn("version", F.lit(len(before))).write.parquet(join_path(here, "hours"))
    applied.write.parquet(join_path(here, "applied"))
    fs.write_text(spark, join_path(root, "commits", f"{len(before):08d}"), name)


def build_city_hours(spark: SparkSession, root: str, feeds: dict[str, DataFrame]) -> None:
    """Start the hourly city table in ``root`` with the landed ``feeds``; a table that is there stays as it is."""
    if not _updates(spark, root):
        _add_update(spark, root, city_records({f: feeds[f] for f in MART_FEEDS}), spark.createDataFrame([], APPLIED_SCHEMA))


def update_city_hours(spark: SparkSession, root: str, messages: DataFrame) -> bool:
    """Bring the hours of all ``messages`` not yet applied up to date, however late those are.

    Offsets only grow within a topic partition, so the highest one applied tells what is
    new. Returns whether anything was."""
    applied = spark.read.schema(APPLIED_SCHEMA).parquet(join_path(_updates(spark, root)[-1], "applied"))
    # One row per topic partition, a count that the broker fixes.
    fresh = (messages.where(F.col("topic").isin(MART_FEEDS)).join(F.broadcast(applied), ["topic", "partition"], "left")
             .where(F.col("max_offset").isNull() | (F.col("offset") > F.col("max_offset"))).drop("max_offset"))
    if fresh.isEmpty():
        return False
    high = (applied.unionByName(fresh.groupBy("topic", "partition").agg(F.max("offset").alias("max_offset")))
            .groupBy("topic", "partition").agg(F.max("max_offset").alias("max_offset")))
    _add_update(spark, root, city_records({f: decode_feed(fresh, f) for f in MART_FEEDS}), high)
    return True


def read_city_hours(spark: SparkSession, root: str) -> DataFrame:
    """The hourly city table: of each hour the rows of its latest update."""
    rows = spark.read.parquet(*(join_path(u, "hours") for u in _updates(spark, root)))
    latest = rows.groupBy("hour").agg(F.max("version").alias("version"))
    return (rows.join(latest, ["hour", "version"])
            .select(*AREA, "vehicles", "avg_speed", "sightings", "avg_aqi", "active_incidents"))


def city_hourly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and 0.1-degree cell: vehicles, mean speed, camera sightings, air quality and active
    incidents; built from the landed feeds and brought up to date with the topic backlog."""
    use_utc(spark)
    root = new_work_dir(spark, "city-hours")
    build_city_hours(spark, root, read_feeds(spark, data_dir, MART_FEEDS))
    update_city_hours(spark, root, read_table(spark, data_dir, BACKLOG_TABLE))
    return read_city_hours(spark, root)

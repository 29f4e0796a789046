"""Tables laid out by place and time: all rows are there, and a search reads few files."""

import os
from glob import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fleetlake.functions.geo import position
from fleetlake.plans import maintenance
from fleetlake.session import new_work_dir
from fleetlake.sources.clustering import write_clustered
from fleetlake.sources.lake import read_table


def files_that_may_match(folder: str, box: dict) -> tuple[int, int]:
    """Of all files, those whose column ranges meet the ranges of ``box``."""
    files = [pq.ParquetFile(f).metadata for f in glob(os.path.join(folder, "*.parquet"))]
    hits = 0
    for meta in files:
        stats = {meta.schema.column(i).name: meta.row_group(0).column(i).statistics for i in range(meta.num_columns)} if meta.num_rows else {}
        hits += bool(stats) and all(stats[c].has_min_max and stats[c].min <= high and stats[c].max >= low for c, (low, high) in box.items())
    return hits, len(files)


def test_no_row_is_lost(spark, sf0001):
    found = maintenance.clustered_landing(spark, sf0001)
    for feed in ("vehicle_data", "traffic_data", "weather_data", "emergency_data"):
        old = read_table(spark, sf0001, feed).withColumn("p", position("location")).select(
            F.lit(feed).alias("feed"), "id", "deviceId", "timestamp", F.col("p.lat").alias("latitude"), F.col("p.lon").alias("longitude"))
        new = found.where(F.col("feed") == feed)
        assert new.exceptAll(old).isEmpty() and new.count() == old.count()


def test_a_search_reads_few_files(spark, sf001):
    rows = read_table(spark, sf001, "vehicle_data").withColumn("p", position("location"))
    rows = rows.withColumns({"latitude": F.col("p.lat"), "longitude": F.col("p.lon"), "seconds": F.unix_seconds("timestamp")}).drop("p")
    low, high = rows.agg(F.min("latitude"), F.min("longitude"), F.min("seconds")).first(), rows.agg(
        F.max("latitude"), F.max("longitude"), F.max("seconds")).first()
    box = {c: (a + (b - a) * 0.4, a + (b - a) * 0.5) for c, a, b in zip(("latitude", "longitude", "seconds"), low, high, strict=True)}
    plain, clustered = new_work_dir(spark, "plain"), new_work_dir(spark, "clustered")
    rows.repartition(64).write.parquet(plain)
    write_clustered(rows, clustered, 64)
    before, after = files_that_may_match(plain, box), files_that_may_match(clustered, box)
    assert before[0] == before[1] and after[0] <= after[1] / 6

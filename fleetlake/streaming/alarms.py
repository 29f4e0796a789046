"""Alarms for devices that stop reporting in all feeds, over a stream of their readings.

A device's readings form runs in which each follows the one before within the timeout. An
alarm stands between one run and the next, and after the last run once the whole fleet's
time has passed the timeout. The runs are kept as state in a small table and brought up
to date by each micro-batch. A late reading may join two runs, which withdraws the alarm
between them.

An alarm is final once no row that is still accepted can fall into its silence. It is
then written for good, and the run before it leaves the state. Every write goes to a
folder named by the batch id and overwrites it, so a re-run micro-batch replaces its own
output, and a restart goes on with the last state.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.feeds import FEED_NAMES
from fleetlake.operators.sequence import merge_intervals, time_bucket
from fleetlake.session import join_path
from fleetlake.sources import fs
from fleetlake.streaming.sessions import SESSION_COLUMNS, _latest_batch

ALARM_COLUMNS = "deviceId string, last_seen timestamp, raised_at timestamp, ended_at timestamp"
RUNS, FINAL, RAISED, NEWEST = "runs", "final", "raised", "newest"


def _after(time: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + F.lit(seconds * 1_000_000))


def alarm_batch_writer(work: str, timeout: int, lateness: int):
    """The ``foreachBatch`` function of the alarm job writing under ``work``.

    Batches have columns feed, deviceId and timestamp."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = _latest_batch(spark, join_path(work, RUNS), before=batch_id)
        state, newest = spark.createDataFrame([], SESSION_COLUMNS), {}
        if prev is not None:
            state = spark.read.schema(SESSION_COLUMNS).parquet(join_path(work, RUNS, f"batch={prev}"))
            newest = json.loads(fs.read_text(spark, join_path(work, NEWEST, f"batch={prev}")) or "{}")

        # A feed's rows are accepted up to ``lateness`` behind the newest that it had before.
        limit = F.lit(None).cast("long")
        for feed, micros in newest.items():
            limit = F.when(F.col("feed") == feed, F.lit(micros - lateness * 1_000_000)).otherwise(limit)
        rows = (batch.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
                .where(F.coalesce(F.unix_micros("timestamp") >= limit, F.lit(True))))
        # Readings of one slice are less than the timeout apart.
        slices = (rows.groupBy("feed", "deviceId", time_bucket("timestamp", timeout))
                  .agg(F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_last"), F.count("*").alias("readings"))
                  .select("feed", "deviceId", "session_start", "session_last", "readings").persist(StorageLevel.MEMORY_AND_DISK))
        runs = None
        try:
            for row in slices.groupBy("feed").agg(F.max(F.unix_micros("session_last")).alias("newest")).collect():  # one row per feed
                newest[row.feed] = max(newest.get(row.feed, row.newest), row.newest)
            merged = merge_intervals(state.unionByName(slices.drop("feed")), "deviceId", "session_start", "session_last", "readings",
                                     timeout, 4 * timeout, new_when_equal=False)
            following = F.lead("session_start").over(Window.partitionBy("deviceId").orderBy("session_start"))
            runs = merged.withColumn("ended_at", following).persist(StorageLevel.MEMORY_AND_DISK)
            # Until every feed has reported, any row may still come.
            settled = min(newest.values()) - lateness * 1_000_000 if len(newest) == len(FEED_NAMES) else None
            is_final = F.coalesce(F.unix_micros("ended_at") <= F.lit(settled).cast("long"), F.lit(False))
            fleet = F.lit(max(newest.values(), default=None)).cast("long")
            alarm = [F.col("deviceId"), F.col("session_last").alias("last_seen"), _after(F.col("session_last"), timeout).alias("raised_at"), F.col("ended_at")]
            silent = F.col("ended_at").isNotNull() | (F.unix_micros("session_last") + F.lit(timeout * 1_000_000) < fleet)
            runs.where(is_final).select(*alarm).write.mode("overwrite").parquet(join_path(work, FINAL, f"batch={batch_id}"))
            runs.where(~is_final & silent).select(*alarm).write.mode("overwrite").parquet(join_path(work, RAISED, f"batch={batch_id}"))
            fs.write_text(spark, join_path(work, NEWEST, f"batch={batch_id}"), json.dumps(newest))
            (runs.where(~is_final).select("deviceId", "session_start", "session_last", F.col("readings").cast("bigint").alias("readings"))
             .write.mode("overwrite").parquet(join_path(work, RUNS, f"batch={batch_id}")))
        finally:
            slices.unpersist()
            if runs is not None:
                runs.unpersist()

    return run


def start_alarms(readings: DataFrame, work: str, checkpoint: str, timeout: int = 1800, lateness: int = 3 * 86400,
                 available_now: bool = True) -> StreamingQuery:
    """Watch a stream with columns feed, deviceId and timestamp for devices silent for more than ``timeout`` seconds."""
    writer = (readings.select("feed", "deviceId", "timestamp").writeStream
              .foreachBatch(alarm_batch_writer(work, timeout, lateness)).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_alarms(spark: SparkSession, work: str) -> DataFrame:
    """All alarms as far as the stream has been read: the final ones and those that late readings may still change."""
    last = _latest_batch(spark, join_path(work, RUNS))
    if last is None:
        return spark.createDataFrame([], ALARM_COLUMNS)
    final = spark.read.schema(ALARM_COLUMNS + ", batch int").parquet(join_path(work, FINAL)).where(F.col("batch") <= last).drop("batch")
    return final.unionByName(spark.read.schema(ALARM_COLUMNS).parquet(join_path(work, RAISED, f"batch={last}")))

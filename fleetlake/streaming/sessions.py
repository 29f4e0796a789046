"""Per-device session windows over a stream, with the open sessions kept as state.

Spark's ``session_window`` emits a session only once the watermark closes it, so a
bounded replay would never report the sessions still open at its end, and update mode
is not available for it. This job keeps the open sessions itself, in a small state
table under the query's work folder, and does each micro-batch's work with batch
operators inside ``foreachBatch``:

1. rows behind the watermark are dropped; the rest are reduced to one interval per
   (device, quarter hour) (min time, max time, count), since readings less than the
   gap apart always share a session;
2. these intervals and the open sessions of the previous batch are merged per device
   (``sequence.merge_intervals``, balanced even for a device with most of the rows);
3. sessions that no row at or after the new watermark can reach are final and are
   written to the output; the others become the next batch's state.

Every write goes to a folder named by the batch id and overwrites it, so a re-run
micro-batch replaces its own output. The result at any time is the final sessions
plus the open sessions of the last batch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.sequence import merge_intervals
from fleetlake.session import join_path
from fleetlake.sources import fs

SESSION_COLUMNS = "deviceId string, session_start timestamp, session_last timestamp, readings bigint"
STATE = "state"
CLOSED = "closed"
WATERMARK = "watermark"
# Readings in one slice of this width are always less than the gap apart.
SLICE_SECONDS = 900
MERGE_BUCKET_SECONDS = 3600


def _latest_batch(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    ids = [int(n.split("=", 1)[1]) for n in fs.list_names(spark, folder) if n.startswith("batch=")]
    if before is not None:
        ids = [i for i in ids if i < before]
    return max(ids) if ids else None


def session_batch_writer(work: str, gap_seconds: int, lateness_seconds: int):
    """The ``foreachBatch`` function of the session job writing under ``work``."""
    gap_us, late_us = gap_seconds * 1_000_000, lateness_seconds * 1_000_000

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = _latest_batch(spark, join_path(work, STATE), before=batch_id)
        if prev is None:
            state = spark.createDataFrame([], SESSION_COLUMNS)
            watermark_us = None
        else:
            state = spark.read.schema(SESSION_COLUMNS).parquet(join_path(work, STATE, f"batch={prev}"))
            watermark_us = int(fs.read_text(spark, join_path(work, WATERMARK, f"batch={prev}")) or 0) or None

        rows = batch.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
        if watermark_us is not None:
            rows = rows.where(F.unix_micros("timestamp") >= F.lit(watermark_us))
        slices = (rows.groupBy("deviceId", F.floor(F.unix_micros("timestamp") / F.lit(SLICE_SECONDS * 1_000_000)))
                  .agg(F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_last"),
                       F.count(F.lit(1)).alias("readings"))
                  .select("deviceId", "session_start", "session_last", "readings")
                  .persist(StorageLevel.MEMORY_AND_DISK))
        merged = None
        try:
            newest = slices.agg(F.max(F.unix_micros("session_last"))).first()[0]
            merged = merge_intervals(state.unionByName(slices), "deviceId", "session_start", "session_last",
                                     "readings", gap_seconds, MERGE_BUCKET_SECONDS, new_when_equal=True)
            merged = merged.select("deviceId", "session_start", "session_last",
                                   F.col("readings").cast("bigint").alias("readings")).persist(StorageLevel.MEMORY_AND_DISK)
            candidates = [w for w in (watermark_us, newest - late_us if newest is not None else None) if w is not None]
            new_watermark = max(candidates) if candidates else None
            if new_watermark is None:
                closed, still_open = merged.where(F.lit(False)), merged
            else:
                reach = F.unix_micros("session_last") + F.lit(gap_us) <= F.lit(new_watermark)
                closed, still_open = merged.where(reach), merged.where(~reach)
            closed.write.mode("overwrite").parquet(join_path(work, CLOSED, f"batch={batch_id}"))
            still_open.write.mode("overwrite").parquet(join_path(work, STATE, f"batch={batch_id}"))
            fs.write_text(spark, join_path(work, WATERMARK, f"batch={batch_id}"), str(new_watermark or 0))
        finally:
            slices.unpersist()
            if merged is not None:
                merged.unpersist()

    return run


def start_sessions(stream: DataFrame, work: str, checkpoint: str, gap_seconds: int = 1800,
                   lateness_seconds: int = 3 * 86400, available_now: bool = True):
    writer = (stream.select("deviceId", "timestamp").writeStream
              .foreachBatch(session_batch_writer(work, gap_seconds, lateness_seconds))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_sessions(spark: SparkSession, work: str, gap_seconds: int = 1800) -> DataFrame:
    """Final sessions plus the open ones of the last batch: ``deviceId, session_start,
    session_end`` (last reading plus the gap) and ``readings``."""
    last = _latest_batch(spark, join_path(work, STATE))
    closed = join_path(work, CLOSED)
    parts = [spark.read.schema(SESSION_COLUMNS + ", batch int").parquet(closed).drop("batch")] \
        if fs.exists(spark, closed) else []
    if last is not None:
        parts.append(spark.read.schema(SESSION_COLUMNS).parquet(join_path(work, STATE, f"batch={last}")))
    if not parts:
        return spark.createDataFrame([], "deviceId string, session_start timestamp, session_end timestamp, readings bigint")
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    end = F.timestamp_micros(F.unix_micros("session_last") + F.lit(gap_seconds * 1_000_000))
    return out.select("deviceId", "session_start", end.alias("session_end"), "readings")

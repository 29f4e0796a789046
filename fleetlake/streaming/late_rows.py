"""Splitting a stream at a watermark: late readings go to a side table.

A row is late when its event time is more than the allowed delay behind the greatest
event time among the rows stored before it, judged row by row (as if every row were a
micro-batch of its own), so the split does not depend on how the stream is batched.

Each micro-batch is handled in ``foreachBatch``: the running maximum in stored order
(``_position``) is computed with ``sequence.running_max`` over blocks of rows, and the
maximum of all earlier micro-batches is carried in a small file per batch. On-time rows
go to the main output and late rows, with how far behind they were, to the side table;
both writes are per-batch folders, overwritten when a batch is re-run.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.sequence import running_max
from fleetlake.session import join_path
from fleetlake.sources import fs
from fleetlake.streaming.sources import POSITION

MAIN, LATE, HIGH_WATER = "main", "late", "high_water"
BLOCK_ROWS = 1_000_000


def _previous_high_water(spark: SparkSession, work: str, batch_id: int) -> int | None:
    ids = [int(n.split("=", 1)[1]) for n in fs.list_names(spark, join_path(work, HIGH_WATER))
           if n.startswith("batch=")]
    ids = [i for i in ids if i < batch_id]
    if not ids:
        return None
    text = fs.read_text(spark, join_path(work, HIGH_WATER, f"batch={max(ids)}"))
    return int(text) if text and text != "None" else None


def late_split_writer(work: str, delay_seconds: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried = _previous_high_water(spark, work, batch_id)
        micros = batch.withColumn("_t", F.unix_micros("timestamp")).withColumn("_all", F.lit(0))
        block = F.struct(F.col(f"{POSITION}.mtime"), F.col(f"{POSITION}.path"),
                         F.floor(F.col(f"{POSITION}.row") / F.lit(BLOCK_ROWS)))
        judged = running_max(micros, "_all", [POSITION], "_t", block, "_before")
        if carried is not None:
            judged = judged.withColumn("_before", F.greatest("_before", F.lit(carried)))
        behind = F.col("_before") - F.col("_t")
        is_late = F.coalesce(behind > F.lit(delay_seconds * 1_000_000), F.lit(False))
        judged = (judged.withColumn("_late", is_late)
                  .withColumn("behind_seconds", behind / F.lit(1e6))
                  .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            cols = [c for c in batch.columns if c != POSITION]
            judged.where("_late").select(*cols, "behind_seconds").write.mode("overwrite").parquet(
                join_path(work, LATE, f"batch={batch_id}"))
            judged.where(~F.col("_late")).select(*cols).write.mode("overwrite").parquet(
                join_path(work, MAIN, f"batch={batch_id}"))
            newest = judged.agg(F.max("_t")).first()[0]
            high = max([v for v in (carried, newest) if v is not None], default=None)
            fs.write_text(spark, join_path(work, HIGH_WATER, f"batch={batch_id}"), str(high))
        finally:
            judged.unpersist()

    return run


def start_late_split(stream: DataFrame, work: str, checkpoint: str, delay_seconds: int = 3600,
                     available_now: bool = True):
    writer = (stream.writeStream.foreachBatch(late_split_writer(work, delay_seconds))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

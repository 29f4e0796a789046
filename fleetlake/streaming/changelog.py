"""Update-mode results kept as a changelog, one folder per micro-batch.

A streaming aggregation in update mode emits, per micro-batch, the keys whose values
changed. ``foreachBatch`` writes each micro-batch's rows to ``<out>/batch=<id>``,
overwriting that folder, so a micro-batch that is re-run after a failure replaces its
own output instead of adding to it. The current result is the latest version of each
key across the changelog, computed with a partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.session import join_path


def batch_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(join_path(out, f"batch={batch_id}"))
    return write


def start_changelog(df: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run an update-mode streaming aggregation into a changelog under ``out``."""
    writer = (df.writeStream.outputMode("update").foreachBatch(batch_writer(out))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest(spark: SparkSession, out: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Latest version of every key in a changelog (empty result with ``schema`` if none)."""
    from fleetlake.sources import fs

    if not fs.exists(spark, out):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(out)
    values = [c for c in log.columns if c not in keys and c != "batch"]
    pick = F.max(F.struct(F.col("batch"), *[F.col(c) for c in values]))
    names = [f.split(" ")[0] for f in schema.split(", ")]
    return (log.groupBy(*keys).agg(pick.alias("_r"))
            .select(*[F.col(k) for k in keys], *[F.col(f"_r.{c}").alias(c) for c in values])
            .select(*names))

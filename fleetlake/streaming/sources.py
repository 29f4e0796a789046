"""Landed tables read as streams, in stored order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.feeds import FEED_SCHEMAS
from fleetlake.sources.fs import stream_source

# Stored order of a streamed row: file (by modification time, then path), then row.
POSITION = "_position"


def stream_feed(spark: SparkSession, folder: str, feed: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landed feed table, a file or a directory of files, with its declared schema.

    Files are taken oldest first, all there are or ``max_files_per_trigger`` per micro-batch. Each row
    carries ``_position``, a struct that sorts rows in stored order."""
    source, names = stream_source(spark, folder, file_glob or f"{feed}.parquet")
    reader = spark.readStream.schema(FEED_SCHEMAS[feed]).option("pathGlobFilter", names)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(source)
    return df.withColumn(POSITION, F.struct(
        F.col("_metadata.file_modification_time").alias("mtime"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.row_index").alias("row")))

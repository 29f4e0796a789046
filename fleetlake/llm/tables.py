"""Small table helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import join_path, new_work_dir

BROADCAST_ROWS = 200_000


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """A Parquet table of a data folder: ``<folder>/<name>.parquet``, a file or a directory."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def written(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """``df`` written as Parquet in the shared work folder and read back.

    Later steps then read the table instead of computing it again, also after an executor
    is lost. Shuffle files of the finished write are deleted at once, as nothing reads them again.
    """
    path = new_work_dir(df.sparkSession, name)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        writer.option("compression", "zstd").parquet(path)
    finally:
        conf.set(setting, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    Meant for written tables of narrow rows: the row count then comes from file footers.
    Larger tables are joined by a shuffle, whose skewed partitions Spark splits.
    """
    return F.broadcast(df) if df.count() <= max_rows else df

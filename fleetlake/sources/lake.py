"""Landed tables: one Parquet table per feed, read with the feed's declared schema.

A data folder holds one table per name, ``<folder>/<name>.parquet`` (a file or a
directory). Tables written by this library's sinks are plain directories. Reading a
sink's directory (never a ``*.parquet`` glob inside it) makes Spark honour the sink's
``_spark_metadata`` log, so only committed files are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.feeds import ENVELOPE, FEED_NAMES, FEED_SCHEMAS
from fleetlake.session import join_path

BACKLOG_TABLE = "feed_messages"


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of a data folder, with the declared schema when it is a feed or the backlog."""
    schema = FEED_SCHEMAS.get(name) or (ENVELOPE if name == BACKLOG_TABLE else None)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def read_feeds(spark: SparkSession, folder: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """The landed feed tables of a data folder, by feed name, in feed order."""
    return {name: read_table(spark, folder, name) for name in (names or FEED_NAMES)}


def read_landed(spark: SparkSession, directory: str, feed: str) -> DataFrame:
    """A sink-written feed directory with the feed's declared schema (empty is fine)."""
    return spark.read.schema(FEED_SCHEMAS[feed]).parquet(directory)

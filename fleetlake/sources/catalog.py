"""The table catalog: feed tables registered by name for SQL.

Each feed is registered as an external Parquet table over its directory, with the
feed's declared schema, so an empty table still has its columns. Reading goes through
the directory, so the sink's ``_spark_metadata`` log is honoured and uncommitted files
are never read. A registered table sees appended batches after ``refresh``, also when
it has been rewritten since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.feeds import FEED_NAMES, FEED_SCHEMAS
from fleetlake.session import join_path
from fleetlake.sources import tables

SOURCE_PROPERTY = "fleetlake.source"  # the data that a table was first registered for


def source_of(spark: SparkSession, name: str) -> str | None:
    """The data that table ``name`` was first registered for, or None if there is no such table."""
    if not spark.catalog.tableExists(name):
        return None
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}.get(SOURCE_PROPERTY)


def register_table(spark: SparkSession, name: str, path: str, database: str | None = None,
                   source: str | None = None) -> str:
    """Register ``name`` as an external Parquet table over ``path``; returns its name.

    ``source`` names the data that the table is made from, ``path`` itself by default. A table already
    registered for it stays as it is, with whatever updates have been made to it since. Only one that
    belongs to other data is replaced."""
    full, source = f"{database}.{name}" if database else name, source or path
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if spark.catalog.tableExists(full):
        if source_of(spark, full) == source:
            return full
        spark.sql(f"DROP TABLE IF EXISTS {full}")  # external: the files stay
    spark.catalog.createTable(full, path=path, source="parquet", schema=FEED_SCHEMAS.get(name))
    quoted = source.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {full} SET TBLPROPERTIES ('{SOURCE_PROPERTY}' = '{quoted}')")
    return full


def versions_root(spark: SparkSession, name: str) -> str:
    """Where new versions of a registered table go: in the warehouse, which outlives checkpoints."""
    return join_path(spark.conf.get("spark.sql.warehouse.dir"), "versions", name)


def register_feeds(spark: SparkSession, paths: dict[str, str], database: str | None = None) -> list[str]:
    """Register every feed of ``paths`` (feed name -> directory or file) by feed name."""
    return [register_table(spark, name, paths[name], database) for name in FEED_NAMES if name in paths]


def refresh(spark: SparkSession, names: list[str]) -> None:
    """Make new batches appended since registration visible by name."""
    for name in names:
        source = source_of(spark, name)
        if source:
            tables.take_in_new_files(spark, name, source)
        spark.catalog.refreshTable(name)


def sql(spark: SparkSession, text: str) -> DataFrame:
    """Answer SQL text over the registered tables."""
    return spark.sql(text)

"""Data-quality reports over the landed feed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _all_null(columns: list[str]):
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNull()
    return cond


def table_summary(df: DataFrame, name: str, name_col: str = "table_name") -> DataFrame:
    """One row: rows, distinct non-null ids, least and greatest non-null timestamp."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("distinct_ids"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
    ).select(F.lit(name).alias(name_col), "*")


def feed_quality(df: DataFrame, name: str) -> DataFrame:
    """Quality figures of one table, from one whole-row grouping (nulls compare equal).

    Identical rows collapse into one group with its count, map-side first, so even a
    large block of identical (say all-null) rows costs one row per task in the shuffle.
    """
    cols = df.columns
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    return groups.agg(
        F.sum(n).alias("rows"),
        F.coalesce(F.sum(F.when(_all_null(cols), n)), F.lit(0)).alias("all_null_rows"),
        F.coalesce(F.sum(n - 1), F.lit(0)).alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), n)), F.lit(0)).alias("null_ids"),
        F.coalesce(F.sum(F.when(F.col("timestamp").isNull(), n)), F.lit(0)).alias("null_timestamps"),
        F.countDistinct("id").alias("distinct_ids"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    ).select(F.lit(name).alias("feed"), F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
             *[F.col(c).cast("bigint").alias(c) for c in
               ["all_null_rows", "repeated_rows", "null_ids", "null_timestamps", "distinct_ids"]],
             "first_timestamp", "last_timestamp")


def feed_quality_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """``feed_quality`` of every feed, one row each."""
    return reduce(DataFrame.unionByName, [feed_quality(df, name) for name, df in feeds.items()])


def landed_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed: rows, all-null rows, distinct ids and event-time range of a landed table."""
    parts = []
    for name, df in feeds.items():
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(_all_null(df.columns), 1)).alias("all_null_rows"),
            F.countDistinct("id").alias("distinct_ids"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        ).select(F.lit(name).alias("feed"), "*"))
    return reduce(DataFrame.unionByName, parts)

"""Keeping landed tables tidy: de-duplication and upserts by record id.

Both pick one row per id with an aggregate over a struct (``max`` of an ordering key
followed by the row), which Spark combines map-side: a heavily re-delivered id costs
one row per task in the shuffle, never a sort of all its copies in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_by_id(df: DataFrame) -> DataFrame:
    """One row per non-null id: the one with the greatest timestamp (null timestamps
    last); rows tied there count as interchangeable re-deliveries."""
    cols = df.columns
    others = [c for c in cols if c not in ("id", "timestamp")]
    pick = F.max(F.struct(F.col("timestamp").isNotNull().alias("_has_ts"), F.col("timestamp"),
                          *[F.col(c) for c in others]))
    return (df.where(F.col("id").isNotNull()).groupBy("id").agg(pick.alias("_r"))
            .select(*[F.col("id") if c == "id" else F.col(f"_r.{c}").alias(c) for c in cols]))


def latest_by_id(incoming: DataFrame, order: list[str], columns: list[str]) -> DataFrame:
    """One row per non-null id of ``incoming``: the greatest by ``order`` (e.g. broker
    time then offset), restricted to ``columns``."""
    others = [c for c in columns if c != "id"]
    pick = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                          *[F.col(c) for c in others]))
    return (incoming.where(F.col("id").isNotNull()).groupBy("id").agg(pick.alias("_r"))
            .select(*[F.col("id") if c == "id" else F.col(f"_r.{c}").alias(c) for c in columns]))


def upsert_by_id(stored: DataFrame, incoming_latest: DataFrame) -> DataFrame:
    """Stored rows (de-duplicated) replaced by the incoming row of the same id; ids only
    on one side are kept as they are."""
    columns = stored.columns
    kept = dedupe_by_id(stored).join(incoming_latest.select("id"), "id", "left_anti")
    return kept.select(*columns).unionByName(incoming_latest.select(*columns))

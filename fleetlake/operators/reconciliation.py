"""Which records a topic and its landed table don't hold equally often.

Both sides are counted by record in one aggregation, like a difference of multisets in
both directions at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from fleetlake.functions.codec import only_value


def _comparable(column: str) -> list[Column]:
    """What a column is compared by. Number arrays are equal however they are written, and
    camera images, which can be large, are compared by their digest."""
    if column == "location":
        numbers = only_value(F.col(column), ArrayType(DoubleType()), lambda v: F.when(F.forall(v, lambda x: x.isNotNull()), v))
        return [numbers.alias("_numbers"), F.when(numbers.isNull(), F.col(column)).alias("_text")]
    return [F.sha2(column, 256).alias(column) if column == "snapshot" else F.col(column)]


def feed_differences(decoded: dict[str, DataFrame], landed: dict[str, DataFrame]) -> DataFrame:
    """Per feed and distinct record that occurs more often on one side: how often each side has it."""
    def differing(feed: str) -> DataFrame:
        keys = [c for name in landed[feed].columns for c in _comparable(name)]
        sides = [rows.select(*keys, F.lit(i).alias("_topic"), F.lit(1 - i).alias("_table"))
                 for i, rows in ((1, decoded[feed]), (0, landed[feed]))]
        names = [c for c in sides[0].columns if c not in ("_topic", "_table")]
        counted = sides[0].unionByName(sides[1]).groupBy(*names).agg(
            F.sum("_topic").alias("in_topic"), F.sum("_table").alias("in_table"))
        return counted.where(F.col("in_topic") != F.col("in_table")).select(
            F.lit(feed).alias("feed"), "id", "deviceId", "timestamp", "in_topic", "in_table")

    return reduce(DataFrame.unionByName, [differing(feed) for feed in landed])

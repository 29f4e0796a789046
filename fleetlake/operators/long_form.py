"""The five feeds stacked into one long table, columns matched by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.feeds import LONG_COLUMNS


def to_long(df: DataFrame, feed: str) -> DataFrame:
    """One feed's rows in the long column set (absent columns null), tagged with ``feed``."""
    present = set(df.columns)
    return df.select(F.lit(feed).alias("feed"), *[
        (F.col(name) if name in present else F.lit(None)).cast(dtype).alias(name)
        for name, dtype in LONG_COLUMNS.items()])


def long_union(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every row of every feed, in the long column set. A plain union: no shuffle."""
    return reduce(DataFrame.union, [to_long(df, name) for name, df in feeds.items()])

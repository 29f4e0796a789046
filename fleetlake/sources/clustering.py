"""Tables laid out by place and time, so that a search for an area and period reads few files.

Latitude, longitude and time are each cut into equal steps over the range that the table
has. The steps' bits are interleaved into one number, a Z-order curve: rows with near
numbers are near in all three. Sorted by it into files, each file covers a small box, and
Parquet's column ranges let readers pass over the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 10  # steps per dimension, as a power of two


def _steps(value: Column, low: Column, high: Column) -> Column:
    """0 to 2 ** BITS - 1 over the range from ``low`` to ``high``."""
    share = F.coalesce(F.try_divide(value - low, high - low), F.lit(0.0))
    return F.least(F.floor(share * (1 << BITS)), F.lit((1 << BITS) - 1)).cast("long")


def _interleaved(values: list[Column]) -> Column:
    bits = [F.shiftleft(F.shiftright(v, bit).bitwiseAND(1), bit * len(values) + i) for bit in range(BITS) for i, v in enumerate(values)]
    return reduce(Column.bitwiseOR, bits)


def write_clustered(rows: DataFrame, path: str, files: int, columns: tuple[str, str, str] = ("latitude", "longitude", "timestamp")) -> None:
    """Write ``rows`` to ``files`` files of about equal size, each a box in ``columns`` (two numbers and a time).

    Rows without a place or time are together at one end. Many rows at one spot and time spread over several files."""
    values = [F.col(columns[0]), F.col(columns[1]), F.unix_micros(columns[2]).cast("double")]
    # One row.
    ranges = rows.agg(*(f(v).alias(f"{name}{i}") for i, v in enumerate(values) for name, f in (("low", F.min), ("high", F.max)))).first()
    steps = [_steps(v, *(F.lit(ranges[f"{name}{i}"]).cast("double") for name in ("low", "high"))) for i, v in enumerate(values)]
    placed = reduce(Column.__and__, [v.isNotNull() for v in values])
    (rows.withColumn("_curve", F.when(placed, _interleaved(steps)))
     .repartitionByRange(files, "_curve", columns[2], F.xxhash64(*rows.columns))
     .sortWithinPartitions("_curve", columns[2]).drop("_curve").write.parquet(path))

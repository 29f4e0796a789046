"""Ordered per-key sequences that stay balanced when one key holds much of the data.

A window partitioned by device alone puts every row of a device in one task. The
factory-default device id alone can hold a large share of every feed, so these helpers
split each key's rows into ``(key, bucket)`` window partitions, where the bucket grows
with the order (a time slice, a block of sequence numbers). Each partition is processed
on its own; what crosses a bucket boundary (the last row before it, a running total, the
latest session start) is computed on the per-bucket table, which has one row per key and
bucket and is small, and joined back on ``(key, bucket)``.

The bucket column must be non-decreasing in the order within a key.

``sessions`` is the exception: it first reduces a key's readings to one interval per
gap-long time slice, a table that grows with the key's time span and not with its
readings, and orders that table per key directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Slice number of a timestamp, in slices of ``seconds`` since the epoch."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(seconds * 1_000_000)).cast("bigint")


def _names(cols: Sequence[str] | str) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def with_previous(df: DataFrame, keys: Sequence[str] | str, order: Sequence[str],
                  carry: Sequence[str], bucket: Column, prefix: str = "prev_",
                  distinct_rows: bool = False, keep_bucket: bool = False) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: its value on the previous row of the
    same key, rows ordered by ``order`` then ``carry``; null on a key's first row.

    With ``distinct_rows`` exact repeated rows are dropped first, on data already
    partitioned by (key, bucket), so the de-duplication and the window share a shuffle.
    ``keep_bucket`` keeps the ``BUCKET`` column, so a following ordered pass given
    ``F.col(BUCKET)`` works in the same partitioning."""
    keys, order, carry = _names(keys), list(order), list(carry)
    row_cols = order + [c for c in carry if c not in order]
    row = F.struct(*[F.col(c) for c in row_cols])
    df1 = df.withColumn(BUCKET, bucket)
    if distinct_rows:
        df1 = df1.repartition(*[F.col(k) for k in keys], F.col(BUCKET)).distinct()
    df1 = df1.withColumn("_row", row)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*[F.col(c) for c in row_cols])
    df1 = df1.withColumn("_prev", F.lag("_row").over(w))

    # Last row of every (key, bucket); the previous non-empty bucket's last row is what the
    # first row of a bucket follows.
    last = df1.groupBy(*keys, BUCKET).agg(F.max("_row").alias("_last"))
    w2 = Window.partitionBy(*keys).orderBy(BUCKET)
    last = last.select(*keys, BUCKET, F.lag("_last").over(w2).alias("_carry"))

    out = df1.join(last, [*keys, BUCKET]).withColumn("_prev", F.coalesce("_prev", "_carry"))
    for c in carry:
        out = out.withColumn(prefix + c, F.col("_prev")[c])
    out = out.drop("_row", "_prev", "_carry")
    return out if keep_bucket else out.drop(BUCKET)


def running_totals(df: DataFrame, keys: Sequence[str] | str, order: Sequence[str],
                   sums: dict[str, Column], bucket: Column, per_key: DataFrame | None = None,
                   keep_bucket: bool = False) -> DataFrame:
    """Add, per output name, the running sum of its column expression over the key's rows
    in ``order`` (current row included). Nulls add nothing.

    ``per_key``, a table with one row per key, adds its columns to every row and drops
    rows of keys it lacks. It is joined to the per-bucket carry table, which is small, so
    the rows themselves are never shuffled by key alone. When ``df`` is already
    partitioned by the keys and ``F.col(BUCKET)``, pass that column as ``bucket``: the
    windows then reuse the partitioning. ``keep_bucket`` keeps the ``BUCKET`` column."""
    keys, order = _names(keys), list(order)
    df1 = df.withColumn(BUCKET, bucket)
    for name, expr in sums.items():
        df1 = df1.withColumn("_v_" + name, F.coalesce(expr, F.lit(0)))
    w = (Window.partitionBy(*keys, BUCKET).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for name in sums:
        df1 = df1.withColumn(name, F.sum("_v_" + name).over(w))

    totals = df1.groupBy(*keys, BUCKET).agg(*[F.sum("_v_" + n).alias("_t_" + n) for n in sums])
    w2 = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *keys, BUCKET,
        *[F.coalesce(F.sum("_t_" + n).over(w2), F.lit(0)).alias("_c_" + n) for n in sums],
    )
    if per_key is not None:
        totals = totals.join(per_key, keys)
    out = df1.join(totals, [*keys, BUCKET])
    for name in sums:
        out = out.withColumn(name, F.col(name) + F.col("_c_" + name))
    out = out.drop(*["_v_" + n for n in sums], *["_c_" + n for n in sums])
    return out if keep_bucket else out.drop(BUCKET)


def running_max(df: DataFrame, keys: Sequence[str] | str, order: Sequence[str], value: str,
                bucket: Column, name: str, inclusive: bool = False) -> DataFrame:
    """Add ``name``: the greatest ``value`` over the key's rows before the current one in
    ``order`` (with ``inclusive``, also over the current row and its ties in ``order``);
    null when there are none."""
    keys, order = _names(keys), list(order)
    df1 = df.withColumn(BUCKET, bucket)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    w = (w.rangeBetween(Window.unboundedPreceding, Window.currentRow) if inclusive
         else w.rowsBetween(Window.unboundedPreceding, -1))
    df1 = df1.withColumn("_in", F.max(value).over(w))
    per_bucket = df1.groupBy(*keys, BUCKET).agg(F.max(value).alias("_bmax"))
    w2 = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*keys, BUCKET, F.max("_bmax").over(w2).alias("_carry"))
    return (df1.join(per_bucket, [*keys, BUCKET])
            .withColumn(name, F.greatest("_in", "_carry")).drop("_in", "_carry", BUCKET))


def merge_intervals(df: DataFrame, keys: Sequence[str] | str, start: str, end: str, count: str,
                    gap_seconds: float, bucket_seconds: int, new_when_equal: bool) -> DataFrame:
    """Coalesce each key's time intervals into sessions.

    Intervals are taken in (start, end) order; one starts a new session when its start
    is at least ``gap_seconds`` (more than, when ``new_when_equal`` is false) after the
    greatest end of all intervals before it. Returns keys, ``session_start``,
    ``session_last`` (greatest end) and ``readings`` (sum of ``count``).
    """
    keys = _names(keys)
    order = [start, end]
    bucket = time_bucket(start, bucket_seconds)
    with_prev = running_max(df, keys, order, end, bucket, "_prev_end")
    gap = F.unix_micros(F.col(start)) - F.unix_micros(F.col("_prev_end"))
    limit = F.lit(int(gap_seconds * 1_000_000))
    new = F.col("_prev_end").isNull() | ((gap >= limit) if new_when_equal else (gap > limit))
    flagged = with_prev.withColumn("_new_start", F.when(new, F.col(start)))
    # A row's session starts at the latest new-session start at or before it.
    tagged = running_max(flagged, keys, order, "_new_start", bucket, "session_start", inclusive=True)
    return tagged.groupBy(*keys, "session_start").agg(
        F.max(end).alias("session_last"), F.sum(count).alias("readings"))


def sessions(df: DataFrame, keys: Sequence[str] | str, ts: str, gap_seconds: float,
             new_when_equal: bool) -> DataFrame:
    """One row per session of point readings: keys, ``session_start``, ``last_reading``,
    ``readings``. Within a key, readings in time order stay in one session while each
    follows the previous by less than the gap (at most the gap when ``new_when_equal``
    is false).

    Readings in one slice of ``gap_seconds`` are less than the gap apart and always share
    a session, so each (key, slice) is first reduced to one interval (first, last,
    count) by a map-side-combined aggregate. The intervals of a key are disjoint and
    ordered by slice, so the reading before an interval's first one is the previous
    interval's last: one window per key (previous end, then the latest session start)
    merges them. That window holds one row per slice of the key's time span (17,520 a
    year for a 30-minute gap), however many readings the key has.
    """
    keys = _names(keys)
    slice_ = F.floor(F.unix_micros(ts) / F.lit(int(gap_seconds * 1_000_000)))
    intervals = df.groupBy(*keys, slice_.alias("_slice")).agg(
        F.min(ts).alias("_s"), F.max(ts).alias("_e"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy("_slice")
    prev_end = F.lag("_e").over(w)
    gap = F.unix_micros("_s") - F.unix_micros(prev_end)
    limit = F.lit(int(gap_seconds * 1_000_000))
    new = prev_end.isNull() | ((gap >= limit) if new_when_equal else (gap > limit))
    flagged = intervals.withColumn("_new_start", F.when(new, F.col("_s")))
    started = flagged.withColumn("session_start", F.max("_new_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return started.groupBy(*keys, "session_start").agg(
        F.max("_e").alias("last_reading"), F.sum("_n").cast("bigint").alias("readings"))

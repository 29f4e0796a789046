"""Exact order statistics without gathering a group's values in one place.

``percentile`` style aggregates keep every distinct value of a group in one buffer.
Here a group's values are first counted per coarse bucket (a partial aggregate), the
bucket holding the wanted rank is found on that small table, and only the values of
that one bucket are counted exactly. Memory per group is bounded by the number of
buckets and by the distinct values inside one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lower_quantile(df: DataFrame, groups: Sequence[str], value: str, q: float,
                   coarse: Column, name: str, per_bucket: DataFrame | None = None,
                   group_totals: dict[str, Column] | None = None,
                   few_groups: bool = False) -> DataFrame:
    """Per group, the least value ``L`` with at least ``q`` of the group's non-null values
    at or below it: the ``ceil(q * n)``-th smallest. ``coarse`` must be non-decreasing in
    ``value`` (for example its floor). Returns ``groups``, ``name`` and the names of
    ``group_totals``.

    ``per_bucket`` may pass in the counts per (groups, ``_c`` = coarse) as ``_n`` when the
    caller already has them. ``group_totals`` are window aggregates over ``per_bucket``'s
    columns (e.g. ``F.sum("_late")``), computed per group alongside the ranking, so a
    per-group summary needs no second pass over the per-bucket table. ``few_groups``
    states that the groups are a small fixed set (a handful of topics): the chosen
    bucket per group is then broadcast, so the values are filtered where they are read
    instead of being shuffled by (group, bucket)."""
    groups = list(groups)
    totals = dict(group_totals or {})
    vals = df.where(F.col(value).isNotNull()).select(*groups, F.col(value), coarse.alias("_c"))

    if per_bucket is None:
        per_bucket = vals.groupBy(*groups, "_c").agg(F.count(F.lit(1)).alias("_n"))
    w_run = (Window.partitionBy(*groups).orderBy("_c")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_all = Window.partitionBy(*groups)
    ranked = per_bucket.select(
        *groups, "_c", "_n",
        F.sum("_n").over(w_run).alias("_cum"),
        F.sum("_n").over(w_all).alias("_total"),
        *[expr.over(w_all).alias(n) for n, expr in totals.items()],
    ).withColumn("_target", F.greatest(F.lit(1), F.ceil(
        F.col("_total").cast("decimal(20,0)") * F.lit(Decimal(repr(q)))).cast("bigint")))
    chosen = ranked.where(
        (F.col("_cum") - F.col("_n") < F.col("_target")) & (F.col("_target") <= F.col("_cum"))
    ).select(*groups, "_c", (F.col("_target") - (F.col("_cum") - F.col("_n"))).alias("_rank"), *totals)

    # The group totals are constant within a group, so carrying them as grouping keys
    # keeps one consumer of the per-bucket table and adds no groups.
    inside = (vals.join(F.broadcast(chosen) if few_groups else chosen, [*groups, "_c"])
              .groupBy(*groups, "_rank", *totals, value).agg(F.count(F.lit(1)).alias("_k")))
    w_in = (Window.partitionBy(*groups).orderBy(value)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = inside.withColumn("_cum", F.sum("_k").over(w_in))
    return (inside.where((F.col("_cum") - F.col("_k") < F.col("_rank")) & (F.col("_rank") <= F.col("_cum")))
            .select(*groups, F.col(value).alias(name), *totals))


def median(df: DataFrame, groups: Sequence[str], value: str, coarse: Column, name: str) -> DataFrame:
    """Per group, the middle one of its non-null values, or the mean of the two in the middle.

    ``coarse`` must be non-decreasing in ``value``. Groups without values are left out."""
    vals = df.where(F.col(value).isNotNull()).select(*groups, value, coarse.alias("_c"))
    total = F.col("_total")

    def in_middle(before: Column, n: Column) -> Column:
        """Whether the ``n`` values that follow ``before`` smaller ones hold a middle one."""
        return (before < F.floor(total / 2) + 1) & (before + n >= F.ceil(total / 2))

    def running(n: str, *by: str, order: str) -> Column:
        """The sum of ``n`` over the rows before this one."""
        w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum(n).over(w) - F.col(n)

    buckets = (vals.groupBy(*groups, "_c").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_before", running("_n", *groups, order="_c"))
               .withColumn("_total", F.sum("_n").over(Window.partitionBy(*groups)))
               .where(in_middle(F.col("_before"), F.col("_n"))).drop("_n"))
    inside = (vals.join(buckets, [*groups, "_c"])
              .groupBy(*groups, "_c", "_before", "_total", value).agg(F.count(F.lit(1)).alias("_k"))
              .withColumn("_start", F.col("_before") + running("_k", *groups, "_c", order=value)))
    return (inside.where(in_middle(F.col("_start"), F.col("_k")))
            .groupBy(*groups).agg(F.avg(value).alias(name)))

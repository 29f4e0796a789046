"""Exact lower quantiles and medians on small hand-built groups, checked against sorting in Python."""

import math

import pytest
from pyspark.sql import functions as F

from fleetlake.operators.incidents import incident_resolution_by_type
from fleetlake.operators.quantiles import lower_quantile, median

# Made up for the test: (group, value) with ties, a null value, a one-value group,
# negatives and fractions.
ROWS = [("a", 3.5), ("a", 1.0), ("a", 1.0), ("a", 2.25), ("a", None), ("a", 7.0), ("a", 1.9),
        ("b", -4.0), ("c", 10.0), ("c", 10.5), ("c", 11.0), ("c", 9.99), ("c", 10.0), ("c", 30.0)]


def _expected(q):
    by_group = {}
    for g, v in ROWS:
        if v is not None:
            by_group.setdefault(g, []).append(v)
    return {g: (sorted(vs)[max(1, math.ceil(q * len(vs))) - 1], len(vs), max(vs)) for g, vs in by_group.items()}


@pytest.mark.parametrize("q", [0.01, 0.5, 0.9, 1.0])
@pytest.mark.parametrize("few_groups", [False, True])
def test_lower_quantile_with_group_totals(spark, q, few_groups):
    df = spark.createDataFrame(ROWS, "g string, v double").repartition(4)
    per_bucket = (df.where(F.col("v").isNotNull()).groupBy("g", F.floor("v").alias("_c"))
                  .agg(F.count(F.lit(1)).alias("_n"), F.max("v").alias("_max")))
    out = lower_quantile(df, ["g"], "v", q, F.floor("v"), "qv", per_bucket=per_bucket,
                         group_totals={"n": F.sum("_n"), "top": F.max("_max")}, few_groups=few_groups)
    got = {r.g: (r.qv, r.n, r.top) for r in out.collect()}
    assert got == _expected(q)


def test_median_is_the_middle_value_or_the_mean_of_two(spark):
    values = {"odd": [5.0, 1.5, 1.2], "even": [1.0, 9.0, 2.0, 30.0], "tied": [4.0] * 3 + [7.0], "one": [8.5], None: [3.0, 3.5]}
    rows = [(k, v) for k, vs in values.items() for v in vs] + [("odd", None), ("nothing", None)]
    df = spark.createDataFrame(rows, "k string, v double").withColumn("kind", F.struct("k"))
    found = {r.kind.k: r.m for r in median(df, ["kind"], "v", F.floor("v"), "m").collect()}
    assert found == {"odd": 1.5, "even": 5.5, "tied": 4.0, "one": 8.5, None: 3.25}


def test_resolution_times_of_types_by_hand(spark):
    # Made-up incidents: two of type Fire, resolved after 10 and 20 minutes, and one without a type, still active.
    reports = [("a", "Fire", 0, "Active"), ("a", "Fire", 10, "Resolved"), ("b", "Fire", 5, "Active"), ("b", "Fire", 25, "Resolved"),
               ("c", None, 0, "Active")]
    df = (spark.createDataFrame(reports, "incidentId string, type string, minute int, status string")
          .withColumn("timestamp", F.timestamp_seconds(F.col("minute") * 60)))
    found = {r.type: tuple(r)[1:] for r in incident_resolution_by_type(df).collect()}
    assert found == {"Fire": (2, 2, 1.0, 15.0, 15.0), None: (1, 0, 0.0, None, None)}

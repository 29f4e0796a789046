"""The skew-safe ordered helpers agree with plain whole-key computations.

Buckets are made tiny so every key spans many of them, and the input has ties,
repeated rows and nulls.
"""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlake.operators.sequence import BUCKET, running_max, running_totals, sessions, time_bucket, with_previous


def _events(spark, n=400, seed=3):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(n):
        key = rnd.choice(["hot", "hot", "hot", "a", "b", None])
        ts = base + dt.timedelta(seconds=rnd.choice([0, 60, 600, 1800, 1801, 3600, 7200]) * rnd.randint(0, 40))
        rows.append((key, ts, rnd.randint(-5, 5), f"id{rnd.randint(0, 50)}"))
    rows += rows[:20]  # exact repeats
    return spark.createDataFrame(rows, "k string, ts timestamp, v int, id string")


def test_running_totals_match_window(spark):
    df = _events(spark).where("k is not null").withColumn("seq", F.monotonically_increasing_id())
    got = running_totals(df, "k", ["seq"], {"s": F.col("v")}, F.floor(F.col("seq") / 7))
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("s", F.sum("v").over(w))
    assert got.select("k", "seq", "s").exceptAll(want.select("k", "seq", "s")).count() == 0
    assert got.count() == want.count()


def test_running_totals_attach_per_key_columns_and_keep_the_bucket(spark):
    df = _events(spark).where("k is not null").withColumn("seq", F.monotonically_increasing_id())
    keys = sorted(r.k for r in df.select("k").distinct().collect())
    labels = spark.createDataFrame([(k, f"label-{k}") for k in keys[1:]], "k string, label string")
    got = running_totals(df, "k", ["seq"], {"s": F.col("v")}, F.floor(F.col("seq") / 7),
                         per_key=labels, keep_bucket=True)
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = (df.withColumn("s", F.sum("v").over(w)).where(F.col("k") != keys[0])
            .withColumn("label", F.concat(F.lit("label-"), "k"))
            .withColumn(BUCKET, F.floor(F.col("seq") / 7)))
    cols = ["k", "seq", "s", "label", BUCKET]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_with_previous_matches_lag(spark):
    df = _events(spark).where("k is not null").dropDuplicates(["k", "ts", "id"])
    got = with_previous(df, "k", ["ts", "id"], ["v"], time_bucket("ts", 900))
    w = Window.partitionBy("k").orderBy("ts", "id", "v")
    want = df.withColumn("prev_v", F.lag("v").over(w))
    assert got.select("k", "ts", "id", "prev_v").exceptAll(want.select("k", "ts", "id", "prev_v")).count() == 0


def test_running_max_exclusive(spark):
    df = _events(spark).where("k is not null").withColumn("seq", F.monotonically_increasing_id())
    got = running_max(df, "k", ["seq"], "v", F.floor(F.col("seq") / 5), "m")
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w))
    assert got.select("seq", "m").exceptAll(want.select("seq", "m")).count() == 0


def _brute_sessions(pdf, gap, new_when_equal):
    out = []
    for key, g in pdf.dropna(subset=["k", "ts"]).groupby("k"):
        times = sorted(g["ts"])
        start = last = times[0]
        n = 1
        for t in times[1:]:
            d = (t - last).total_seconds()
            if d >= gap if new_when_equal else d > gap:
                out.append((key, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((key, start, last, n))
    return sorted(out)


def test_sessions_match_brute_force(spark):
    df = _events(spark)
    pdf = df.toPandas()
    pdf["ts"] = pd.to_datetime(pdf["ts"])
    for strict in (True, False):
        got = sessions(df.where("k is not null and ts is not null"), "k", "ts", 1800, new_when_equal=strict)
        rows = sorted((r.k, pd.Timestamp(r.session_start), pd.Timestamp(r.last_reading), r.readings)
                      for r in got.collect())
        assert rows == _brute_sessions(pdf, 1800, strict)

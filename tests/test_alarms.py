"""Silent-device alarms: late readings, batches and restarts."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlake.feeds import FEED_NAMES
from fleetlake.plans import streams
from fleetlake.session import join_path, new_work_dir
from fleetlake.sources.lake import read_feeds
from fleetlake.streaming import alarms
from fleetlake.streaming.runner import await_all


def minute(m):
    return dt.datetime(2024, 3, 1) + dt.timedelta(minutes=m)


def test_alarms_are_raised_withdrawn_and_settled(spark):
    # Made-up readings, one list per batch: the second shows device b silent, the third explains that silence.
    batches = [
        [("a", m) for m in range(0, 100, 10)] + [("b", 0), ("b", 10)],
        [("a", m) for m in range(100, 200, 10)] + [("b", 100)],
        [("b", 35), ("b", 60), ("b", 90), ("a", 200), (None, 500), ("a", None)],
        [("a", 9000), ("b", 9000)],
        [("a", 500)],  # more than three days late
    ]
    work = new_work_dir(spark, "alarms-test")
    run = alarms.alarm_batch_writer(work, 1800, 3 * 86400)
    found = []
    for i, rows in enumerate(batches):
        batch = spark.createDataFrame([(d, None if m is None else minute(m)) for d, m in rows], "deviceId string, timestamp timestamp")
        batch = batch.withColumn("feed", F.explode(F.array(*map(F.lit, FEED_NAMES))))
        for _ in range(2):  # a batch that runs again changes nothing
            run(batch, i)
        found.append(sorted((r.deviceId, r.last_seen, r.ended_at) for r in alarms.current_alarms(spark, work).collect()))
    end = [("a", minute(200), minute(9000)), ("b", minute(100), minute(9000))]
    assert found == [[("b", minute(10), None)], [("b", minute(10), minute(100)), ("b", minute(100), None)],
                     [("b", minute(100), None)], end, end]


def test_file_by_file_with_restarts_equals_one_pass(spark, sf0001):
    work = new_work_dir(spark, "alarms-restart")
    rows = [df.select(F.lit(f).alias("feed"), "deviceId", "timestamp") for f, df in read_feeds(spark, sf0001).items()]
    both = rows[0]
    for more in rows[1:]:
        both = both.unionByName(more)
    folder = join_path(work, "readings")
    # Newest last, so that no reading is too late.
    parts = both.repartitionByRange(4, F.col("timestamp"))
    parts = parts.withColumn("part", F.spark_partition_id()).cache()
    for i in range(4):
        parts.where(F.col("part") == i).drop("part").coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema("feed string, deviceId string, timestamp timestamp").parquet(folder)
        await_all([alarms.start_alarms(stream, join_path(work, "data"), join_path(work, "checkpoint"))])
    found, expected = alarms.current_alarms(spark, join_path(work, "data")), streams.silent_device_alarms(spark, sf0001)
    assert expected.count() == found.count() and expected.exceptAll(found).isEmpty()

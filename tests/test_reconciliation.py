"""Differences between topics and landed tables, counted in plain Python."""

import json

from pyspark.sql import functions as F

from fleetlake.feeds import FEED_NAMES
from fleetlake.operators.reconciliation import feed_differences
from fleetlake.sources.lake import read_feeds, read_table


def record(row):
    def comparable(name, value):
        if name == "location" and value:
            try:
                numbers = json.loads(value)
                if isinstance(numbers, list) and all(type(x) in (int, float) for x in numbers):
                    return tuple(map(float, numbers))
            except ValueError:
                pass
        return "NaN" if value != value else value
    return tuple(comparable(k, v) for k, v in row.asDict().items())


def test_repeated_rows_and_spelling_of_numbers(spark, sf0001):
    feeds = {f: df.limit(0) for f, df in read_feeds(spark, sf0001).items()}
    # Made-up readings.
    row = feeds["gps_data"].columns, spark.range(3).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in feeds["gps_data"].schema))
    topic = feeds | {"gps_data": row[1]}
    table = feeds | {"gps_data": row[1].limit(1)}
    found = feed_differences(topic, table).collect()
    assert [tuple(r) for r in found] == [("gps_data", None, None, None, 3, 1)] and set(feeds) == set(FEED_NAMES)
    vehicle = feeds["vehicle_data"].schema
    one, other = (spark.range(1).select(*((F.lit(text) if f.name == "location" else F.lit(None)).cast(f.dataType).alias(f.name) for f in vehicle))
                  for text in ("[1.0, 2]", "[1,2.00]"))
    assert feed_differences(feeds | {"vehicle_data": one}, feeds | {"vehicle_data": other}).isEmpty()

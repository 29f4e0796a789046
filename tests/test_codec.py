"""Decoding and encoding of feed messages, and location parsing."""

import datetime as dt
import json

from pyspark.sql import functions as F

from fleetlake.feeds import EMERGENCY, FEED_NAMES, FEED_SCHEMAS, VEHICLE, WEATHER
from fleetlake.functions.codec import decode_messages, decode_value, encode_value
from fleetlake.functions.geo import haversine_km, initial_bearing_deg, position
from fleetlake.plans.publishing import json_encode
from fleetlake.sources.lake import read_feeds

# Made-up payloads covering the decoder's edge cases.
PAYLOADS = [
    ('{"id":"a","location":[10.5, -20.25],"timestamp":"2024-01-01T08:00:00.123456"}',
     {"id": "a", "location": "[10.5,-20.25]", "timestamp": dt.datetime(2024, 1, 1, 8, 0, 0, 123456)}),
    ('{"id":"b","timestamp":"2024-01-01T08:00:00+02:00","speed":7}',
     {"id": "b", "timestamp": dt.datetime(2024, 1, 1, 6), "speed": 7}),
    ('{"id":"c","timestamp":"2024-01-01T08:00:00Z"}', {"id": "c", "timestamp": dt.datetime(2024, 1, 1, 8)}),
    ('{"id":"d","timestamp":"soon","speed":1}', {"id": "d", "timestamp": None, "speed": 1}),
    ('{"id":"e","speed":7.5,"year":"2020"}', {"id": "e", "speed": None, "year": None}),
    ('{"id":"f","speed":3000000000}', {"id": "f", "speed": None}),
    ('{"ID":"g","speed":1,"zz":2}', {"id": None, "speed": 1}),
    ('{"id":"None","make":"\\u00c6r\\u00f8"}', {"id": "None", "make": "Ærø"}),
    ("not json", {}), ('{"id":"h"', {}), ('[{"id":"i"}]', {}), ("{}", {}), ("", {}), (None, {}),
]


def test_decoder_edge_cases(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(p,) for p, _ in PAYLOADS], "value string")
    rows = df.select(decode_value(F.col("value"), VEHICLE).alias("r")).select("r.*").collect()
    for (_, expected), row in zip(PAYLOADS, rows):
        got = row.asDict()
        for name in VEHICLE.fieldNames():
            assert got[name] == expected.get(name), (expected, got)


def test_nan_and_integral_doubles(spark):
    df = spark.createDataFrame([('{"temperature":NaN,"AQI":3,"humidity":"5"}',)], "value string")
    row = df.select(decode_value(F.col("value"), WEATHER).alias("r")).select("r.*").first()
    assert row.temperature != row.temperature and row.AQI == 3.0 and row.humidity is None


def test_position_parsing(spark):
    texts = ["[1,2]", "[1,2,3]", '["1","2"]', "[NaN,2]", "x", None, "[1e400,2]", "[33.1, -117]", "[]"]
    df = spark.createDataFrame([(t,) for t in texts], "location string")
    got = [r.p for r in df.select(position("location").alias("p")).collect()]
    assert [None if p is None else (p.lat, p.lon) for p in got] == [
        (1.0, 2.0), None, None, None, None, None, None, (33.1, -117.0), None]


def test_geometry(spark):
    row = spark.range(1).select(
        haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("d"),
        initial_bearing_deg(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0)).alias("north"),
        initial_bearing_deg(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(-1.0)).alias("west")).first()
    assert abs(row.d - 111.19492664455873) < 1e-9
    assert abs(row.north) < 1e-9 and abs(row.west - 270.0) < 1e-9


def test_encode_decode_round_trip_every_feed(spark, sf0001):
    """Decoding json_encode's value with the table's schema gives the row back exactly."""
    from tests.conftest import data_root

    for folder in (sf0001, str(data_root() / "odd")):
        feeds = read_feeds(spark, folder)
        for name in FEED_NAMES:
            schema = FEED_SCHEMAS[name]
            back = (feeds[name].select(encode_value(schema).alias("value"))
                    .select(decode_value(F.col("value"), schema).alias("r")).select("r.*"))
            assert back.exceptAll(feeds[name]).count() == 0
            assert feeds[name].exceptAll(back).count() == 0


def test_json_encode_keys_and_nulls(spark, sf0001):
    """Every schema field in order, nulls written out, microsecond ISO times."""
    import json

    out = json_encode(spark, sf0001)
    feeds = read_feeds(spark, sf0001)
    assert out.count() == sum(df.count() for df in feeds.values())
    for row in out.where(F.col("topic") == "emergency_data").limit(50).collect():
        obj = json.loads(bytes(row.value).decode("utf-8"), object_pairs_hook=lambda kv: kv)
        assert [k for k, _ in obj] == EMERGENCY.fieldNames()
        ts = dict(obj)["timestamp"]
        assert ts is None or (len(ts) == 26 and ts[10] == "T")
        assert (row.key is None) == (dict(obj)["id"] is None)


def test_numeric_times_and_text_after_the_object(spark):
    # Made-up values: only the first two are exactly one object.
    values = ['{"id":"a","timestamp":"2024-03-01T00:00:00","speed":3}', ' {"id":"b","timestamp":1709251200,"speed":"x"} ',
              '{"id":"c"} more', '{"id":"c"},{"id":"d"}', '{"id":"c"}}', '{"id":"c"},"speed":1', '[{"id":"c"}]', "null", ""]
    rows = spark.createDataFrame([(v,) for v in values], "value string")
    found = decode_messages(rows, FEED_SCHEMAS["gps_data"]).select("id", F.col("timestamp").cast("string").alias("at"), "speed").collect()
    assert [tuple(r) for r in found] == [("a", "2024-03-01 00:00:00", 3), ("b", None, None)] + [(None, None, None)] * 7


def test_every_array_is_encoded_as_an_array(spark):
    texts = {"[1,2,3]": [1, 2, 3], "[ 1.5, -2 ]": [1.5, -2], "[]": [], '["a b"]': ["a b"], "[1,2": "[1,2", "[1] [2]": "[1] [2]", "near the river": "near the river"}
    rows = spark.createDataFrame([(t,) for t in texts], "location string").withColumns(
        {f.name: F.lit(None).cast(f.dataType) for f in FEED_SCHEMAS["vehicle_data"] if f.name != "location"})
    found = rows.select(encode_value(FEED_SCHEMAS["vehicle_data"]).cast("string").alias("v")).collect()
    assert [json.loads(r.v)["location"] for r in found] == list(texts.values())

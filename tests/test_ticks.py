"""Ticks whose feeds hold several rows."""

from fleetlake.feeds import FEED_NAMES, FEED_SCHEMAS
from fleetlake.operators.ticks import tick_reassembly


def test_of_tied_rows_the_one_with_a_value_is_used(spark):
    # Made-up readings of one tick: the least id comes twice, once without a speed.
    rows = {name: [] for name in FEED_NAMES}
    rows["vehicle_data"] = [{"id": "b", "speed": 90}, {"id": "a", "speed": None}, {"id": "a", "speed": 50}, {"id": None, "speed": 99}]
    rows["weather_data"] = [{"id": None, "AQI": 4.0, "location": "[1,2]"}, {"id": None, "AQI": float("nan"), "location": "[1,2]"}]
    feeds = {}
    for name, found in rows.items():
        schema = FEED_SCHEMAS[name]
        data = [tuple({"deviceId": "d", **r}.get(f) for f in schema.fieldNames()) for r in found]
        df = spark.createDataFrame(data, schema)
        feeds[name] = df.selectExpr(*("timestamp'2024-03-01' AS timestamp" if f == "timestamp" else f for f in df.columns))
    row, = tick_reassembly(feeds).collect()
    assert (row.speed, row.location) == (50, "[1,2]") and row.AQI != row.AQI

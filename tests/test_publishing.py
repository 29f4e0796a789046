"""Publishing to topics: routing, round trips and trip records."""

from pyspark.sql import functions as F

from fleetlake.feeds import FEED_NAMES, FEED_SCHEMAS
from fleetlake.functions.codec import decode_value
from fleetlake.plans import publishing, tracks as track_plans
from fleetlake.sources.lake import read_table


def test_topic_keyed_sink_returns_same_messages(spark, sf001):
    got = publishing.topic_keyed_sink(spark, sf001)
    want = read_table(spark, sf001, "feed_messages").select("topic", "key", "value")
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_replay_decodes_back_to_table(spark, sf001):
    got = publishing.replay_table_to_topic(spark, sf001, "emergency_data")
    table = read_table(spark, sf001, "emergency_data")
    back = got.select(decode_value(F.col("value"), FEED_SCHEMAS["emergency_data"]).alias("r")).select("r.*")
    assert got.count() == table.count()
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_journeys_to_feed_tables_keep_steps_before_arrival(spark, sf001):
    records = publishing.journeys_to_feed_tables(spark, sf001)
    kept = track_plans.trip_until_arrival(spark, sf001)
    assert records.count() == 5 * kept.count()
    assert records.select("id").distinct().count() == records.count()
    assert (records.select("journey_id", "seq").distinct()
            .exceptAll(kept.select("journey_id", "seq")).count()) == 0


def test_publish_journeys_decodes_back(spark, sf001):
    messages = publishing.publish_journeys_to_topics(spark, sf001)
    records = publishing.journeys_to_feed_tables(spark, sf001)
    assert messages.count() == records.count()
    assert messages.select("key").distinct().count() == messages.count()
    for feed in FEED_NAMES:
        schema = FEED_SCHEMAS[feed]
        back = (messages.where(F.col("topic") == feed)
                .select(decode_value(F.col("value"), schema).alias("r")).select("r.*"))
        want = records.where(F.col("feed") == feed).select(*schema.fieldNames())
        cols = [c for c in schema.fieldNames() if c != "location"]
        assert back.select(*cols).exceptAll(want.select(*cols)).count() == 0
        if "location" in schema.fieldNames():
            pos = lambda df: df.select(F.from_json("location", "array<double>").alias("p"))
            assert pos(back).exceptAll(pos(want)).count() == 0


def test_fan_out_rows_and_ids(spark, sf001):
    out = track_plans.feed_fan_out(spark, sf001)
    steps = read_table(spark, sf001, "journey_steps").join(
        read_table(spark, sf001, "journeys").select("journey_id"), "journey_id")
    n_steps = steps.select("journey_id", "seq").distinct().count()
    assert out.count() == 5 * n_steps
    assert out.select("id").distinct().count() == out.count()
    again = track_plans.feed_fan_out(spark, sf001)
    assert out.select("feed", "journey_id", "seq", "id").exceptAll(again.select("feed", "journey_id", "seq", "id")).count() == 0
    assert out.where((F.col("feed") == "gps_data") & F.col("vehicle_type").isNull()).count() == 0
    assert out.where((F.col("feed") == "gps_data") & F.col("location").isNotNull()).count() == 0

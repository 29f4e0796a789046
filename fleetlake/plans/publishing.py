"""Producer-side jobs: encode rows as keyed JSON messages and publish them to topics.

Publishing writes through the envelope-file transport (``sources.topics``) into a new
topics folder under the shared checkpoint folder; the same DataFrames go to a broker
with ``sources.topics.kafka_write``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.feeds import FEED_NAMES, FEED_SCHEMAS
from fleetlake.functions.codec import encode_key, encode_value
from fleetlake.operators import tracks
from fleetlake.operators.messages import encode_feed, json_encode as _json_encode
from fleetlake.plans.jobs import run_all
from fleetlake.session import join_path, new_work_dir, use_utc
from fleetlake.sources.lake import BACKLOG_TABLE, read_feeds, read_table
from fleetlake.sources.topics import read_topics, write_topics


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row as a ``topic, key, value`` message."""
    use_utc(spark)
    return _json_encode(read_feeds(spark, data_dir))


def topic_keyed_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the backlog's messages, each to the topic its row names; read the topics back."""
    use_utc(spark)
    topics_dir = join_path(new_work_dir(spark, "topics"), "topics")
    write_topics(read_table(spark, data_dir, BACKLOG_TABLE).select("topic", "key", "value"), topics_dir)
    return read_topics(spark, topics_dir).select("topic", "key", "value")


def replay_table_to_topic(spark: SparkSession, data_dir: str, table: str = "emergency_data") -> DataFrame:
    """Re-publish one landed table to its topic; read that topic back."""
    use_utc(spark)
    topics_dir = join_path(new_work_dir(spark, "replay"), "topics")
    write_topics(encode_feed(read_table(spark, data_dir, table), table), topics_dir)
    return read_topics(spark, topics_dir, [table]).select("topic", "key", "value")


def _trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.journeys_to_feed_records(read_table(spark, data_dir, "journeys"),
                                           read_table(spark, data_dir, "journey_steps"))


def journeys_to_feed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every trip up to arrival and write the five feed tables a fleet would have sent.

    The long form is written once (partitioned by feed), which cuts the lineage; each
    feed table is then a pruned read of its partition. Returns the long form."""
    use_utc(spark)
    work = new_work_dir(spark, "trip-feeds")
    staging = join_path(work, "records")
    _trip_records(spark, data_dir).write.partitionBy("feed").parquet(staging)
    records = spark.read.parquet(staging)

    def write_feed(feed: str):
        return lambda: (records.where(F.col("feed") == feed).select(*FEED_SCHEMAS[feed].fieldNames())
                        .write.parquet(join_path(work, "tables", feed)))

    run_all([write_feed(feed) for feed in FEED_NAMES])
    columns = _trip_records(spark, data_dir).columns
    return records.select(*columns)


def publish_journeys_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips up to arrival, as keyed JSON messages on their feeds' topics; read back."""
    use_utc(spark)
    records = _trip_records(spark, data_dir)
    value = reduce(lambda acc, feed: acc.when(F.col("feed") == feed, encode_value(FEED_SCHEMAS[feed])),
                   FEED_NAMES[1:], F.when(F.col("feed") == FEED_NAMES[0], encode_value(FEED_SCHEMAS[FEED_NAMES[0]])))
    messages = records.select(F.col("feed").alias("topic"), encode_key().alias("key"), value.alias("value"))
    topics_dir = join_path(new_work_dir(spark, "trip-topics"), "topics")
    write_topics(messages, topics_dir)
    return read_topics(spark, topics_dir).select("topic", "key", "value")

"""Operators over the raw topic backlog (the broker envelope of every message)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetlake.feeds import FEED_NAMES, FEED_SCHEMAS
from fleetlake.functions.codec import decode_value, encode_key, encode_value, is_object
from fleetlake.operators.quantiles import lower_quantile

# The fields every feed has, with the same types in all five schemas. Decoding a value
# with only these fields gives them exactly as the topic's full schema would: the decode
# is per field, and other fields are ignored either way.
COMMON_FIELDS = StructType([FEED_SCHEMAS["vehicle_data"][n] for n in ("id", "deviceId", "timestamp")])


def _text(value: Column) -> Column:
    return value.cast("string")


def _object_keys(text: Column) -> Column:
    """Field names of a text that is exactly one JSON object, null for anything else. Bare ``NaN`` and ``Infinity``, which the
    decoder reads but JSON proper lacks, are taken as nulls."""
    names = F.json_object_keys(F.regexp_replace(text, r"(:\s*)[-+]?(?:NaN|INF|Infinity)(?=\s*[,}])", "$1null"))
    return F.when(is_object(text), names)


def decode_common(messages: DataFrame) -> DataFrame:
    """``topic, partition, offset, id, deviceId, timestamp`` of every message; the three
    fields are null when the value does not decode or the topic is not a feed."""
    rec = F.when(F.col("topic").isin(FEED_NAMES), decode_value(F.col("value"), COMMON_FIELDS))
    return messages.select("topic", "partition", "offset", rec.alias("_r")).select(
        "topic", "partition", "offset", "_r.id", "_r.deviceId", "_r.timestamp")


def topic_offset_gaps(messages: DataFrame) -> DataFrame:
    """Per topic partition: first and last offset, messages present and offsets missing."""
    return (messages.groupBy("topic", "partition")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count(F.lit(1)).alias("messages"))
            .withColumn("missing_offsets",
                        F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")))


def delivery_lateness_by_topic(messages: DataFrame) -> DataFrame:
    """Per topic: messages with a decodable event time, those over an hour late, the
    exact lower median and the maximum of (broker time - event time) in seconds.

    One pass counts per (topic, whole second of lateness) with the other figures
    alongside, and totals them per topic while ranking the seconds; the median then
    reads only the one second that holds its rank. Topics are the five feeds, so the
    chosen second per topic is a table of at most five rows and is broadcast."""
    rec = F.when(F.col("topic").isin(FEED_NAMES), decode_value(F.col("value"), COMMON_FIELDS))
    late = (messages.select("topic", F.col("timestamp").alias("broker"), rec["timestamp"].alias("event"))
            .where(F.col("event").isNotNull())
            .select("topic", ((F.unix_micros("broker") - F.unix_micros("event")) / F.lit(1e6)).alias("lateness")))
    per_second = late.groupBy("topic", F.floor("lateness").alias("_c")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("lateness") > 3600, 1)).alias("_late"),
        F.max("lateness").alias("_max"))
    median = lower_quantile(
        late, ["topic"], "lateness", 0.5, F.floor("lateness"), "p50_seconds", per_bucket=per_second,
        group_totals={"messages": F.sum("_n"), "late_1h": F.sum("_late"), "max_seconds": F.max("_max")},
        few_groups=True)
    return median.select("topic", "messages", "late_1h", "p50_seconds", "max_seconds")


def _schema_names(topic: Column) -> Column:
    """Array of the topic's schema field names (null for a topic that is not a feed)."""
    expr = None
    for name in FEED_NAMES:
        names = F.array(*[F.lit(n) for n in FEED_SCHEMAS[name].fieldNames()])
        expr = F.when(topic == name, names) if expr is None else expr.when(topic == name, names)
    return expr


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Per topic and field: messages carrying a field outside the schema ('unknown') or
    lacking a schema field ('missing'). Values that are not JSON objects are ignored."""
    rows = (messages.where(F.col("topic").isin(FEED_NAMES))
            .select("topic", _object_keys(_text(F.col("value"))).alias("keys"),
                    _schema_names(F.col("topic")).alias("names"))
            .where(F.col("keys").isNotNull()))
    drift = rows.select("topic", F.explode(F.concat(
        F.transform(F.array_except("keys", "names"), lambda f: F.struct(f.alias("field"), F.lit("unknown").alias("kind"))),
        F.transform(F.array_except("names", "keys"), lambda f: F.struct(f.alias("field"), F.lit("missing").alias("kind"))),
    )).alias("d"))
    return drift.groupBy("topic", "d.field", "d.kind").agg(F.count(F.lit(1)).alias("messages"))


def _raw_schema(feed: str) -> StructType:
    return StructType([StructField(f.name, StringType()) for f in FEED_SCHEMAS[feed].fields])


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every message with ``reason``: why it is invalid, or null when it is valid.

    Reasons, first that applies: 'no_value' (null or empty value), 'not_object' (not a
    parseable JSON object), 'bad_field' (a field named as a schema column holds a value
    that column's type cannot read; JSON null is readable, so is NaN for doubles and any
    value for text), 'missing_key' (id, deviceId or timestamp absent, null or
    unreadable); messages of other topics get 'unknown_topic'.

    One pass over the backlog: each value is parsed, only for its own topic, into a
    typed struct and a raw-text struct (one column per feed), and the checks read
    those columns, so every value is parsed once per schema it needs.
    """
    text = _text(F.col("value"))
    topic = F.col("topic")
    parsed = messages.select(
        "*", _object_keys(text).alias("_keys"),
        *[F.when(topic == f, decode_value(text, FEED_SCHEMAS[f])).alias(f"_t_{f}") for f in FEED_NAMES],
        *[F.when(topic == f, F.from_json(text, _raw_schema(f))).alias(f"_r_{f}") for f in FEED_NAMES])

    def bad(f: str) -> Column:
        return reduce(lambda acc, c: acc | (F.col(f"_r_{f}.{c}").isNotNull() & F.col(f"_t_{f}.{c}").isNull()),
                      FEED_SCHEMAS[f].fieldNames(), F.lit(False))

    def missing(f: str) -> Column:
        return (F.col(f"_t_{f}.id").isNull() | F.col(f"_t_{f}.deviceId").isNull()
                | F.col(f"_t_{f}.timestamp").isNull())

    by_topic = lambda check: reduce(lambda acc, f: acc.when(topic == f, check(f)),
                                    FEED_NAMES[1:], F.when(topic == FEED_NAMES[0], check(FEED_NAMES[0])))
    reason = (F.when(~topic.isin(FEED_NAMES) | topic.isNull(), F.lit("unknown_topic"))
              .when(F.col("value").isNull() | (F.length(F.col("value")) == 0), F.lit("no_value"))
              .when(F.col("_keys").isNull(), F.lit("not_object"))
              .when(by_topic(bad), F.lit("bad_field"))
              .when(by_topic(missing), F.lit("missing_key")))
    helpers = ["_keys"] + [f"_t_{f}" for f in FEED_NAMES] + [f"_r_{f}" for f in FEED_NAMES]
    return parsed.withColumn("reason", reason).drop(*helpers)


def encode_feed(df: DataFrame, feed: str) -> DataFrame:
    """``topic, key, value`` messages of one feed's rows."""
    return df.select(F.lit(feed).alias("topic"), encode_key().alias("key"),
                     encode_value(FEED_SCHEMAS[feed]).alias("value"))


def json_encode(feeds: dict[str, DataFrame]) -> DataFrame:
    """Messages of every row of every landed feed table."""
    return reduce(DataFrame.unionByName, [encode_feed(df, name) for name, df in feeds.items()])

"""Backlog reports checked against brute-force Python over the same messages."""

import json
import math

from pyspark.sql import functions as F

from fleetlake.feeds import FEED_NAMES, FEED_SCHEMAS
from fleetlake.plans import analytics
from fleetlake.sources.lake import read_table


def _messages(spark, folder):
    return [r.asDict() for r in read_table(spark, folder, "feed_messages").collect()]


def _obj(value):
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def test_payload_schema_drift_brute_force(spark, sf001):
    want = {}
    for m in _messages(spark, sf001):
        obj = _obj(m["value"])
        if obj is None or m["topic"] not in FEED_NAMES:
            continue
        names = set(FEED_SCHEMAS[m["topic"]].fieldNames())
        for f in set(obj) - names:
            want[(m["topic"], f, "unknown")] = want.get((m["topic"], f, "unknown"), 0) + 1
        for f in names - set(obj):
            want[(m["topic"], f, "missing")] = want.get((m["topic"], f, "missing"), 0) + 1
    got = {(r.topic, r.field, r.kind): r.messages for r in analytics.payload_schema_drift(spark, sf001).collect()}
    assert got == want


def test_json_decode_ids(spark, sf001):
    got = {(r.topic, r.partition, r.offset): r.id for r in analytics.json_decode(spark, sf001).collect()}
    msgs = _messages(spark, sf001)
    assert len(got) == len(msgs)
    for m in msgs:
        obj = _obj(m["value"])
        expected = obj.get("id") if obj is not None and isinstance(obj.get("id"), str) else None
        if obj is not None:
            assert got[(m["topic"], m["partition"], m["offset"])] == expected


def test_delivery_lateness_brute_force(spark, sf001):
    decoded = analytics.json_decode(spark, sf001).select("topic", "partition", "offset", F.col("timestamp").alias("event"))
    joined = read_table(spark, sf001, "feed_messages").join(decoded, ["topic", "partition", "offset"])
    per_topic = {}
    for r in joined.where("event is not null").collect():
        late = (r.timestamp - r.event).total_seconds()
        per_topic.setdefault(r.topic, []).append(late)
    got = {r.topic: r for r in analytics.delivery_lateness_by_topic(spark, sf001).collect()}
    assert set(got) == set(per_topic)
    for topic, values in per_topic.items():
        values.sort()
        row = got[topic]
        assert row.messages == len(values)
        assert row.late_1h == sum(v > 3600 for v in values)
        assert math.isclose(row.p50_seconds, values[math.ceil(len(values) / 2) - 1], abs_tol=1e-6)
        assert math.isclose(row.max_seconds, values[-1], abs_tol=1e-6)

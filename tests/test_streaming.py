"""Streaming results do not depend on micro-batch boundaries.

Each table is split, in stored order, into several files with increasing modification
times; streaming one file per micro-batch must give what one batch gives.
"""

import os
import time

import pyarrow.parquet as pq
import pytest

from fleetlake.plans import streams
from fleetlake.session import join_path, new_work_dir
from fleetlake.streaming import aggregations, changelog, dedupe, late_rows, sessions
from fleetlake.streaming.runner import await_all
from fleetlake.streaming.sources import POSITION, stream_feed


def _split(spark, folder, feed, parts=4):
    table = pq.read_table(os.path.join(folder, f"{feed}.parquet"))
    out = new_work_dir(spark, f"split-{feed}")
    os.makedirs(out)
    step = -(-table.num_rows // parts)
    now = time.time() - 1000
    for i in range(parts):
        path = os.path.join(out, f"chunk-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (now + i, now + i))
    return out


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_tumbling_windows_any_batching(spark, sf001):
    folder = _split(spark, sf001, "gps_data")
    work = new_work_dir(spark, "win")
    stream = aggregations.speed_tumbling_windows(stream_feed(spark, folder, "gps_data", "*.parquet", max_files_per_trigger=1),
                                                 lateness="3650 days")
    await_all([changelog.start_changelog(stream, join_path(work, "log"), join_path(work, "ck"))])
    got = changelog.latest(spark, join_path(work, "log"), ["window_start", "vehicle_type"],
                           "window_start timestamp, window_end timestamp, vehicle_type string, readings bigint, avg_speed double")
    assert len([n for n in os.listdir(join_path(work, "log")) if n.startswith("batch=")]) >= 4
    _same(got, streams.stream_speed_tumbling_windows(spark, sf001))


def test_sessions_any_batching(spark, sf001):
    folder = _split(spark, sf001, "vehicle_data", parts=5)
    work = new_work_dir(spark, "sess")
    q = sessions.start_sessions(stream_feed(spark, folder, "vehicle_data", "*.parquet", max_files_per_trigger=1), join_path(work, "d"),
                                join_path(work, "ck"), lateness_seconds=3650 * 86400)
    await_all([q])
    _same(sessions.current_sessions(spark, join_path(work, "d")), streams.stream_device_session_windows(spark, sf001))


def test_sessions_close_behind_watermark(spark, sf001):
    """With the default lateness, closed sessions are final and open ones still reported."""
    folder = _split(spark, sf001, "vehicle_data", parts=5)
    work = new_work_dir(spark, "sess2")
    await_all([sessions.start_sessions(stream_feed(spark, folder, "vehicle_data", "*.parquet", max_files_per_trigger=1),
                                       join_path(work, "d"), join_path(work, "ck"))])
    got = sessions.current_sessions(spark, join_path(work, "d"))
    closed = spark.read.parquet(join_path(work, "d", sessions.CLOSED))
    assert closed.count() > 0
    assert got.select("deviceId", "session_start").distinct().count() == got.count()


def test_late_rows_any_batching(spark, sf001):
    folder = _split(spark, sf001, "vehicle_data", parts=6)
    work = new_work_dir(spark, "late")
    await_all([late_rows.start_late_split(stream_feed(spark, folder, "vehicle_data", "*.parquet", max_files_per_trigger=1),
                                          join_path(work, "d"), join_path(work, "ck"))])
    got = spark.read.parquet(join_path(work, "d", late_rows.LATE)).select("id", "deviceId", "timestamp", "behind_seconds")
    main = spark.read.parquet(join_path(work, "d", late_rows.MAIN))
    _same(got, streams.stream_late_rows_dropped(spark, sf001))
    assert got.count() + main.count() == spark.read.parquet(folder).count()


def test_dedupe_any_batching(spark, sf001):
    folder = _split(spark, sf001, "gps_data", parts=4)
    work = new_work_dir(spark, "dd")
    await_all([dedupe.start_first_arrivals(stream_feed(spark, folder, "gps_data", "*.parquet", max_files_per_trigger=1),
                                           join_path(work, "out"), join_path(work, "ck"))])
    got = spark.read.parquet(join_path(work, "out")).drop("batch")
    assert len([n for n in os.listdir(join_path(work, "out")) if n.startswith("batch=")]) >= 4
    _same(got, streams.stream_dedupe_by_id(spark, sf001))


def test_dedupe_first_row_wins_within_and_across_batches(spark):
    # Made-up GPS records: id "a" twice in one file (first copy must win), then again in
    # a later file with a smaller speed (must not replace it).
    import pyarrow as pa

    folder = new_work_dir(spark, "dd-made")
    os.makedirs(folder)
    cols = ["id", "deviceId", "speed"]
    batches = [[("a", "d1", 10), ("b", "d1", 11), ("a", "d2", 12)], [("a", "d3", 1), ("c", "d1", 13)]]
    now = time.time() - 100
    for i, rows in enumerate(batches):
        types = {"id": pa.string(), "deviceId": pa.string(), "speed": pa.int32()}
        table = pa.table({c: pa.array([r[j] for r in rows], types[c]) for j, c in enumerate(cols)})
        table = table.append_column("timestamp", pa.array([None] * len(rows), pa.timestamp("us", tz="UTC")))
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table, path)
        os.utime(path, (now + i, now + i))
    work = new_work_dir(spark, "dd-made-out")
    await_all([dedupe.start_first_arrivals(stream_feed(spark, folder, "gps_data", "*.parquet", max_files_per_trigger=1),
                                           join_path(work, "out"), join_path(work, "ck"))])
    got = {r.id: (r.deviceId, r.speed) for r in spark.read.parquet(join_path(work, "out")).collect()}
    assert got == {"a": ("d1", 10), "b": ("d1", 11), "c": ("d1", 13)}


def test_incident_state_any_order(spark, sf001):
    folder = _split(spark, sf001, "emergency_data", parts=3)
    work = new_work_dir(spark, "inc")
    stream = aggregations.incident_state(stream_feed(spark, folder, "emergency_data", "*.parquet", max_files_per_trigger=1))
    await_all([changelog.start_changelog(stream, join_path(work, "log"), join_path(work, "ck"))])
    got = changelog.latest(spark, join_path(work, "log"), ["incidentId"],
                           "incidentId string, status string, last_reported timestamp, reports bigint, is_active boolean")
    _same(got, streams.stream_active_incident_state(spark, sf001))

"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import duckdb

TABLES = ["vehicle_data", "gps_data", "traffic_data", "weather_data", "emergency_data",
          "feed_messages", "journeys", "journey_steps", "speed_limits"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    # One thread keeps scans in stored order for the queries defined by stored order.
    con.execute("SET threads = 1")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("f", float(v))
    if hasattr(v, "__float__") and not isinstance(v, str):
        return ("f", float(v))
    return ("s", v)


def _key(row):
    return tuple((x[0], round(x[1], 6)) if x and x[0] == "f" else x for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_result, duck_result, rel: float = 1e-9, abs_tol: float = 1e-9):
    scols, srows = spark_result
    dcols, drows = duck_result
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    assert len(srows) == len(drows), f"row counts differ: {len(srows)} vs {len(drows)}"
    a = sorted((tuple(_norm(v) if v is not None else ("null",) for v in r) for r in srows), key=lambda r: repr(_key(r)))
    b = sorted((tuple(_norm(v) if v is not None else ("null",) for v in r) for r in drows), key=lambda r: repr(_key(r)))
    for x, y in zip(a, b):
        for u, w in zip(x, y):
            if u[0] == "f" and w[0] == "f":
                assert math.isclose(u[1], w[1], rel_tol=rel, abs_tol=abs_tol), f"{x} != {y}"
            else:
                assert u == w, f"{x} != {y}"

"""The five telemetry feeds and their declared schemas.

A feed's name is also its topic name, its landed table name and its directory name.
Column order and spelling (``deviceId``, ``vehicle_type``, ``fueltype``, ``AQI``) are the
feeds' own and part of the contract: JSON field matching is case-sensitive. Every column
is nullable, because a permissive decode turns bad payloads into nulls.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, I, D, T = StringType(), IntegerType(), DoubleType(), TimestampType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


VEHICLE = _schema(
    ("id", S), ("deviceId", S), ("timestamp", T), ("location", S), ("speed", I),
    ("direction", S), ("make", S), ("model", S), ("year", I), ("fueltype", S),
)
GPS = _schema(
    ("id", S), ("deviceId", S), ("timestamp", T), ("speed", I), ("direction", S),
    ("vehicle_type", S),
)
TRAFFIC = _schema(
    ("id", S), ("deviceId", S), ("location", S), ("cameraId", S), ("timestamp", T),
    ("snapshot", S),
)
WEATHER = _schema(
    ("id", S), ("deviceId", S), ("location", S), ("timestamp", T), ("temperature", D),
    ("weather_condition", S), ("windSpeed", D), ("humidity", I), ("precipitation", D),
    ("AQI", D),
)
EMERGENCY = _schema(
    ("id", S), ("deviceId", S), ("incidentId", S), ("type", S), ("location", S),
    ("timestamp", T), ("status", S),
)

# Feed name -> schema, in the canonical feed order used by every multi-feed report.
FEED_SCHEMAS: dict[str, StructType] = {
    "vehicle_data": VEHICLE,
    "gps_data": GPS,
    "traffic_data": TRAFFIC,
    "weather_data": WEATHER,
    "emergency_data": EMERGENCY,
}
FEED_NAMES: list[str] = list(FEED_SCHEMAS)

# The broker envelope of one message, as the topic transport stores and returns it.
ENVELOPE = _schema(
    ("key", BinaryType()), ("value", BinaryType()), ("topic", S), ("partition", I),
    ("offset", LongType()), ("timestamp", T), ("timestampType", I),
)

# Every column of every feed, matched by name, in first-seen feed order: the long form
# used when the five feeds are stacked into one table.
LONG_COLUMNS: dict[str, object] = {}
for _feed_schema in FEED_SCHEMAS.values():
    for _field in _feed_schema.fields:
        LONG_COLUMNS.setdefault(_field.name, _field.dataType)

# Default for a GPS record whose vehicle type is not known.
DEFAULT_VEHICLE_TYPE = "private"


def feed_schema(feed: str) -> StructType:
    """Declared schema of one feed; raises for an unknown feed name."""
    try:
        return FEED_SCHEMAS[feed]
    except KeyError:
        raise ValueError(f"unknown feed {feed!r}; expected one of {FEED_NAMES}") from None

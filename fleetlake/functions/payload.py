"""Whole message payloads as VARIANT values: every field, known or not, under its own name and type.

Any field can be queried from the landed payloads, also one that devices only start to
send later. Names are exact; of a repeated name the last value counts, for which Spark
must allow repeated names where the payload is read (``duplicate_names_allowed``).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from fleetlake.functions.codec import only_value

_DUPLICATES_CONF = "spark.sql.variant.allowDuplicateKeys"
_FIELDS = "map<string, variant>"


@contextmanager
def duplicate_names_allowed(spark: SparkSession) -> Iterator[None]:
    """Let payloads repeat field names while queries that read them run."""
    before = spark.conf.get(_DUPLICATES_CONF)
    spark.conf.set(_DUPLICATES_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_DUPLICATES_CONF, before)


def payload(value: Column) -> Column:
    """The JSON object that a message value (UTF-8, binary or string) holds, null if it isn't exactly one."""
    return only_value(value.cast("string"), VariantType(), lambda v: F.when(F.try_variant_get(v, "$", _FIELDS).isNotNull(), v))


def with_payload(messages: DataFrame) -> DataFrame:
    """Messages as they are landed: where they stood in the topic, the broker's time, and the ``payload``."""
    return messages.select("topic", "partition", "offset", F.col("timestamp").alias("sent_at"), payload(F.col("value")).alias("payload"))


def field_names(of: Column) -> Column:
    """The distinct top-level field names of a payload."""
    return F.map_keys(F.try_variant_get(of, "$", _FIELDS))


def field_text(of: Column, name: str) -> Column:
    """A payload's top-level field: text as it is, anything else as JSON, null if absent or JSON null."""
    field = F.element_at(F.try_variant_get(of, "$", _FIELDS), F.lit(name))
    kind = F.schema_of_variant(field)
    return (F.when(kind == "VOID", F.lit(None)).when(kind.isin("STRING", "DOUBLE"), F.try_variant_get(field, "$", "string"))
            .otherwise(F.to_json(field)))

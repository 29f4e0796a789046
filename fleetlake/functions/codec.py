"""JSON codec between feed rows and message values.

Decoding is Spark's permissive ``from_json`` against the feed's declared schema, so it
stays inside the JVM and works the same on batch and streaming DataFrames:

- field names match columns case-sensitively; unknown fields are ignored;
- a field of the wrong JSON type (text for a number, a fraction or an out-of-range
  number for an int) becomes null while the other fields are kept;
- an integral number is accepted for a double, and ``NaN`` reads as NaN;
- times are text: those without a zone are read in the session zone (UTC), those with a
  zone are converted to UTC, and a number is no time;
- ``location`` arrives as a JSON array and is kept as its compact JSON text;
- a value that is null, empty, unparseable or not exactly one object (text after the
  object included) yields a null struct, which flattens to an all-null row. No message
  is ever dropped by the decoder.

Encoding is ``to_json`` over the schema's fields in order, with nulls written out,
six fraction digits on timestamps and ``location`` turned back into a number array,
so that decoding an encoded row gives the row back exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructField, StructType, TimestampType, VariantType

# Writer options that make encoding lossless: microsecond timestamps with no zone
# (the session zone is UTC) and null fields written as JSON null.
ENCODE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}

def only_value(text: Column, data_type: DataType, use: Callable[[Column], Column]) -> Column:
    """``use`` of the one JSON value that ``text`` holds, or null if it holds none, several or other text.

    The parser stops at the end of a value. So the text is put into an array that something follows: anything
    after the value then spoils the whole.
    """
    around = StructType([StructField("values", ArrayType(data_type)), StructField("end", BooleanType())])
    whole = F.from_json(F.concat(F.lit('{"values":['), text, F.lit('],"end":true}')), around)
    # As array functions, these evaluate the parsed text once.
    found = F.filter(F.array(whole), lambda r: r["end"] & (F.size(r["values"]) == 1))
    return F.get(F.transform(found, lambda r: use(F.get(r["values"], F.lit(0)))), F.lit(0))


def is_object(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON object."""
    return F.coalesce(only_value(text, StructType([StructField("_", BooleanType())]), lambda v: v.isNotNull()), F.lit(False))


def decode_value(value: Column, schema: StructType) -> Column:
    """Struct column decoded from a UTF-8 JSON message value (binary or string)."""
    timed = {f.name for f in schema if isinstance(f.dataType, TimestampType)}
    # The parser would read numbers as times too, so it leaves times as they are.
    raw = StructType([StructField(f.name, VariantType() if f.name in timed else f.dataType) for f in schema])

    def field(record: Column, name: str) -> Column:
        found = record[name]
        if name in timed:
            found = F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(found, "$", "string").try_cast("timestamp"))
        return found.alias(name)

    return only_value(value.cast("string"), raw, lambda r: F.when(r.isNotNull(), F.struct(*(field(r, f.name) for f in schema))))


def decode_messages(messages, schema: StructType, keep: tuple[str, ...] = ()):
    """Flatten decoded values into the schema's columns, keeping ``keep`` envelope columns."""
    return messages.select(
        *[F.col(c) for c in keep],
        decode_value(F.col("value"), schema).alias("_record"),
    ).select(*[F.col(c) for c in keep], "_record.*")


def _json_object(names: list[str]) -> Column:
    return F.to_json(F.struct(*[F.col(n) for n in names]), ENCODE_OPTIONS)


def _location_json(location: Column) -> Column:
    """JSON for the location field: the stored text itself when it is a JSON array (so its
    numbers read back unchanged), a JSON string for any other text, else null."""
    # Of the arrays that hold numbers alone, white space is left out as the decoder does.
    numbers = location.rlike(r"^[\s\[\],0-9.eE+-]*$")
    is_array = location.rlike(r"^\s*\[") & F.coalesce(only_value(location, VariantType(), lambda v: v.isNotNull()), F.lit(False))
    # to_json of {"v": text} is '{"v":"..."}'; from character 6 on, less the closing
    # brace, it is the text as a quoted JSON string.
    quoted = F.to_json(F.struct(location.alias("v")))
    return (
        F.when(is_array & numbers, F.regexp_replace(location, r"\s", ""))
        .when(is_array, location)
        .when(location.isNotNull(), quoted.substr(F.lit(6), F.length(quoted) - F.lit(6)))
        .otherwise(F.lit("null"))
    )


def encode_value(schema: StructType, location_col: str = "location") -> Column:
    """UTF-8 JSON value of the current row's schema fields in order, as binary.

    ``location`` is written as the array its text holds, every other field by ``to_json``
    with nulls kept and microsecond timestamps.
    """
    names = schema.fieldNames()
    if location_col not in names:
        text = _json_object(names)
    else:
        i = names.index(location_col)
        before, after = names[:i], names[i + 1:]
        # '{"a":..,"b":..}' -> '{"a":..,"b":..' ; then ',"location":[..]' ; then ',"c":..}'
        head = F.regexp_replace(_json_object(before), "}$", ",") if before else F.lit("{")
        tail = F.regexp_replace(_json_object(after), "^[{]", ",") if after else F.lit("}")
        text = F.concat(head, F.lit(f'"{location_col}":'), _location_json(F.col(location_col)), tail)
    return F.encode(text, "UTF-8").cast("binary")


def encode_key(id_col: str = "id") -> Column:
    """Message key: the record id as UTF-8 bytes, null when the id is null."""
    return F.encode(F.col(id_col), "UTF-8").cast("binary")

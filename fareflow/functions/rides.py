"""The ride record and its JSON line encoding.

A feed line is one JSON object with five fields.  Decoding is lenient: a
field of the wrong JSON type becomes null while the other fields are kept,
and a line that is not a JSON object becomes a row of nulls with
``parse_ok = false``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.functions.calendar import utc_text

# The five fields of a ride line, with the types the jobs declare for them.
RIDE_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("driver_id", T.IntegerType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

RIDE_FIELDS = [f.name for f in RIDE_SCHEMA.fields]

_CORRUPT = "_corrupt_line"
_PARSE_SCHEMA = T.StructType(RIDE_SCHEMA.fields + [T.StructField(_CORRUPT, T.StringType())])
_STRICT = {"allowSingleQuotes": "false"}
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT} | _STRICT


def decode_ride(value: Column, extra: Sequence[T.StructField] = ()) -> Column:
    """Decode a JSON line into ``struct<RIDE_SCHEMA fields..., extra fields..., parse_ok>``.

    Spark's JSON reader matches field names case-sensitively, turns a value of
    the wrong type (a quoted number, a fraction or an out-of-range number for
    ``driver_id``) into null and reads a bare ``NaN`` as NaN.  Numbers in text
    fields keep the text they were written in.  The reader ignores what follows
    the first object of a line, so a line is checked again as a list with one
    object; clean lines with a single pair of braces skip that second parse.
    """
    parsed = F.from_json(value, T.StructType([*_PARSE_SCHEMA, *extra]), _PARSE_OPTIONS)
    clean = parsed.isNotNull() & parsed[_CORRUPT].isNull() & value.rlike(r"^\s*\{[^{}]*\}\s*$")
    parse_ok = F.when(clean, F.lit(True)).otherwise(is_json_object(value))
    fields = []
    for name in [*RIDE_FIELDS, *(f.name for f in extra)]:
        field = parsed[name]
        if name in NUMBER_FIELDS or any(f.name == name and f.dataType == T.DoubleType() for f in extra):
            field = _not_from_text(field, value, name)
        elif name in TEXT_FIELDS:
            field = _as_written(field, value, name)
        fields.append(F.when(parse_ok, field).alias(name))
    return F.struct(*fields, parse_ok.alias("parse_ok"))


TEXT_FIELDS = ("trip_id", "timestamp")


def _as_written(field: Column, value: Column, name: str) -> Column:
    """The text of a number sent for a text field, which the JSON reader would write anew (12.50 as 12.5)."""
    written = F.regexp_extract(value, '"' + name + r'"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    return F.when(field.rlike(r"^-?[0-9][0-9.eE+-]*$") & (written != ""), written).otherwise(field)


# Measures, which must be JSON numbers.
NUMBER_FIELDS = ("distance_km", "fare_amount")


def _not_from_text(field: Column, value: Column, name: str) -> Column:
    """Null for a measure sent as a quoted string.

    The JSON reader turns any other string into null but reads the quoted
    words ``"NaN"`` and ``"Infinity"`` as numbers; only a non-finite result
    needs the check, so the line is searched for a quoted value only then.
    """
    non_finite = F.isnan(field) | (F.abs(field) == F.lit(float("inf")))
    quoted = value.rlike('"' + name + r'"\s*:\s*"')
    return F.when(non_finite & quoted, F.lit(None).cast("double")).otherwise(field)


def encode_ride(
    trip_id: Column,
    driver_id: Column,
    distance_km: Column,
    fare_amount: Column,
    event_time: Column,
) -> Column:
    """One JSON line with exactly the five ride keys; nulls are written as null.

    The timestamp is the UTC wall clock to the second, the format the feed
    uses, so decoding the line gives the same ride back.
    """
    record = F.struct(
        trip_id.alias("trip_id"),
        driver_id.alias("driver_id"),
        distance_km.alias("distance_km"),
        fare_amount.alias("fare_amount"),
        utc_text(event_time).alias("timestamp"),
    )
    return F.to_json(record, {"ignoreNullFields": "false"})


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object (white space around it allowed).

    The reader stops at a closing bracket, so a text that closes the list itself
    could hide what follows; the text must also fit before another field.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", _STRICT)
    followed = F.from_json(F.concat(F.lit('{"text":'), text, F.lit(',"end":1}')), "end int", _STRICT)
    single = (F.size(parsed) == 1) & F.get(parsed, F.lit(0)).isNotNull() & (followed["end"] == 1)
    return F.coalesce(single, F.lit(False))

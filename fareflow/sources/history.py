"""Ride history: CSV text in, typed rides out, rejects with a reason.

The history is exported as CSV with a header and every column read as text
(no inference).  Typing is lenient (see ``fareflow.functions.parsing``): a
malformed value becomes null.  A row is accepted when it has a trip id, a
distance, a fare and an event time; every other row is rejected with the
first rule it fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.operators.projection import unnest_once
from fareflow.functions.parsing import (
    parse_driver,
    parse_event_time,
    parse_number,
    strip_blanks,
)

HISTORY_COLUMNS = ["trip_id", "driver_id", "distance_km", "fare_amount", "timestamp"]

# The declared CSV schema: five text columns, named by the header.
HISTORY_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in HISTORY_COLUMNS])

# Options that read back exactly what a CSV writer wrote: quoted fields may
# span lines, blanks around values are data, and an empty field is null.
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

REJECT_REASONS = ["header", "no_trip_id", "bad_time", "bad_distance", "bad_fare"]


def read_history_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read history CSV files with the declared all-text schema."""
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.options(**CSV_READ_OPTIONS).schema(HISTORY_TEXT_SCHEMA).csv(list(paths))


TYPED_FIELDS = ("driver", "distance", "fare", "event_time")


def type_history(text: DataFrame, fields: tuple[str, ...] = TYPED_FIELDS) -> DataFrame:
    """Keep the five text columns and add the typed ``fields``.

    The typed fields are ``driver, distance, fare, event_time``; a job that
    needs only some of them names them, so the others are not parsed.
    """
    parsers = {
        "driver": lambda: parse_driver(F.col("driver_id")),
        "distance": lambda: parse_number(F.col("distance_km")),
        "fare": lambda: parse_number(F.col("fare_amount")),
        "event_time": lambda: parse_event_time(F.col("timestamp")),
    }
    typed = F.struct(*[parsers[name]().alias(name) for name in TYPED_FIELDS if name in fields])
    return unnest_once(text, HISTORY_COLUMNS, typed)


def _is_header() -> Column:
    checks = [F.coalesce(F.col(c) == F.lit(c), F.lit(False)) for c in HISTORY_COLUMNS]
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def history_reject_reason() -> Column:
    """First failed rule of a typed history row, or null when it is accepted."""
    trip = strip_blanks(F.col("trip_id"))
    return (
        F.when(_is_header(), F.lit("header"))
        .when(trip.isNull() | (trip == ""), F.lit("no_trip_id"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
        .when(F.col("distance").isNull(), F.lit("bad_distance"))
        .when(F.col("fare").isNull(), F.lit("bad_fare"))
    )


def validate_history(typed: DataFrame) -> DataFrame:
    """Typed history with a ``reason`` column (null for accepted rows)."""
    return typed.withColumn("reason", history_reject_reason())


def accepted_history(validated: DataFrame) -> DataFrame:
    """The rides table: accepted rows, trip id trimmed and lower-cased."""
    return validated.where(F.col("reason").isNull()).select(
        F.lower(strip_blanks(F.col("trip_id"))).alias("trip_id"),
        F.col("driver").alias("driver_id"),
        F.col("distance").alias("distance_km"),
        F.col("fare").alias("fare_amount"),
        F.col("event_time"),
    )


def rejected_history(validated: DataFrame) -> DataFrame:
    """The quarantine: rejected rows as received, with their reason."""
    return validated.where(F.col("reason").isNotNull()).select(*HISTORY_COLUMNS, "reason")


def fare_training_rows(typed: DataFrame) -> DataFrame:
    """History rows usable for the fare model: valid distance and fare."""
    return typed.where(F.col("distance").isNotNull() & F.col("fare").isNotNull()).select(
        F.col("distance").alias("distance_km"), F.col("fare").alias("fare_amount")
    )


def fare_training_candidates(typed: DataFrame) -> DataFrame:
    """Every history row, with distance and fare both null unless both are valid.

    A fit over these rows uses the valid ones and counts the others as
    excluded in the same pass.
    """
    valid = F.col("distance").isNotNull() & F.col("fare").isNotNull()
    return typed.select(
        F.when(valid, F.col("distance")).alias("distance_km"), F.when(valid, F.col("fare")).alias("fare_amount")
    )


def timed_fares(typed: DataFrame) -> DataFrame:
    """History rows with a valid fare and event time."""
    return typed.where(F.col("fare").isNotNull() & F.col("event_time").isNotNull()).select(
        F.col("event_time"), F.col("fare").alias("fare_amount")
    )

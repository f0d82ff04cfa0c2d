"""Ride feed: JSON lines in, typed rides out, rejects with a reason.

Every feed line carries its delivery offset (``line_id``), its arrival
micro-batch (``batch_id``) and its arrival time.  Decoding is lenient
(``fareflow.functions.rides.decode_ride``); the event time is typed with the
same rules as the history.  A line is accepted when it is a JSON object with
a trip id, an event time, and a distance and fare that are numbers other
than NaN.  Works the same on a table and on a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.functions.parsing import parse_event_time
from fareflow.functions.rides import RIDE_FIELDS, decode_ride
from fareflow.operators.projection import unnest_once

FEED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

FEED_KEYS = ["line_id", "batch_id", "received_at"]

REJECT_REASONS = ["not_json_object", "no_trip_id", "bad_time", "bad_distance", "bad_fare"]


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """The feed as a table."""
    return spark.read.parquet(path)


def _typed_lines(feed: DataFrame, keep: list[str], with_time: bool, extra: Sequence[T.StructField] = ()) -> DataFrame:
    decoded = feed.select(*keep, decode_ride(F.col("value"), extra).alias("_ride"))
    fields = [F.col(f"_ride.{name}").alias(name) for name in [*RIDE_FIELDS, *(f.name for f in extra), "parse_ok"]]
    if with_time:
        fields.append(parse_event_time(F.col("_ride.timestamp")).alias("event_time"))
    return unnest_once(decoded, keep, F.struct(*fields))


def decode_feed(feed: DataFrame, keep_value: bool = False) -> DataFrame:
    """One row per line: delivery columns, the five ride fields, ``parse_ok``.

    With ``keep_value`` the raw line is kept too, for quarantining it as received.
    """
    return _typed_lines(feed, [*FEED_KEYS, "value"] if keep_value else FEED_KEYS, with_time=False)


def _usable(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def feed_reject_reason() -> Column:
    """First failed rule of a decoded line, or null when it is accepted."""
    return (
        F.when(~F.col("parse_ok"), F.lit("not_json_object"))
        .when(F.col("trip_id").isNull(), F.lit("no_trip_id"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
        .when(~_usable(F.col("distance_km")), F.lit("bad_distance"))
        .when(~_usable(F.col("fare_amount")), F.lit("bad_fare"))
    )


def validate_feed(feed: DataFrame, extra: Sequence[T.StructField] = ()) -> DataFrame:
    """Decoded lines with ``event_time`` and ``reason`` (null when accepted).

    The raw ``value`` is kept so rejected lines can be quarantined as received.
    ``extra`` names optional fields of a line to decode as well.
    """
    typed = _typed_lines(feed, [*FEED_KEYS, "value"], with_time=True, extra=extra)
    return typed.withColumn("reason", feed_reject_reason())


ACCEPTED_COLUMNS = [
    "line_id",
    "batch_id",
    "received_at",
    "trip_id",
    "driver_id",
    "distance_km",
    "fare_amount",
    "event_time",
]


def accepted_feed(validated: DataFrame) -> DataFrame:
    """The rides table rows: one per accepted line."""
    return validated.where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)


def rejected_feed(validated: DataFrame) -> DataFrame:
    """The quarantine rows: rejected lines as received, with their reason."""
    return validated.where(F.col("reason").isNotNull()).select(
        "line_id", "batch_id", "value", "reason"
    )


def typed_feed(feed: DataFrame) -> DataFrame:
    """Decoded lines with their event time (null when not valid)."""
    return _typed_lines(feed, FEED_KEYS, with_time=True)


def timed_feed(feed: DataFrame) -> DataFrame:
    """Decoded lines that have a valid event time (fare may be null or NaN)."""
    decoded = _typed_lines(feed, FEED_KEYS, with_time=True)
    return decoded.where(F.col("event_time").isNotNull())

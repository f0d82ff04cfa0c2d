"""Seeded synthetic rides, generated in parallel.

Every value is derived from ``md5(seed, field, row id)``, so a row does not
depend on how the id range is split into partitions: the same ``(n, seed)``
gives the same table on any cluster.  Value ranges follow the live feed:
driver 1 to 100, distance 1 to 50 km and fare 5 to 150 with two decimals,
one ride per ``step_seconds`` from ``start``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.calendar import utc_text


def _hash(seed: int, field: str) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), F.col("id").cast("string")))


def _uniform(seed: int, field: str) -> Column:
    """A number in [0, 1) from the first 32 bits of the field's hash."""
    bits = F.conv(F.substring(_hash(seed, field), 1, 8), 16, 10).cast("double")
    return bits / F.lit(float(2**32))


def _uuid4(seed: int) -> Column:
    h = _hash(seed, "trip_id")
    variant = F.element_at(
        F.array(*[F.lit(c) for c in "89ab"]),
        (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1,
    )
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-4"), F.substring(h, 14, 3),
        F.lit("-"), variant, F.substring(h, 18, 3), F.lit("-"), F.substring(h, 21, 12),
    )


def synth_rides(
    spark: SparkSession,
    n: int,
    seed: int = 0,
    start: datetime = datetime(2024, 1, 1, tzinfo=timezone.utc),
    step_seconds: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` rides: ``trip_id, driver_id, distance_km, fare_amount, timestamp, event_time``."""
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    start_micros = int(start.timestamp() * 1_000_000)
    event_time = F.timestamp_micros(F.lit(start_micros) + F.col("id") * F.lit(step_seconds * 1_000_000))
    return ids.select(
        _uuid4(seed).alias("trip_id"),
        (F.lit(1) + F.floor(_uniform(seed, "driver_id") * 100)).cast("int").alias("driver_id"),
        F.round(F.lit(1.0) + _uniform(seed, "distance_km") * 49.0, 2).alias("distance_km"),
        F.round(F.lit(5.0) + _uniform(seed, "fare_amount") * 145.0, 2).alias("fare_amount"),
        utc_text(event_time).alias("timestamp"),
        event_time.alias("event_time"),
    )

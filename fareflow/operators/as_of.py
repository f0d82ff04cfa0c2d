"""Join rows with the latest event at or before their time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600 * 1_000_000


def _hour(time: str) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(HOUR))


def as_of_join(rows: DataFrame, time_col: str, events: DataFrame, event_time_col: str, out: str = "event") -> DataFrame:
    """``rows`` with the struct ``out``: the event in force at ``time_col``, null if there was none before.

    Of events at the same time, the one with the greatest values in column order
    counts.  For each hour that has rows, the events in it and the last one
    before it are looked up, so a row meets the events of its own hour only.
    Events are far fewer than rows; all columns of ``rows`` are kept.
    """
    others = [c for c in events.columns if c != event_time_col]
    timed = events.where(F.col(event_time_col).isNotNull()).select(
        _hour(event_time_col).alias("_hour"), F.struct(event_time_col, *others).alias("event")
    )
    by_hour = timed.groupBy("_hour").agg(F.collect_set("event").alias("within"), F.max("event").alias("last"))
    hours = rows.where(F.col(time_col).isNotNull()).select(_hour(time_col).alias("_hour")).distinct()
    # One row for each hour of the calendar that is in use.
    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    known = hours.withColumn("asked", F.lit(True)).join(by_hour, "_hour", "full").select(
        "_hour", "asked", "within", F.last("last", ignorenulls=True).over(earlier).alias("before")
    )
    known = known.where("asked").select("_hour", "before", F.coalesce("within", F.array()).alias("within"))
    started = F.filter("within", lambda event: event[event_time_col] <= F.col(time_col))
    found = rows.withColumn("_hour", _hour(time_col)).join(known, "_hour", "left")
    return found.select(*rows.columns, F.coalesce(F.array_max(started), F.col("before")).alias(out))

"""Event-time window aggregates.

Windows are ``[start, start + size)``, aligned to the Unix epoch, so they do
not depend on the session time zone.  A tumbling window (slide = size) maps
each row to one window by a projection.  Sliding means are summed per step (one
slide long) first, so that steps and not rows are copied into the ``size /
slide`` windows that hold them.  Aggregation is partial per task, then merged
after one shuffle on the window key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.functions.calendar import hour_of_day, minute_of_hour


def window_of(time_col: str, size: str = "5 minutes", slide: str | None = None) -> Column:
    """The ``window`` struct of a time column (tumbling when ``slide`` is None)."""
    if slide is None or slide == size:
        return F.window(time_col, size)
    return F.window(time_col, size, slide)


def window_aggregate(
    df: DataFrame,
    time_col: str,
    aggs: Sequence[Column],
    size: str = "5 minutes",
    slide: str | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """``keys..., window_start, window_end, aggs...`` over rows with a time."""
    agged = (
        df.where(F.col(time_col).isNotNull())
        .groupBy(*keys, window_of(time_col, size, slide).alias("window"))
        .agg(*aggs)
    )
    values = [c for c in agged.columns if c not in set(keys) | {"window"}]
    return agged.select(
        *keys,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *values,
    )


def window_avg(
    df: DataFrame,
    time_col: str = "event_time",
    value_col: str = "fare_amount",
    size: str = "5 minutes",
    slide: str | None = None,
) -> DataFrame:
    """Mean of ``value_col`` per window: ``window_start, window_end, avg_fare``.

    Null values are ignored (a window of nulls averages to null) and a NaN
    makes the mean NaN.  ``size`` must be a multiple of ``slide``.
    """
    if slide is not None and slide != size:
        return avg_of_steps(step_sums(df, slide, time_col, value_col), size, slide)
    return window_aggregate(df, time_col, [F.avg(value_col).alias("avg_fare")], size=size)


def step_sums(df: DataFrame, step: str, time_col: str = "event_time", value_col: str = "fare_amount") -> DataFrame:
    """Per step of time: ``step_start``, sum and number of values, and the latest time in it."""
    sums = [
        F.sum(value_col).alias("total"),
        F.count(value_col).alias("values"),
        F.max(time_col).alias("latest"),
    ]
    return window_aggregate(df, time_col, sums, size=step).withColumnRenamed("window_start", "step_start").drop("window_end")


def avg_of_steps(steps: DataFrame, size: str, slide: str) -> DataFrame:
    """Means of the sliding windows over ``step_sums`` whose step is ``slide``."""
    mean = F.try_divide(F.sum("total"), F.sum("values")).alias("avg_fare")
    return window_aggregate(steps, "step_start", [mean], size=size, slide=slide)


def with_slot_features(df: DataFrame, start_col: str = "window_start") -> DataFrame:
    """Add ``hour_of_day`` and ``minute_of_hour`` of the window start (UTC)."""
    return df.withColumn("hour_of_day", hour_of_day(F.col(start_col))).withColumn(
        "minute_of_hour", minute_of_hour(F.col(start_col))
    )


def trend_training_rows(timed: DataFrame) -> DataFrame:
    """Tumbling 5-minute windows with mean fare, ride count and slot features."""
    windows = window_aggregate(
        timed,
        "event_time",
        [F.avg("fare_amount").alias("avg_fare"), F.count(F.lit(1)).alias("n_rides")],
    )
    return with_slot_features(windows).select(
        "window_start", "window_end", "avg_fare", "hour_of_day", "minute_of_hour", "n_rides"
    )

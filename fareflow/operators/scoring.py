"""Scoring rides and windows with a linear model.

The model's coefficients are a handful of numbers, so scoring is a
projection with literal coefficients: no shuffle, no UDF, and it stays in
generated code on a table or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.operators.regression import LinearModel

FARE_DEVIATION_COLUMNS = [
    "trip_id",
    "driver_id",
    "distance_km",
    "fare_amount",
    "predicted_fare",
    "deviation",
]


def abs_deviation(actual: Column, predicted: Column) -> Column:
    """``|actual - predicted|``; null when either is null, NaN when either is NaN."""
    return F.abs(actual - predicted)


def has_distance() -> Column:
    """Rows that can be scored by the fare model: distance is a number, not NaN."""
    d = F.col("distance_km")
    return d.isNotNull() & ~F.isnan(d)


def score_fares(decoded: DataFrame, model: LinearModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """Predicted fare and absolute deviation of every line with a usable distance."""
    predicted = model.predict(F.col("distance_km"))
    return (
        decoded.where(has_distance())
        .withColumn("predicted_fare", predicted)
        .withColumn("deviation", abs_deviation(F.col("fare_amount"), F.col("predicted_fare")))
        .select(*keep, *FARE_DEVIATION_COLUMNS)
    )


def predict_trend(windows: DataFrame, model: LinearModel, out: str = "predicted_next_avg_fare") -> DataFrame:
    """Trend prediction at the hour and minute of each window start."""
    from fareflow.functions.calendar import hour_of_day, minute_of_hour

    start = F.col("window_start")
    return windows.withColumn(out, model.predict(hour_of_day(start), minute_of_hour(start)))

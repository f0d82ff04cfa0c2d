"""Jobs that fit, store, load and compare the fare and trend models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.operators.regression import (
    LinearModel,
    fit_line,
    fit_line_huber,
    fit_line_iterative,
    fit_plane,
    fit_summary,
)
from fareflow.operators.scoring import has_distance
from fareflow.operators.windows import trend_training_rows, window_avg, with_slot_features
from fareflow.plans.context import Inputs
from fareflow.sources.feed import accepted_feed, decode_feed
from fareflow.sources.history import fare_training_candidates, fare_training_rows, timed_fares

# Typed history fields each model reads.
FARE_FIELDS = ("distance", "fare")
TIMED_FIELDS = ("fare", "event_time")
from fareflow.sources.model_store import (
    FARE_MODEL_PATH,
    TREND_MODEL_PATH,
    ModelStore,
    current_saves,
    store_params,
    store_status,
)

TERMS_SCHEMA = T.StructType(
    [T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())]
)


def terms_frame(spark: SparkSession, model: LinearModel, **extra) -> DataFrame:
    """``term, coefficient`` rows of a model, plus constant extra columns."""
    fields = list(TERMS_SCHEMA.fields)
    rows = []
    for term, coef in model.terms():
        rows.append((term, coef, *extra.values()))
    for name, value in extra.items():
        kind = T.IntegerType() if isinstance(value, int) and not isinstance(value, bool) else T.StringType()
        fields.append(T.StructField(name, kind))
    return spark.createDataFrame(rows, T.StructType(fields))


# Training ---------------------------------------------------------------


def train_fare_model(inputs: Inputs) -> LinearModel:
    """Least-squares fare line on the valid history rows."""
    return fit_line(fare_training_candidates(inputs.history_typed(FARE_FIELDS)), "distance_km", "fare_amount")


def train_trend_model(inputs: Inputs) -> LinearModel:
    """Least-squares trend plane on the tumbling-window training rows."""
    rows = trend_training_rows(timed_fares(inputs.history_typed(TIMED_FIELDS)))
    return fit_plane(rows, "hour_of_day", "minute_of_hour", "avg_fare")


def fare_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the fare model on the whole history, save it, return its terms."""
    inputs = Inputs(spark, data_dir, "fare_model_training")
    model = train_fare_model(inputs)
    inputs.model_store().save(FARE_MODEL_PATH, model)
    return terms_frame(spark, model)


def trend_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the trend model on the history's 5-minute windows, save it, return its terms."""
    inputs = Inputs(spark, data_dir, "trend_model_training")
    model = train_trend_model(inputs)
    inputs.model_store().save(TREND_MODEL_PATH, model)
    return terms_frame(spark, model)


def fit_or_load(store: ModelStore, path: str, train) -> LinearModel:
    """The complete current save at ``path``, or a fresh fit saved there."""
    current = store.current(path)
    if current is not None and current["complete"]:
        return store.load(path)
    model = train()
    model_id = store.save(path, model)
    return LinearModel(
        model.features, model.coefficients, model.intercept, model.label, "fitted", model_id
    )


def fare_model_in_effect(inputs: Inputs) -> LinearModel:
    return fit_or_load(inputs.model_store(), FARE_MODEL_PATH, lambda: train_fare_model(inputs))


def trend_model_in_effect(inputs: Inputs) -> LinearModel:
    return fit_or_load(inputs.model_store(), TREND_MODEL_PATH, lambda: train_trend_model(inputs))


def fare_model_fit_or_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the stored fare model when complete, else fit and store it; return its terms."""
    model = fare_model_in_effect(Inputs(spark, data_dir, "fare_model_fit_or_load"))
    return terms_frame(spark, model, source=model.source)


def trend_model_fit_or_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the stored trend model when complete, else fit and store it; return its terms."""
    model = trend_model_in_effect(Inputs(spark, data_dir, "trend_model_fit_or_load"))
    return terms_frame(spark, model, source=model.source)


def fare_model_iterative_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare line by L-BFGS under the saved limits (100 iterations, tolerance 1e-6)."""
    rows = fare_training_rows(Inputs(spark, data_dir).history_typed(FARE_FIELDS))
    model, iterations = fit_line_iterative(rows, "distance_km", "fare_amount", max_iter=100, tol=1e-6)
    return terms_frame(spark, model, iterations=iterations)


def fare_model_huber_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fare line robust to outlier fares: Huber loss, epsilon 1.35, with its scale."""
    rows = fare_training_rows(Inputs(spark, data_dir).history_typed(FARE_FIELDS))
    model, scale = fit_line_huber(rows, "distance_km", "fare_amount", epsilon=1.35)
    terms = model.terms() + [("scale", scale)]
    return spark.createDataFrame(terms, TERMS_SCHEMA)


def fare_model_training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit statistics of the fare line over the rows it was trained on."""
    rows = fare_training_rows(Inputs(spark, data_dir).history_typed(FARE_FIELDS))
    model = fit_line(rows, "distance_km", "fare_amount")
    return fit_summary(rows, model, "distance_km", "fare_amount")


def trend_slot_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend model in effect, tabulated for each of the 1,440 minutes of a day."""
    model = trend_model_in_effect(Inputs(spark, data_dir, "trend_slot_forecast"))
    slots = spark.range(0, 24 * 60).select(
        (F.col("id") / 60).cast("int").alias("hour_of_day"),
        (F.col("id") % 60).cast("int").alias("minute_of_hour"),
    )
    return slots.withColumn(
        "predicted_avg_fare", model.predict(F.col("hour_of_day"), F.col("minute_of_hour"))
    )


# Retraining with the feed ----------------------------------------------


def fare_model_retrain_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the fare line on the history plus the accepted feed rides, and save it."""
    inputs = Inputs(spark, data_dir, "fare_model_retrain_with_feed")
    history = fare_training_rows(inputs.history_typed(FARE_FIELDS))
    feed = accepted_feed(inputs.feed_validated()).select("distance_km", "fare_amount")
    model = fit_line(history.unionByName(feed), "distance_km", "fare_amount")
    inputs.model_store().save(FARE_MODEL_PATH, model)
    return terms_frame(spark, model)


def trend_model_retrain_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the trend plane on windows of the history and accepted feed together, and save it."""
    inputs = Inputs(spark, data_dir, "trend_model_retrain_with_feed")
    history = timed_fares(inputs.history_typed(TIMED_FIELDS))
    feed = accepted_feed(inputs.feed_validated()).select("event_time", "fare_amount")
    rows = trend_training_rows(history.unionByName(feed))
    model = fit_plane(rows, "hour_of_day", "minute_of_hour", "avg_fare")
    inputs.model_store().save(TREND_MODEL_PATH, model)
    return terms_frame(spark, model)


# The model store --------------------------------------------------------


def model_store_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model directory: saves, current save, completeness, load or fit."""
    return store_status(Inputs(spark, data_dir).model_store().table())


def model_store_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved metadata of every stored model, as columns."""
    return store_params(Inputs(spark, data_dir).model_store().table())


def fare_predict_stored_model(
    spark: SparkSession, data_dir: str, path: str = FARE_MODEL_PATH
) -> DataFrame:
    """Score every feed line with the current save at ``path``; fails if it is incomplete."""
    inputs = Inputs(spark, data_dir)
    model = inputs.model_store().load(path)
    decoded = decode_feed(inputs.feed())
    return decoded.where(has_distance()).select(
        "line_id",
        F.lit(model.model_id).cast("bigint").alias("model_id"),
        "distance_km",
        model.predict(F.col("distance_km")).alias("predicted_fare"),
    )


def trend_predict_stored_model(
    spark: SparkSession, data_dir: str, path: str = "models/fare_trend_model"
) -> DataFrame:
    """Predict every sliding feed window with the current save at ``path``; fails if incomplete."""
    from fareflow.sources.feed import timed_feed

    inputs = Inputs(spark, data_dir)
    model = inputs.model_store().load(path)
    windows = with_slot_features(window_avg(timed_feed(inputs.feed()), slide="1 minute"))
    return windows.select(
        "window_start",
        "avg_fare",
        F.lit(model.model_id).cast("bigint").alias("model_id"),
        model.predict(F.col("hour_of_day"), F.col("minute_of_hour")).alias("predicted_avg_fare"),
    )


def stored_fare_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute and root mean squared error of every complete stored fare model.

    The candidate models are a few rows, so their coefficients are applied
    as literals in one pass over the rides: one aggregate pair per model.
    """
    inputs = Inputs(spark, data_dir)
    cur = (
        current_saves(inputs.model_store().table())
        .where(F.col("complete") & (F.col("label") == "fare_amount"))
        .select("path", "model_id", "coefficients", "intercept")
        .collect()
    )
    rides = accepted_feed(inputs.feed_validated()).select("distance_km", "fare_amount")
    schema = "path string, model_id bigint, rides bigint, mae double, rmse double"
    if not cur:
        return spark.createDataFrame([], schema + ", rank int")
    aggs = [F.count(F.lit(1)).alias("rides")]
    for i, c in enumerate(cur):
        err = F.col("fare_amount") - (F.lit(c["intercept"]) + F.lit(c["coefficients"][0]) * F.col("distance_km"))
        aggs += [F.avg(F.abs(err)).alias(f"mae_{i}"), F.sqrt(F.avg(err * err)).alias(f"rmse_{i}")]
    per_model = [
        F.struct(
            F.lit(c["path"]).alias("path"),
            F.lit(c["model_id"]).cast("bigint").alias("model_id"),
            "rides",
            F.col(f"mae_{i}").alias("mae"),
            F.col(f"rmse_{i}").alias("rmse"),
        )
        for i, c in enumerate(cur)
    ]
    out = rides.agg(*aggs).select(F.inline(F.array(*per_model)))
    from pyspark.sql import Window

    rank = F.row_number().over(Window.orderBy(F.col("mae").asc_nulls_last(), "path"))
    return out.withColumn("rank", rank.cast("int"))

"""Jobs that put the fare model to the test: on later weeks, on new rides, with more features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.functions.calendar import hour_of_day, utc_date
from fareflow.operators.as_of import as_of_join
from fareflow.operators.regression import LinearModel, fit_line, fit_line_by, moments
from fareflow.operators.scoring import abs_deviation
from fareflow.operators.windows import trend_training_rows, window_avg, with_slot_features
from fareflow.plans.context import Inputs
from fareflow.plans.model_jobs import TIMED_FIELDS, fare_model_in_effect, train_fare_model
from fareflow.sources.feed import accepted_feed, timed_feed, validate_feed
from fareflow.sources.history import accepted_history, timed_fares
from fareflow.sources.model_store import FARE_MODEL_PATH, is_complete, label_of
from fareflow.workspace import materialize


def _timed_rides(inputs: Inputs) -> DataFrame:
    """``distance_km, fare_amount, event_time`` of the history rows where all three are valid."""
    typed = inputs.history_typed(("distance", "fare", "event_time"))
    return typed.select(
        F.col("distance").alias("distance_km"), F.col("fare").alias("fare_amount"), "event_time"
    ).na.drop()


# Backtest ---------------------------------------------------------------


def lines_of_earlier_weeks(rides: DataFrame) -> DataFrame:
    """For each week but the first, the least-squares fare line over all rides of earlier weeks.

    Every week is summed up once: its number of rides, means and squared
    deviations from these.  Adding up the weeks before gives the moments of all
    their rides, taken around the mean of all weeks to lose no digits.
    """
    x, y = "distance_km", "fare_amount"
    weeks = rides.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.var_pop(x).alias("vx"),
        F.covar_pop(x, y).alias("cxy"),
        F.min(x).alias("least"),
        F.max(x).alias("most"),
    )
    # One row a week, so these windows stay small however many rides there are.
    everything = Window.partitionBy()
    earlier = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    weeks = weeks.withColumns({"gx": F.avg("mx").over(everything), "gy": F.avg("my").over(everything)})
    dx, dy, n = F.col("mx") - F.col("gx"), F.col("my") - F.col("gy"), F.col("n")
    summed = weeks.select(
        "week_start",
        "gx",
        "gy",
        F.sum("n").over(earlier).alias("train_rides"),
        F.sum(n * dx).over(earlier).alias("sx"),
        F.sum(n * dy).over(earlier).alias("sy"),
        F.sum(n * (F.col("vx") + dx * dx)).over(earlier).alias("sxx"),
        F.sum(n * (F.col("cxy") + dx * dy)).over(earlier).alias("sxy"),
        (F.min("least").over(earlier) < F.max("most").over(earlier)).alias("varies"),
    ).where("train_rides > 0")
    rides_before = F.col("train_rides")
    spread = F.col("sxx") - F.col("sx") * F.col("sx") / rides_before
    slope = F.when(F.col("varies"), (F.col("sxy") - F.col("sx") * F.col("sy") / rides_before) / spread).otherwise(0.0)
    return summed.withColumn("slope", slope).select(
        "week_start",
        "train_rides",
        "slope",
        (F.col("gy") + F.col("sy") / rides_before - F.col("slope") * (F.col("gx") + F.col("sx") / rides_before)).alias("intercept"),
    )


def fare_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the fare line predicts each week of history when fitted on all earlier weeks."""
    day = utc_date(F.col("event_time"))
    rides = _timed_rides(Inputs(spark, data_dir)).select(
        F.date_sub(day, F.weekday(day)).alias("week_start"), "distance_km", "fare_amount"
    )
    rides = materialize(rides, "weekly-rides")
    tested = rides.join(lines_of_earlier_weeks(rides), "week_start")
    error = F.col("fare_amount") - F.col("intercept") - F.col("slope") * F.col("distance_km")
    return tested.groupBy("week_start", "train_rides", "slope", "intercept").agg(
        F.count(F.lit(1)).alias("test_rides"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse")
    ).select("week_start", "train_rides", "test_rides", "slope", "intercept", "mae", "rmse")


# Next window ------------------------------------------------------------


def with_next_window(windows: DataFrame) -> DataFrame:
    """Windows of 5 minutes with the mean fare of the window that starts when they end, null if there is none."""
    following = windows.select(
        F.expr("window_start - INTERVAL 5 MINUTES").alias("window_start"), F.col("avg_fare").alias("next_avg_fare")
    )
    return windows.join(following, "window_start", "left")


NEXT_WINDOW_FEATURES = ("avg_fare", "hour_of_day", "minute_of_hour")


def next_window_fare_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each feed window's successor from its mean fare and time of day, as learnt from the history."""
    inputs = Inputs(spark, data_dir)
    history = materialize(trend_training_rows(timed_fares(inputs.history_typed(TIMED_FIELDS))), "history-windows")
    pairs = with_next_window(history).where(F.col("next_avg_fare").isNotNull())
    model = moments(pairs, [*NEXT_WINDOW_FEATURES, "next_avg_fare"]).fit(NEXT_WINDOW_FEATURES, "next_avg_fare")
    windows = with_next_window(materialize(window_avg(timed_feed(inputs.feed())), "feed-windows"))
    known = windows.where(F.col("avg_fare").isNotNull() & ~F.isnan("avg_fare"))
    return with_slot_features(known).select(
        "window_start", "avg_fare", model.predict().alias("predicted_next_avg_fare"), "next_avg_fare"
    )


# Refresh ----------------------------------------------------------------

REFRESH_SCHEMA = "model string, intercept double, slope double, rides bigint, mae double, in_effect boolean"

# A refitted model must be better by more than the rounding of sums.
LEAST_GAIN = 1e-9


def fare_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the fare model and save it if it predicts the feed's rides better than the stored one.

    Without a complete stored model the refitted one is saved in any case;
    without rides to compare them on, a complete stored one stays.
    """
    inputs = Inputs(spark, data_dir, "fare_model_refresh")
    store = inputs.model_store()
    current = store.current(FARE_MODEL_PATH)
    models: dict[str, LinearModel] = {}
    if current is not None and current["complete"] and current["label"] == "fare_amount":
        models["stored"] = store.load(FARE_MODEL_PATH)
    models["refitted"] = train_fare_model(inputs)
    rides = accepted_feed(inputs.feed_validated())
    errors = [F.avg(abs_deviation(F.col("fare_amount"), m.predict(F.col("distance_km")))) for m in models.values()]
    count, *maes = rides.agg(F.count(F.lit(1)), *errors).first()
    mae = dict(zip(models, maes))
    wins = "stored" not in models or (count > 0 and mae["refitted"] < mae["stored"] * (1 - LEAST_GAIN))
    if wins:
        store.save(FARE_MODEL_PATH, models["refitted"])
    rows = [
        (name, m.intercept, m.coefficients[0], count, mae[name], (name == "refitted") == wins) for name, m in models.items()
    ]
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


# Surge ------------------------------------------------------------------


def score_with_and_without(rides: DataFrame, features: tuple[str, ...], extra: str, label: str) -> tuple[DataFrame, DataFrame]:
    """Fit ``label`` on ``features``, and on these and ``extra``, and compare the two models.

    Both are fitted on the same rows in one aggregation.  Returns ``rides`` with
    ``deviation`` and ``deviation_with_<extra>``, and a report with one row per
    term: ``model``, ``term``, ``coefficient`` and the model's ``mean_deviation``.
    """
    found = moments(rides, [*features, extra, label])
    models = {"deviation": found.fit(features, label), f"deviation_with_{extra}": found.fit((*features, extra), label)}
    scored = rides.withColumns({name: abs_deviation(F.col(label), model.predict()) for name, model in models.items()})
    terms = [F.struct(F.lit(name).alias("model"), F.lit(term).alias("term"), F.lit(c).alias("coefficient"), F.col(name).alias("mean_deviation"))
             for name, model in models.items() for term, c in model.terms()]
    report = scored.agg(*(F.avg(name).alias(name) for name in models)).select(F.inline(F.array(*terms)))
    return scored, report


def fare_model_with_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far fares are from the distance-only model and from one that knows the surge multiplier.

    The coefficients and mean deviations of both models are written to the
    table ``models`` in the job's folder.
    """
    inputs = Inputs(spark, data_dir, "fare_model_with_surge")
    validated = validate_feed(inputs.feed(), extra=[T.StructField("surge", T.DoubleType())])
    surge = F.col("surge")
    known = surge.isNotNull() & ~F.isnan(surge) & (F.abs(surge) < float("inf"))
    rides = validated.where(F.col("reason").isNull() & known).select("line_id", "trip_id", "distance_km", "surge", "fare_amount")
    rides = materialize(rides, "surge-rides")
    if rides.isEmpty():
        return rides.withColumns({name: F.lit(None).cast("double") for name in ("deviation", "deviation_with_surge")})
    scored, report = score_with_and_without(rides, ("distance_km",), "surge", "fare_amount")
    report.write.mode("overwrite").parquet(f"{inputs.run}/models")
    return scored


# The model in force -----------------------------------------------------


def fare_deviation_as_of(spark: SparkSession, data_dir: str, path: str = FARE_MODEL_PATH) -> DataFrame:
    """Score each past ride with the save of ``path`` that was in force when it took place.

    Rides before the first save, and those under an incomplete one, have no
    prediction; an older save never stands in.
    """
    inputs = Inputs(spark, data_dir)
    usable = is_complete() & (label_of(F.col("metadata")) == "fare_amount")
    saves = inputs.model_store().table().where(F.col("path") == path).select(
        "saved_at",
        "model_id",
        F.when(usable, F.struct("intercept", F.get("coefficients", F.lit(0)).alias("slope"))).alias("line"),
    )
    joined = as_of_join(accepted_history(inputs.history_validated()), "event_time", saves, "saved_at", "save")
    line = F.col("save.line")
    predicted = line["intercept"] + line["slope"] * F.col("distance_km")
    return joined.select(
        "trip_id",
        "driver_id",
        "distance_km",
        "fare_amount",
        "event_time",
        F.when(line.isNotNull(), F.col("save.model_id")).alias("model_id"),
        predicted.alias("predicted_fare"),
        abs_deviation(F.col("fare_amount"), predicted).alias("deviation"),
    )


# Fares by hour and weekday ----------------------------------------------

SLOT_MODEL_SCHEMA = "day_of_week int, hour_of_day int, rides bigint, slope double, intercept double"
FEWEST_SLOT_RIDES = 30
OUTLIER_SHARE = 0.02


def _slot(time: Column) -> dict[str, Column]:
    return {"day_of_week": F.weekday(utc_date(time)), "hour_of_day": hour_of_day(time)}


def slot_fare_lines(rides: DataFrame) -> DataFrame:
    """A fare line for each hour of the week that has enough rides, one for each hour, and one for all.

    Null in ``day_of_week`` or ``hour_of_day`` means any.  Fares far off the
    common line, mostly typing errors, would spoil the small groups; the
    farthest ``OUTLIER_SHARE`` of the rides are left out.
    """
    rides = materialize(rides.withColumns(_slot(F.col("event_time"))), "slot-rides")
    common = fit_line(rides, "distance_km", "fare_amount")
    rides = rides.withColumn("deviation", abs_deviation(F.col("fare_amount"), common.predict()))
    limit = rides.agg(F.percentile_approx("deviation", 1 - OUTLIER_SHARE, 10_000)).first()[0]
    usual = rides.where(F.col("deviation") <= limit)
    by_week = fit_line_by(usual, ["day_of_week", "hour_of_day"], "distance_km", "fare_amount")
    any_day = usual.withColumn("day_of_week", F.lit(None).cast("int"))
    by_hour = fit_line_by(any_day, ["day_of_week", "hour_of_day"], "distance_km", "fare_amount")
    always = fit_line_by(any_day.withColumn("hour_of_day", F.lit(None).cast("int")), ["day_of_week", "hour_of_day"], "distance_km", "fare_amount")
    return by_week.union(by_hour).where(F.col("rides") >= FEWEST_SLOT_RIDES).union(always)


def fare_model_nonlinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed's rides with fare lines that differ by hour and weekday, learnt from the history."""
    inputs = Inputs(spark, data_dir, "fare_model_nonlinear")
    path = f"{inputs.run}/slot_fare_lines"
    slot_fare_lines(_timed_rides(inputs)).coalesce(1).write.mode("overwrite").parquet(path)
    lines = spark.read.schema(SLOT_MODEL_SCHEMA).parquet(path)  # at most 193 rows

    rides = accepted_feed(inputs.feed_validated()).withColumns(_slot(F.col("event_time")))
    terms = F.struct("slope", "intercept")
    weekly = lines.where("day_of_week is not null").select("day_of_week", "hour_of_day", terms.alias("weekly"))
    hourly = lines.where("day_of_week is null and hour_of_day is not null").select("hour_of_day", terms.alias("hourly"))
    always = lines.where("hour_of_day is null").first()
    joined = rides.join(F.broadcast(weekly), ["day_of_week", "hour_of_day"], "left").join(F.broadcast(hourly), "hour_of_day", "left")
    common = F.struct(F.lit(always["slope"]).alias("slope"), F.lit(always["intercept"]).alias("intercept"))
    line = F.coalesce("weekly", "hourly", common)
    predicted = line["intercept"] + line["slope"] * F.col("distance_km")
    return joined.select(
        "line_id", "trip_id", "distance_km", "fare_amount", "event_time",
        predicted.alias("predicted_fare"), abs_deviation(F.col("fare_amount"), predicted).alias("deviation"),
    )


# Recent level -----------------------------------------------------------


def fare_deviation_recent_level(spark: SparkSession, data_dir: str, minutes: int = 5) -> DataFrame:
    """Compare each ride's error under the fare model with the errors of the rides just before it.

    Errors are summed per moment first.  Moments are then looked at in stretches
    as long as the time looked back, each with the stretch before it.
    """
    inputs = Inputs(spark, data_dir, "fare_deviation_recent_level")
    model, length = fare_model_in_effect(inputs), minutes * 60 * 1_000_000
    predicted = model.predict(F.col("distance_km"))
    rides = accepted_feed(inputs.feed_validated()).withColumn("predicted_fare", predicted)
    rides = materialize(
        rides.select(
            "line_id", "trip_id", "driver_id", "event_time", "fare_amount", "predicted_fare",
            (F.col("fare_amount") - F.col("predicted_fare")).alias("error"),
        ),
        "ride-errors",
    )
    moment = rides.groupBy("event_time").agg(F.count(F.lit(1)).alias("n"), F.sum("error").alias("total"))
    stretch = F.floor(F.unix_micros("event_time") / F.lit(length))
    copied = moment.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("later")).withColumn("stretch", stretch + F.col("later"))
    recent = Window.partitionBy("stretch").orderBy(F.unix_micros("event_time")).rangeBetween(-length, -1)
    level = copied.select(
        "event_time", "later", F.sum("n").over(recent).alias("recent_rides"), F.sum("total").over(recent).alias("recent_total")
    ).where("later = 0")
    recent_error = F.col("recent_total") / F.col("recent_rides")
    return rides.join(level, "event_time").select(
        "line_id", "trip_id", "driver_id", "event_time", "fare_amount", "predicted_fare",
        F.abs("error").alias("deviation"),
        F.coalesce("recent_rides", F.lit(0)).alias("recent_rides"),
        recent_error.alias("recent_error"),
        F.abs(F.col("error") - recent_error).alias("adjusted_deviation"),
    )

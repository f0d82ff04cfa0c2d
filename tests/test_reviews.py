"""Jobs that review the fare model, and the operators they are built on."""

import math
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.operators.as_of import as_of_join
from fareflow.operators.ranks import value_at_share
from fareflow.operators.regression import moments
from fareflow.operators.windows import trend_training_rows
from fareflow.plans import model_jobs, review_jobs
from fareflow.plans.context import Inputs
from fareflow.sources.feed import validate_feed
from fareflow.sources.history import timed_fares
from fareflow.workspace import STATE_SETTING

UTC = timezone.utc


def doubles(spark, rows, names):
    return spark.createDataFrame([tuple(map(float, r)) for r in rows], ", ".join(f"{n} double" for n in names))


# Least squares for any features ------------------------------------------


@pytest.mark.parametrize("dependent", [False, True])
def test_moments_fit_like_numpy(spark, dependent):
    dice = np.random.default_rng(1)
    x = dice.normal(1000, [1, 20, 0.01], (400, 3))
    if dependent:
        x[:, 2] = 3 * x[:, 0] - x[:, 1]
    y = x @ [2, -0.5, 30] + dice.normal(0, 1, 400)
    model = moments(doubles(spark, np.c_[x, y], "abcy"), list("abcy")).fit(list("abc"), "y")
    design = np.c_[np.ones(400), x - x.mean(0)]
    best = design @ np.linalg.lstsq(design, y, rcond=1e-9)[0]
    assert model.intercept + x @ model.coefficients == pytest.approx(best, abs=1e-5)


def test_a_constant_feature_has_no_effect(spark):
    model = moments(doubles(spark, [(5, 1, 3), (5, 2, 5), (5, 3, 7)], "cxy"), list("cxy")).fit(["c", "x"], "y")
    assert model.coefficients == pytest.approx((0, 2)) and model.intercept == pytest.approx(1)
    with pytest.raises(ValueError):
        moments(doubles(spark, [], "xy"), ["x", "y"]).fit(["x"], "y")


# Exact ranks --------------------------------------------------------------


@pytest.mark.parametrize("share", ["0.99", "0.5", "0.001", "1"])
def test_value_at_share_is_exact(spark, share):
    dice = np.random.default_rng(2)
    values = [*dice.lognormal(0, 3, 3000), *[1.5] * 500, 1e300, 5e-324, 0.0, np.nextafter(1.5, 2), -3.0, math.inf]
    rows = spark.createDataFrame([(float(v),) for v in values] + [(None,), (math.nan,)], "v double")
    rank = max(1, math.ceil(round(float(share) * len(values), 9)))
    assert value_at_share(rows, "v", share) == sorted(values)[rank - 1]


def test_value_at_share_of_few_rows(spark):
    assert value_at_share(doubles(spark, [(7,)] * 5, "v"), "v", "0.99") == 7
    assert value_at_share(spark.createDataFrame([(None,), (math.nan,)], "v double"), "v", "0.99") is None


# As-of join ---------------------------------------------------------------


def test_as_of_join_takes_the_last_event_before_or_at_a_time(spark):
    start = datetime(2026, 1, 1, tzinfo=UTC)
    dice = np.random.default_rng(3)
    events = [(start + timedelta(minutes=int(m)), int(i)) for i, m in enumerate(dice.integers(100, 6000, 60))]
    events += [(events[0][0], 900), (events[0][0], 899)]
    times = [start + timedelta(minutes=int(m)) for m in dice.integers(0, 9000, 300)] + [t for t, _ in events] + [None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t timestamp")
    joined = as_of_join(rows, "t", spark.createDataFrame(events, "at timestamp, id int"), "at").collect()
    assert len(joined) == len(times)
    for row in joined:
        time = times[row["i"]]
        last = max((e for e in events if time is not None and e[0] <= time), default=None)
        assert (row["event"] and row["event"]["id"]) == (last and last[1])


# Jobs ---------------------------------------------------------------------


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_next_window_forecast_matches_numpy(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    history = Inputs(spark, data_dir).history_typed(("fare", "event_time"))
    windows = {r["window_start"]: r for r in trend_training_rows(timed_fares(history)).collect()}
    step = timedelta(minutes=5)
    pairs = [(r["avg_fare"], r["hour_of_day"], r["minute_of_hour"], windows[at + step]["avg_fare"])
             for at, r in windows.items() if at + step in windows]
    pairs = np.array(pairs)
    terms = np.linalg.lstsq(np.c_[np.ones(len(pairs)), pairs[:, :3]], pairs[:, 3], rcond=None)[0]
    found = {r["window_start"]: r for r in review_jobs.next_window_fare_forecast(spark, data_dir).collect()}
    assert len(found) > 100
    for at, row in found.items():
        assert row["predicted_next_avg_fare"] == pytest.approx(terms @ [1, row["avg_fare"], at.hour, at.minute], rel=1e-6)
        if at + step in found:
            assert row["next_avg_fare"] == found[at + step]["avg_fare"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_surge_model_matches_numpy_and_is_never_worse(spark, data_root, scale):
    rows = review_jobs.fare_model_with_surge(spark, f"{data_root}/{scale}").collect()
    x = np.array([(1, r["distance_km"], r["surge"]) for r in rows])
    y = np.array([r["fare_amount"] for r in rows])
    for width, name in ((2, "deviation"), (3, "deviation_with_surge")):
        terms = np.linalg.lstsq(x[:, :width], y, rcond=None)[0]
        assert [r[name] for r in rows] == pytest.approx(abs(y - x[:, :width] @ terms), abs=1e-6)
    assert sum(r["deviation_with_surge"] ** 2 for r in rows) <= sum(r["deviation"] ** 2 for r in rows) * (1 + 1e-12)


def test_surge_report_has_both_models(spark):
    rides = doubles(spark, [(1, 1, 5), (2, 1, 7), (3, 2, 19), (4, 2, 21)], ["distance_km", "surge", "fare_amount"])
    _, report = review_jobs.score_with_and_without(rides, ("distance_km",), "surge", "fare_amount")
    found = {(r["model"], r["term"]): (r["coefficient"], r["mean_deviation"]) for r in report.collect()}
    assert found["deviation_with_surge", "surge"] == pytest.approx((10, 0), abs=1e-9)
    assert set(found) == {("deviation", t) for t in ("intercept", "distance_km")} | {
        ("deviation_with_surge", t) for t in ("intercept", "distance_km", "surge")
    }


def test_only_numbers_count_as_surge(spark):
    """Feed lines made up for the test."""
    line = '{"trip_id":"a","driver_id":1,"distance_km":1.5,"fare_amount":9.0,"timestamp":"2026-03-02 10:00:00","surge":%s}'
    values = ["1.5", "2", "NaN", '"1.5"', '"NaN"', "null", "[1]"]
    feed = spark.createDataFrame([(i, 0, None, line % v) for i, v in enumerate(values)], "line_id long, batch_id long, received_at timestamp, value string")
    found = validate_feed(feed, extra=[T.StructField("surge", T.DoubleType())]).orderBy("line_id").collect()
    assert [r["reason"] for r in found] == [None] * len(values)
    assert [str(r["surge"]) for r in found] == ["1.5", "2.0", "nan", "None", "None", "None", "None"]


def test_refresh_keeps_the_coefficients_on_a_second_run(spark, sf_mid, scratch):
    spark.conf.set(STATE_SETTING, scratch)
    try:
        first = {r["model"]: r for r in review_jobs.fare_model_refresh(spark, sf_mid).collect()}
        second = {r["model"]: r for r in review_jobs.fare_model_refresh(spark, sf_mid).collect()}
        terms = {r["term"]: r["coefficient"] for r in model_jobs.fare_model_fit_or_load(spark, sf_mid).collect()}
    finally:
        spark.conf.unset(STATE_SETTING)
    assert first["refitted"]["in_effect"] and not first["stored"]["in_effect"]
    assert second["stored"]["in_effect"] and not second["refitted"]["in_effect"]
    assert second["stored"]["slope"] == first["refitted"]["slope"] == terms["distance_km"]


def test_fare_lines_by_hour_predict_better_than_one_line(spark, sf_mid):
    """More than 10,000 past rides; the feed is dearer at the same hours."""
    by_hour = review_jobs.fare_model_nonlinear(spark, sf_mid)
    assert by_hour.where(F.col("predicted_fare").isNull() | F.isnan("predicted_fare")).isEmpty()
    terms = {r["term"]: r["coefficient"] for r in model_jobs.fare_model_training(spark, sf_mid).collect()}
    one_line = F.abs(F.col("fare_amount") - terms["intercept"] - terms["distance_km"] * F.col("distance_km"))
    ours, theirs = by_hour.agg(F.median("deviation"), F.median(one_line)).first()
    assert ours <= 0.95 * theirs

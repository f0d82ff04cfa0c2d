"""Least-squares fits: degenerate cases, brute force, scoring with a known line."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareflow.operators.regression import (
    LinearModel,
    fit_line,
    fit_line_by,
    fit_line_huber,
    fit_line_iterative,
    fit_plane,
)
from fareflow.operators.scoring import score_fares


def frame(spark, rows, names):
    return spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names))


@pytest.mark.parametrize(
    "rows,coefs,intercept",
    [
        ([(3.0, 10.0, 42.5)], (0.0, 0.0), 42.5),
        ([(1.0, 1.0, 7.0), (2.0, 5.0, 7.0), (4.0, 2.0, 7.0)], (0.0, 0.0), 7.0),
        ([(1.0, 5.0, 3.0), (2.0, 5.0, 5.0), (4.0, 5.0, 9.0)], (2.0, 0.0), 1.0),
    ],
)
def test_degenerate_planes(spark, rows, coefs, intercept):
    model = fit_plane(frame(spark, rows, ["a", "b", "y"]), "a", "b", "y")
    assert model.coefficients == pytest.approx(coefs, abs=1e-6)
    assert model.intercept == pytest.approx(intercept, abs=1e-6)


def test_collinear_plane_predicts_the_rows(spark):
    rows = [(1.0, 2.0, 3.0), (2.0, 4.0, 5.0), (4.0, 8.0, 9.0)]
    df = frame(spark, rows, ["a", "b", "y"])
    model = fit_plane(df, "a", "b", "y")
    preds = [r[0] for r in df.select(model.predict(F.col("a"), F.col("b"))).collect()]
    assert preds == pytest.approx([3.0, 5.0, 9.0], abs=1e-6)


def test_constant_only_feature(spark):
    model = fit_line(frame(spark, [(1.0, 3.0), (1.0, 5.0)], ["x", "y"]), "x", "y")
    assert model.coefficients == (0.0,) and model.intercept == pytest.approx(4.0)


def test_no_rows_fails(spark):
    with pytest.raises(ValueError, match="empty"):
        fit_line(frame(spark, [], ["x", "y"]), "x", "y")


def test_line_and_plane_match_numpy(spark):
    rng = np.random.default_rng(3)
    x1 = rng.uniform(0, 50, 500)
    x2 = rng.integers(0, 60, 500).astype(float)
    y = 4.0 + 1.7 * x1 - 0.3 * x2 + rng.normal(0, 2, 500)
    df = spark.createDataFrame(
        [(float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)], "x1 double, x2 double, y double"
    ).repartition(7)
    line = fit_line(df, "x1", "y")
    slope, icept = np.polyfit(x1, y, 1)
    assert line.coefficients[0] == pytest.approx(slope, rel=1e-9)
    assert line.intercept == pytest.approx(icept, rel=1e-9)
    plane = fit_plane(df, "x1", "x2", "y")
    sol, *_ = np.linalg.lstsq(np.column_stack([np.ones(500), x1, x2]), y, rcond=None)
    assert (plane.intercept, *plane.coefficients) == pytest.approx(tuple(sol), rel=1e-8)


def test_grouped_lines_match_one_fit_per_group(spark):
    rows = [(g, float(x), 2.0 * g + 0.5 * x + (x % 3)) for g in range(4) for x in range(20)]
    rows.append((9, 3.0, 11.0))
    df = spark.createDataFrame(rows, "g int, x double, y double")
    got = {r["g"]: r for r in fit_line_by(df, ["g"], "x", "y").collect()}
    for g in range(4):
        xs = np.array([r[1] for r in rows if r[0] == g])
        ys = np.array([r[2] for r in rows if r[0] == g])
        slope, icept = np.polyfit(xs, ys, 1)
        assert got[g]["slope"] == pytest.approx(slope) and got[g]["intercept"] == pytest.approx(icept)
    assert got[9]["slope"] == 0.0 and got[9]["intercept"] == 11.0 and got[9]["rides"] == 1


def test_iterative_fit_reaches_the_closed_form(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(1, 50, 400)
    y = 3.0 + 2.0 * x + rng.normal(0, 3, 400)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    exact = fit_line(df, "x", "y")
    model, iterations = fit_line_iterative(df, "x", "y")
    assert 0 < iterations <= 100
    assert model.coefficients[0] == pytest.approx(exact.coefficients[0], rel=1e-4)
    assert model.intercept == pytest.approx(exact.intercept, rel=1e-4)


def huber_minimum(x, y, eps=1.35):
    """Joint minimizer of sum(s + H(r / s) * s) by alternating exact steps (the objective is convex)."""
    design = np.column_stack([np.ones_like(x), x])
    b, a = np.polyfit(x, y, 1)
    s = np.std(y)
    for _ in range(10000):
        z = np.abs(y - a - b * x) / s
        w = np.where(z <= eps, 1.0, eps / np.maximum(z, 1e-300))
        a, b = np.linalg.solve(design.T @ (design * w[:, None]), design.T @ (w * y))
        r = y - a - b * x
        inlier = np.abs(r) <= eps * s
        s_next = np.sqrt(np.sum(r[inlier] ** 2) / (len(y) - eps * eps * np.sum(~inlier)))
        if abs(s_next - s) < 1e-14 * s:
            break
        s = s_next
    return a, b, s


def test_huber_fit_reaches_the_minimum(spark):
    rng = np.random.default_rng(7)
    x = rng.uniform(1, 30, 300)
    y = 2.5 + 2.0 * x + rng.normal(0, 1, 300)
    y[:15] *= 40
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    model, scale = fit_line_huber(df, "x", "y")
    a, b, s = huber_minimum(x, y)
    assert model.intercept == pytest.approx(a, rel=1e-3)
    assert model.coefficients[0] == pytest.approx(b, rel=1e-3)
    assert scale == pytest.approx(s, rel=1e-3)


def test_scores_of_a_known_line(spark):
    # A known fare line and rides scored with it (values given to the test).
    model = LinearModel(("distance_km",), (-0.2458140545,), 98.1494530861, "fare_amount")
    rides = spark.createDataFrame(
        [("t1", 1, 6.6, 5.07), ("t2", 2, 2.22, 65.54), ("t3", 3, None, 9.0), ("t4", 4, float("nan"), 9.0),
         ("t5", 5, 4.0, None)],
        "trip_id string, driver_id int, distance_km double, fare_amount double",
    )
    got = {r["trip_id"]: r for r in score_fares(rides, model).collect()}
    assert set(got) == {"t1", "t2", "t5"}
    assert got["t1"]["predicted_fare"] == pytest.approx(96.52708032658639, abs=1e-6)
    assert got["t1"]["deviation"] == pytest.approx(91.45708032658638, abs=1e-6)
    assert got["t2"]["deviation"] == pytest.approx(32.063745885194976, abs=1e-6)
    assert got["t5"]["deviation"] is None

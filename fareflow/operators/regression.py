"""Least-squares fits of the fare and trend models.

Ordinary least squares with an intercept and no penalty has a closed form
in the first and second moments of the data.  The moments are one
aggregation (partial aggregates per task, merged after a single small
shuffle), so a fit is one pass over the data whatever its size or skew, and
grouped fits (per day, per driver) are one ``groupBy``.  Spark's moment
aggregates (``var_pop``, ``covar_pop``) are numerically stable and give an
exact zero for a constant feature.

Iterative and Huber fits use MLlib's ``LinearRegression`` (L-BFGS over a
distributed gradient aggregation).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    """A linear model: ``intercept + sum(coefficients[i] * features[i])``."""

    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float
    label: str
    source: str = "fitted"
    model_id: int | None = None
    extras: dict = field(default_factory=dict, compare=False)

    def predict(self, *columns: Column) -> Column:
        """Prediction as a column expression over the given feature columns."""
        cols = columns or tuple(F.col(f) for f in self.features)
        if len(cols) != len(self.coefficients):
            raise ValueError("one column per feature is required")
        out = F.lit(float(self.intercept))
        for coef, c in zip(self.coefficients, cols):
            out = out + F.lit(float(coef)) * c.cast("double")
        return out

    def terms(self) -> list[tuple[str, float]]:
        """``(term, coefficient)`` pairs, intercept first."""
        return [("intercept", float(self.intercept))] + [
            (f, float(c)) for f, c in zip(self.features, self.coefficients)
        ]


def line_fit_columns(x: str, y: str) -> list[Column]:
    """Aggregates giving ``rides, slope, intercept`` of ``y ~ x`` per group.

    Rows where ``x`` or ``y`` is null are not used (both must be null together).
    When ``x`` does not vary the slope is 0 and the intercept is the mean of y.
    """
    vx = F.var_pop(x)
    slope = F.when(vx > 0, F.covar_pop(x, y) / vx).otherwise(F.lit(0.0))
    return [
        F.count(x).alias("rides"),
        slope.alias("slope"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
    ]


def fit_line_by(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """One least-squares line per group: ``keys..., rides, slope, intercept``."""
    return df.groupBy(*keys).agg(*line_fit_columns(x, y))


def fit_line(df: DataFrame, x: str, y: str) -> LinearModel:
    """Least-squares line ``y = intercept + slope * x`` over the rows where both are set.

    Rows where ``x`` and ``y`` are null are counted as excluded in the same
    pass (``extras``: ``rows`` used, ``excluded``).
    """
    row = df.agg(*line_fit_columns(x, y), F.count(F.lit(1)).alias("seen")).first()
    if row is None or row["rides"] == 0:
        raise ValueError("training dataset is empty")
    return LinearModel(
        features=(x,),
        coefficients=(float(row["slope"]),),
        intercept=float(row["intercept"]),
        label=y,
        extras={"rows": int(row["rides"]), "excluded": int(row["seen"] - row["rides"])},
    )


def solve_plane(
    n: int,
    m1: float,
    m2: float,
    my: float,
    v11: float,
    v22: float,
    c12: float,
    c1y: float,
    c2y: float,
) -> tuple[float, float, float]:
    """Least-squares ``(intercept, b1, b2)`` from population moments.

    A constant feature gets coefficient 0; collinear features are fitted
    through the first one alone, which is one of the least-squares solutions.
    """
    if n == 0:
        raise ValueError("training dataset is empty")
    det = v11 * v22 - c12 * c12
    scale = max(v11 * v22, 1e-300)
    if v11 > 0 and v22 > 0 and det > 1e-12 * scale:
        b1 = (c1y * v22 - c2y * c12) / det
        b2 = (c2y * v11 - c1y * c12) / det
    elif v11 > 0:
        b1, b2 = c1y / v11, 0.0
    elif v22 > 0:
        b1, b2 = 0.0, c2y / v22
    else:
        b1 = b2 = 0.0
    return my - b1 * m1 - b2 * m2, b1, b2


def fit_plane(df: DataFrame, x1: str, x2: str, y: str) -> LinearModel:
    """Least-squares plane ``y = a + b1 * x1 + b2 * x2``, every row weight 1."""
    r = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x1).alias("m1"),
        F.avg(x2).alias("m2"),
        F.avg(y).alias("my"),
        F.var_pop(x1).alias("v11"),
        F.var_pop(x2).alias("v22"),
        F.covar_pop(x1, x2).alias("c12"),
        F.covar_pop(x1, y).alias("c1y"),
        F.covar_pop(x2, y).alias("c2y"),
    ).first()
    if r is None or r["n"] == 0:
        raise ValueError("training dataset is empty")
    vals = {k: (0.0 if r[k] is None else float(r[k])) for k in ("m1", "m2", "my", "v11", "v22", "c12", "c1y", "c2y")}
    a, b1, b2 = solve_plane(int(r["n"]), **vals)
    return LinearModel(
        features=(x1, x2), coefficients=(b1, b2), intercept=a, label=y, extras={"rows": int(r["n"])}
    )


def _mllib_fit(df: DataFrame, features: Sequence[str], label: str, **params):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        df.select(*features, label)
    )
    lr = LinearRegression(featuresCol="features", labelCol=label, regParam=0.0, elasticNetParam=0.0, **params)
    return lr.fit(assembled)


def fit_line_iterative(
    df: DataFrame, x: str, y: str, max_iter: int = 100, tol: float = 1e-6
) -> tuple[LinearModel, int]:
    """Least-squares line by L-BFGS; returns the model and the iterations used."""
    model = _mllib_fit(df, [x], y, solver="l-bfgs", maxIter=max_iter, tol=tol)
    iterations = int(model.summary.totalIterations)
    fitted = LinearModel((x,), (float(model.coefficients[0]),), float(model.intercept), y)
    return fitted, iterations


def fit_line_huber(
    df: DataFrame, x: str, y: str, epsilon: float = 1.35, max_iter: int = 100, tol: float = 1e-6
) -> tuple[LinearModel, float]:
    """Huber-loss line with a jointly fitted scale; returns the model and the scale."""
    model = _mllib_fit(df, [x], y, loss="huber", epsilon=epsilon, maxIter=max_iter, tol=tol)
    fitted = LinearModel((x,), (float(model.coefficients[0]),), float(model.intercept), y)
    return fitted, float(model.scale)


def fit_summary(df: DataFrame, model: LinearModel, x: str, y: str) -> DataFrame:
    """Row count, mean label, RMSE, MAE and R^2 of a line over the rows it fits."""
    resid = F.col(y) - model.predict(F.col(x))
    stats = df.select(F.col(y).alias("_y"), resid.alias("_r")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_y").alias("mean_fare"),
        F.sqrt(F.avg(F.col("_r") * F.col("_r"))).alias("rmse"),
        F.avg(F.abs("_r")).alias("mae"),
        F.sum(F.col("_r") * F.col("_r")).alias("_sse"),
        (F.var_pop("_y") * F.count(F.lit(1))).alias("_sst"),
    )
    r2 = F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    return stats.select(
        F.col("n").cast("bigint").alias("n"), "mean_fare", "rmse", "mae", r2.alias("r2")
    )


@dataclass(frozen=True)
class Moments:
    """Number, means and covariances of some columns: all that least-squares fits among them need."""

    columns: tuple[str, ...]
    rows: int
    means: np.ndarray
    covariances: np.ndarray

    def fit(self, features: Sequence[str], label: str) -> LinearModel:
        """``label`` as a linear function of ``features`` with an intercept.

        Features that depend on each other share their effect in the way that
        keeps the scaled coefficients smallest; a constant one gets 0.
        """
        if self.rows == 0:
            raise ValueError("training dataset is empty")
        at, to = [self.columns.index(f) for f in features], self.columns.index(label)
        spread = np.sqrt(np.diag(self.covariances)[at])
        scale = np.divide(1, spread, out=np.zeros(len(at)), where=spread > 0)
        correlations = self.covariances[np.ix_(at, at)] * np.outer(scale, scale)
        solved = np.linalg.lstsq(correlations, self.covariances[at, to] * scale, rcond=1e-11)[0] * scale
        return LinearModel(
            features=tuple(features),
            coefficients=tuple(solved.tolist()),
            intercept=float(self.means[to] - solved @ self.means[at]),
            label=label,
            extras={"rows": self.rows},
        )


def moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """The moments of ``columns``, which have no nulls, in one aggregation."""
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    row = df.agg(
        F.count(F.lit(1)), *(F.avg(c) for c in columns), *(F.covar_pop(columns[i], columns[j]) for i, j in pairs)
    ).first()
    values = [float(v or 0) for v in row[1:]]
    covariances = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, values[len(columns) :], strict=True):
        covariances[i, j] = covariances[j, i] = value
    return Moments(tuple(columns), int(row[0]), np.array(values[: len(columns)]), covariances)

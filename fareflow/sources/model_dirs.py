"""MLlib model directories: the on-disk form of saved regression models.

Jobs that keep models as MLlib directories (``LinearRegressionModel`` or a
``PipelineModel`` ending in one) can load them into a ``LinearModel`` for
scoring, and fit-and-save new ones with MLlib's least-squares solver.  A
directory with metadata but no data part is incomplete and fails to load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fareflow.operators.regression import LinearModel


def is_complete_model_dir(spark: SparkSession, path: str) -> bool:
    """Whether a model folder exists and has both its metadata and its data part."""
    try:
        return not (spark.read.text(f"{path}/metadata").isEmpty() or spark.read.parquet(f"{path}/data").isEmpty())
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def load_model_dir(path: str, features: Sequence[str], label: str) -> LinearModel:
    """The linear model saved at ``path`` (a regression or a pipeline ending in one)."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.regression import LinearRegressionModel

    try:
        model = LinearRegressionModel.load(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) and "data" in str(exc):
            raise ValueError(f"the model at {path} has no data part") from exc
        model = PipelineModel.load(path).stages[-1]
    coefficients = tuple(float(c) for c in model.coefficients)
    if len(coefficients) != len(features):
        raise ValueError(f"the model at {path} has {len(coefficients)} coefficients, not {len(features)}")
    return LinearModel(tuple(features), coefficients, float(model.intercept), label, source="loaded")


def fit_and_save_model_dir(rows: DataFrame, features: Sequence[str], label: str, path: str) -> LinearModel:
    """Fit ``label ~ features`` with MLlib's normal-equation solver and save it at ``path``."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        rows.select(*features, label)
    )
    model = LinearRegression(featuresCol="features", labelCol=label, solver="normal").fit(assembled)
    model.write().overwrite().save(path)
    return LinearModel(
        tuple(features), tuple(float(c) for c in model.coefficients), float(model.intercept), label
    )

"""The model store: a table of saved linear models, one row per save.

A save has an id, the model directory it belongs to (``path``), a save
time, the saved metadata JSON (class, engine version, uid, parameters) and
the model data: one coefficient per feature and an intercept.  Saving again
to a path replaces the model in effect: the *current* save of a path is its
latest one (ties broken by the larger id).  A save is *complete* when its
metadata is a JSON object naming a known label, and it has the matching
number of coefficients and an intercept; an incomplete current save is
never replaced by an older one - the job must fit again.

The store is read from one or more Parquet locations (for instance a shared
store plus a job's own folder) and written by appending one row per save.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.functions.rides import is_json_object
from fareflow.operators.regression import LinearModel

STORE_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("intercept", T.DoubleType()),
    ]
)

# Feature columns of each known label, in model order.
FEATURES_BY_LABEL = {
    "fare_amount": ("distance_km",),
    "avg_fare": ("hour_of_day", "minute_of_hour"),
}

FARE_MODEL_PATH = "models/fare_model"
TREND_MODEL_PATH = "models/fare_trend_model_v2"

_METADATA_SCHEMA = T.StructType(
    [
        T.StructField("class", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("sparkVersion", T.StringType()),
        T.StructField("uid", T.StringType()),
        T.StructField("paramMap", T.MapType(T.StringType(), T.StringType())),
        T.StructField("defaultParamMap", T.MapType(T.StringType(), T.StringType())),
    ]
)

# Regression settings written with every save: ordinary least squares.
DEFAULT_PARAMS = {
    "loss": "squaredError",
    "regParam": 0.0,
    "elasticNetParam": 0.0,
    "fitIntercept": True,
    "standardization": True,
    "solver": "auto",
    "maxIter": 100,
    "tol": 1e-06,
    "predictionCol": "prediction",
    "epsilon": 1.35,
}


def label_of(metadata: Column) -> Column:
    return F.get_json_object(metadata, "$.paramMap.labelCol")


def is_complete() -> Column:
    """Completeness of a store row, as a column expression."""
    label = label_of(F.col("metadata"))
    n = F.when(F.col("coefficients").isNotNull(), F.size("coefficients"))
    expected = F.when(label == "fare_amount", F.lit(1)).when(label == "avg_fare", F.lit(2))
    ok = (
        is_json_object(F.col("metadata"))
        & expected.isNotNull()
        & (n == expected)
        & F.col("intercept").isNotNull()
    )
    return F.coalesce(ok, F.lit(False))


class ModelStore:
    """Saved models read from ``read_paths`` plus ``write_path``; saves go to ``write_path``."""

    def __init__(self, spark: SparkSession, read_paths: Sequence[str], write_path: str):
        self.spark = spark
        self.read_paths = list(read_paths)
        self.write_path = write_path

    def table(self) -> DataFrame:
        parts = [self.spark.read.schema(STORE_SCHEMA).parquet(p) for p in self.read_paths]
        own = self._own_saves()
        if own is not None:
            parts.append(own)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _own_saves(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(STORE_SCHEMA).parquet(self.write_path)
        except Exception as exc:  # the folder does not exist before the first save
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def status(self) -> DataFrame:
        return store_status(self.table())

    def current(self, path: str) -> dict | None:
        """The current save of ``path`` as a dict with a ``complete`` flag, or None."""
        rows = current_saves(self.table().where(F.col("path") == path)).collect()
        if not rows:
            return None
        return rows[0].asDict()

    def load(self, path: str) -> LinearModel:
        """The model of the current save of ``path``; fails when it is not complete."""
        cur = self.current(path)
        if cur is None or not cur["complete"]:
            raise ValueError(f"no complete model is saved at {path}")
        label = cur["label"]
        return LinearModel(
            features=FEATURES_BY_LABEL[label],
            coefficients=tuple(float(c) for c in cur["coefficients"]),
            intercept=float(cur["intercept"]),
            label=label,
            source="loaded",
            model_id=int(cur["model_id"]),
        )

    def save(self, path: str, model: LinearModel) -> int:
        """Append a save of ``model`` at ``path``; returns the new model id."""
        now = datetime.now(timezone.utc)
        model_id = time.time_ns() // 1000
        metadata = {
            "class": "org.apache.spark.ml.regression.LinearRegressionModel",
            "timestamp": int(now.timestamp() * 1000),
            "sparkVersion": self.spark.version,
            "uid": f"LinearRegression_{uuid.uuid4().hex[:12]}",
            "paramMap": {"featuresCol": "features", "labelCol": model.label},
            "defaultParamMap": DEFAULT_PARAMS,
        }
        if "rows" in model.extras:
            # Training rows used and, when known, rows excluded as invalid.
            metadata["trainingSummary"] = {
                k: int(v) for k, v in model.extras.items() if k in ("rows", "excluded")
            }
        row = (
            model_id,
            path,
            now,
            json.dumps(metadata, separators=(",", ":")),
            [float(c) for c in model.coefficients],
            float(model.intercept),
        )
        self.spark.createDataFrame([row], STORE_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.write_path
        )
        return model_id


def current_saves(store: DataFrame) -> DataFrame:
    """Per path: save count and the current save, with ``label`` and ``complete``."""
    ranked = store.withColumn("label", label_of(F.col("metadata"))).withColumn(
        "complete", is_complete()
    )
    save = F.struct("model_id", "saved_at", "metadata", "coefficients", "intercept", "label", "complete")
    agg = ranked.groupBy("path").agg(
        F.count(F.lit(1)).alias("saves"),
        F.max_by(save, F.struct("saved_at", "model_id")).alias("cur"),
    )
    return agg.select("path", "saves", "cur.*")


def store_status(store: DataFrame) -> DataFrame:
    """One row per path: saves, current save, completeness and the action a job takes."""
    cur = current_saves(store)
    return cur.select(
        "path",
        F.col("saves").cast("bigint").alias("saves"),
        F.col("model_id").alias("current_model_id"),
        F.col("saved_at").alias("current_saved_at"),
        F.col("complete"),
        F.when(F.col("complete"), F.lit("load")).otherwise(F.lit("fit")).alias("action"),
    )


def store_params(store: DataFrame) -> DataFrame:
    """Saved metadata of every save whose metadata is a JSON object, as columns."""
    meta = F.from_json(F.col("metadata"), _METADATA_SCHEMA)
    parsed = store.where(is_json_object(F.col("metadata"))).withColumn("_m", meta)

    def param(name: str) -> Column:
        return F.coalesce(F.col("_m.paramMap")[name], F.col("_m.defaultParamMap")[name])

    return parsed.select(
        "model_id",
        "path",
        F.col("_m.sparkVersion").alias("spark_version"),
        F.col("_m.uid").alias("uid"),
        param("labelCol").alias("label_col"),
        param("featuresCol").alias("features_col"),
        param("regParam").try_cast("double").alias("reg_param"),
        param("elasticNetParam").try_cast("double").alias("elastic_net_param"),
        param("fitIntercept").try_cast("boolean").alias("fit_intercept"),
        param("solver").alias("solver"),
        param("loss").alias("loss"),
        F.when(F.col("coefficients").isNotNull(), F.size("coefficients")).cast("int").alias("n_coefficients"),
        F.col("_m.timestamp").alias("saved_ms"),
    )

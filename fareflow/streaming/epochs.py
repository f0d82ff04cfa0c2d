"""Exactly-once output for ``foreachBatch`` sinks.

A micro-batch writes each of its outputs to ``<folder>/epoch=<id>`` with
overwrite.  Spark re-runs an unfinished micro-batch with the same id after a
failure or restart, so a repeated write replaces the earlier attempt instead
of adding to it; readers see every epoch's rows once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def epoch_path(folder: str, epoch_id: int) -> str:
    return f"{folder}/epoch={int(epoch_id)}"


def write_epoch(df: DataFrame, folder: str, epoch_id: int) -> None:
    """Write one micro-batch's rows of an output, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(epoch_path(folder, epoch_id))


def _missing(exc: Exception) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def read_epochs(
    spark: SparkSession, folder: str, schema: T.StructType, before: int | None = None, keep_epoch: bool = False
) -> DataFrame:
    """All rows written to ``folder`` (only epochs below ``before`` if given), with their ``epoch`` if asked for."""
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    try:
        df = spark.read.schema(full).parquet(folder)
    except Exception as exc:
        if _missing(exc):
            return spark.createDataFrame([], full if keep_epoch else schema)
        raise
    if before is not None:
        df = df.where(F.col("epoch") < F.lit(int(before)))
    return df if keep_epoch else df.select(*schema.names)


def latest_epoch(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    """The largest epoch (below ``before`` if given) that has written rows to ``folder``."""
    try:
        df = spark.read.schema("marker int, epoch long").parquet(folder)
    except Exception as exc:
        if _missing(exc):
            return None
        raise
    if before is not None:
        df = df.where(F.col("epoch") < F.lit(int(before)))
    return df.agg(F.max("epoch")).first()[0]

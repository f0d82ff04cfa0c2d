"""Where jobs keep the folders they write: sinks, checkpoints, model saves.

Jobs write under the session's checkpoint directory, which on a cluster is a
shared, durable folder (``spark.checkpoint.dir``).  Each run takes a fresh
sub-folder, so runs never see each other's output and nothing has to be
deleted.  With the setting ``fareflow.state.dir``, jobs keep models, tables and
stream checkpoints in that folder instead, and later runs go on from there.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

STATE_SETTING = "fareflow.state.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    When the session names none (a local session, as in tests), a fresh local
    folder is created and registered as the checkpoint directory.  On a cluster
    that would be a different folder on every machine, so the setting is needed.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root is None and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    if root is None:
        root = tempfile.mkdtemp(prefix="fareflow-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of the job ``name``."""
    return os.path.join(checkpoint_root(spark), "fareflow-runs", f"{name}-{uuid.uuid4().hex}")


def state_dir(spark: SparkSession) -> str | None:
    """The folder in which jobs keep their state between runs, if the session names one."""
    return spark.conf.get(STATE_SETTING, None)


def table_path(data_dir: str, table: str) -> str:
    """Location of a Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the checkpoint directory and read it back.

    Used where several later steps read the same intermediate result: it is
    computed once, lineage is cut, and the copy lives on the shared,
    durable checkpoint storage, so a lost executor does not lose it.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "fareflow-tables", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

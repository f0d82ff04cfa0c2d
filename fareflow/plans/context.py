"""Inputs shared by the jobs: the tables of a data folder and a model store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow.sources.feed import read_feed_table, validate_feed
from fareflow.sources.history import TYPED_FIELDS, type_history, validate_history
from fareflow.sources.model_store import ModelStore
from fareflow.workspace import run_dir, state_dir, table_path


class Inputs:
    """The ride tables of ``data_dir`` and, on demand, a writable model store.

    ``keep_state=False`` gives the job a fresh folder even if the session names
    one for state.
    """

    def __init__(self, spark: SparkSession, data_dir: str, job: str = "job", keep_state: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.job = job
        self._state = state_dir(spark) if keep_state else None
        self._run: str | None = f"{self._state}/{job}" if self._state else None

    @property
    def run(self) -> str:
        if self._run is None:
            self._run = run_dir(self.spark, self.job)
        return self._run

    def history_text(self) -> DataFrame:
        return self.spark.read.parquet(table_path(self.data_dir, "ride_history"))

    def history_typed(self, fields: tuple[str, ...] = TYPED_FIELDS) -> DataFrame:
        return type_history(self.history_text(), fields)

    def history_validated(self) -> DataFrame:
        return validate_history(self.history_typed())

    def feed(self) -> DataFrame:
        return read_feed_table(self.spark, table_path(self.data_dir, "ride_feed"))

    def feed_validated(self) -> DataFrame:
        return validate_feed(self.feed())

    def store_table_path(self) -> str:
        return table_path(self.data_dir, "model_store")

    def model_store(self) -> ModelStore:
        """The given store; saves go to the state folder that all jobs share, else to this run's own."""
        return ModelStore(self.spark, [self.store_table_path()], f"{self._state or self.run}/model_store")

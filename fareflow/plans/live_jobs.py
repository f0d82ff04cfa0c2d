"""The fare deviation and fare trend jobs on a live feed, with all they keep in one state folder.

The first start fits both models on the CSV history and saves them as model
folders; later starts load them.  Results, stream progress and open windows are
in the state folder too, so a stopped job goes on where it was.
"""

from __future__ import annotations

import argparse
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators.regression import LinearModel
from fareflow.operators.windows import trend_training_rows
from fareflow.plans.stream_jobs import TREND_SCHEMA, drain, feed_table_stream, trend_writer
from fareflow.sources.history import fare_training_rows, read_history_csv, timed_fares, type_history
from fareflow.sources.model_dirs import fit_and_save_model_dir, is_complete_model_dir, load_model_dir
from fareflow.sources.model_store import FARE_MODEL_PATH, FEATURES_BY_LABEL, TREND_MODEL_PATH
from fareflow.streaming.writers import DeviationWriter


@dataclass(frozen=True)
class LiveJob:
    """A streaming job with its model, its writer and its results so far."""

    name: str
    model_source: str
    writer: Callable[[DataFrame, int], None]
    results: Callable[[], DataFrame]
    prediction: str


def load_or_fit(spark: SparkSession, path: str, label: str, rows: Callable[[], DataFrame]) -> tuple[LinearModel, str]:
    """The model saved at ``path`` and whether it was ``loaded`` or had to be ``fitted`` and saved first."""
    features, source = FEATURES_BY_LABEL[label], "loaded"
    if not is_complete_model_dir(spark, path):
        fit_and_save_model_dir(rows(), features, label, path)
        source = "fitted"
    return load_model_dir(path, features, label), source


def prepare_jobs(spark: SparkSession, history_csv: str | Sequence[str], state: str) -> list[LiveJob]:
    """Both jobs, with models from ``state`` or, where one is missing or incomplete, from the history."""
    history = type_history(read_history_csv(spark, history_csv), ("distance", "fare", "event_time"))
    fare, fare_source = load_or_fit(
        spark, f"{state}/{FARE_MODEL_PATH}", "fare_amount", lambda: fare_training_rows(history)
    )
    trend, trend_source = load_or_fit(
        spark, f"{state}/{TREND_MODEL_PATH}", "avg_fare", lambda: trend_training_rows(timed_fares(history))
    )
    deviations, windows = DeviationWriter(f"{state}/fare_deviation", fare), trend_writer(f"{state}/fare_trend", trend)
    return [
        LiveJob("fare_deviation", fare_source, deviations, lambda: deviations.output(spark), "predicted_fare"),
        LiveJob("fare_trend", trend_source, windows, lambda: windows.output(spark, TREND_SCHEMA), "predicted_next_avg_fare"),
    ]


def process_arrivals(spark: SparkSession, jobs: Sequence[LiveJob], feed: str, state: str) -> None:
    """Run both jobs over all feed lines that have arrived since they last ran."""
    for job in jobs:
        drain(feed_table_stream(spark, feed), job.writer, f"{state}/{job.name}/checkpoint")


def run_start(spark: SparkSession, history_csv: str | Sequence[str], feed: str, state: str) -> list[tuple]:
    """Start both jobs, process what has arrived, and stop.

    Returns for each job its name, the source of its model, the result rows that
    this start added, and the mean prediction over all its results.
    """
    jobs = prepare_jobs(spark, history_csv, state)
    before = [job.results().count() for job in jobs]
    process_arrivals(spark, jobs, feed, state)
    report = []
    for job, known in zip(jobs, before):
        rows, mean = job.results().agg(F.count(F.lit(1)), F.avg(job.prediction)).first()
        report.append((job.name, job.model_source, rows - known, mean))
    return report


def main(argv: Sequence[str]) -> int:
    """The command ``live``: run both jobs until stopped, or once."""
    parser = argparse.ArgumentParser(prog="fareflow live", description="Score a live ride feed until stopped.")
    parser.add_argument("history", help="folder of history CSV files with a header, to fit missing models on")
    parser.add_argument("feed", help="folder in which feed lines land as Parquet files")
    parser.add_argument("state", help="folder for models, results and stream progress, empty at the first start")
    parser.add_argument("--every", type=float, default=30, help="seconds between looks for new lines (default: 30)")
    parser.add_argument("--once", action="store_true", help="process what has arrived, report, and stop")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("fareflow-live").getOrCreate()
    if args.once:
        for name, source, rows, mean in run_start(spark, args.history, args.feed, args.state):
            print(f"{name}: model {source}, {rows} new rows, mean prediction {mean}")
        return 0
    jobs = prepare_jobs(spark, args.history, args.state)
    try:
        while True:
            process_arrivals(spark, jobs, args.feed, args.state)
            time.sleep(args.every)
    except KeyboardInterrupt:
        return 0

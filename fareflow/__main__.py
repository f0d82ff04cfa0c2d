"""Run one named job and write its result as Parquet.

    python -m fareflow fare_deviation_batch /data/rides /out/fare_deviation
    python -m fareflow trend_model_fit_or_load /data/rides /out/model --state /shared/fareflow
    python -m fareflow live /data/history_csv /data/feed /shared/fareflow
    python -m fareflow --list
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fareflow.plans import feed_jobs, history_jobs, live_jobs, model_jobs, review_jobs, scoring_jobs, stream_jobs
from fareflow.workspace import STATE_SETTING

MODULES = (history_jobs, model_jobs, review_jobs, feed_jobs, scoring_jobs, stream_jobs)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job function: public functions of the plan modules taking ``(spark, data_dir)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["live"]:
        return live_jobs.main(argv[1:])
    parser = argparse.ArgumentParser(prog="fareflow", description="Run a fareflow job, or both live jobs (fareflow live --help).")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder with ride_history, ride_feed, model_store")
    parser.add_argument("output", nargs="?", help="Parquet folder for the result (replaced)")
    parser.add_argument("--state", help="folder in which jobs keep models, tables and checkpoints between runs")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir or not args.output:
        parser.error("give a known job, a data folder and an output folder")
    spark = SparkSession.builder.appName(f"fareflow-{args.job}").getOrCreate()
    if args.state:
        spark.conf.set(STATE_SETTING, args.state)
    available[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

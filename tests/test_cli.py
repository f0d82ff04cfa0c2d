"""The command-line runner."""

import os

from fareflow.__main__ import main


def test_runs_a_job_into_parquet(spark, sf_small, scratch):
    out = os.path.join(scratch, "status")
    assert main(["model_store_status", sf_small, out]) == 0
    assert spark.read.parquet(out).count() == 6

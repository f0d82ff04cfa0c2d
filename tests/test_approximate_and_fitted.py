"""Approximate quantiles against exact ranks, fitted fare lines against the exact fit, and encoded rides."""

import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fareflow.functions.calendar import utc_date
from fareflow.plans import feed_jobs, model_jobs
from fareflow.plans.context import Inputs
from fareflow.sources.feed import accepted_feed


def groups_of(rows):
    found = defaultdict(list)
    for key, value in rows.collect():
        found[key].append(value)
    return found


def assert_ranks(result, exact, quantiles, accuracy):
    """Each quantile is a value whose rank is within 1 / accuracy of the share asked for."""
    assert {row[0] for row in result} == set(exact)
    for row in result:
        values = sorted(exact[row[0]])
        assert row[1] == len(values)
        slack = len(values) / accuracy + 1
        for value, share in zip(row[2:], quantiles, strict=True):
            below = sum(v < value for v in values)
            upto = sum(v <= value for v in values)
            assert upto > below, "not one of the values"
            assert below - slack <= share * len(values) <= upto + slack


def test_arrival_delay_quantiles(spark, sf_small):
    rides = accepted_feed(Inputs(spark, sf_small).feed_validated())
    exact = defaultdict(list)
    for day, received, happened in rides.select(
        utc_date(F.col("event_time")), F.unix_micros("received_at"), F.unix_micros("event_time")
    ).collect():
        exact[day].append((received - happened) / 1e6)
    assert_ranks(feed_jobs.arrival_delay_quantiles_approx(spark, sf_small).collect(), exact, (0.5, 0.99, 0.999), 100_000)


def terms(df):
    return {row["term"]: row["coefficient"] for row in df.collect()}


@pytest.mark.parametrize(("job", "rel"), [(model_jobs.fare_model_iterative_fit, 1e-3), (model_jobs.fare_model_huber_fit, 0.1)])
def test_fare_line_is_near_the_exact_fit(spark, sf_small, job, rel):
    exact, fitted = terms(model_jobs.fare_model_training(spark, sf_small)), terms(job(spark, sf_small))
    assert fitted["distance_km"] == pytest.approx(exact["distance_km"], rel=rel)


def test_feed_is_scanned_once_for_stored_models(spark, sf_small):
    plan = model_jobs.stored_fare_model_comparison(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_sliding_means_are_summed_per_minute_first(spark, sf_small):
    plan = feed_jobs.sliding_fare_avg(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Expand") < plan.index("partial_sum(fare_amount")

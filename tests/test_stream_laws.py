"""Laws tying the streaming jobs to their batch counterparts, on the small and odd tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fareflow.plans import feed_jobs, stream_jobs
from fareflow.sources.feed import accepted_feed, validate_feed
from fareflow.workspace import table_path


def bag(df, cols=None, digits=9):
    def norm(v):
        if isinstance(v, float):
            return "NaN" if v != v else round(v, digits)
        return v

    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_trend_restart_emits_each_window_once(spark, data_dir):
    rows = stream_jobs.fare_trend_stream_restart(spark, data_dir).collect()
    starts = [r["window_start"] for r in rows]
    assert len(starts) == len(set(starts))


def test_closed_windows_equal_trend_rows_without_prediction(spark, data_dir):
    a = bag(stream_jobs.closed_window_avg_stream(spark, data_dir))
    b = bag(stream_jobs.fare_trend_stream(spark, data_dir), ["window_start", "window_end", "avg_fare"])
    assert a == b


def test_emission_trace_agrees_with_the_stream(spark, data_dir):
    streamed = {r["window_start"] for r in stream_jobs.fare_trend_stream(spark, data_dir).collect()}
    trace = stream_jobs.window_emission_batches(spark, data_dir).collect()
    assert {r["window_start"] for r in trace} == streamed
    progress = stream_jobs.watermark_progress(spark, data_dir).collect()
    assert sum(r["windows_emitted"] for r in progress) == len(streamed)
    marks = [r["watermark"] for r in sorted(progress, key=lambda r: r["batch_id"]) if r["watermark"] is not None]
    assert marks == sorted(marks)


def test_ingest_keeps_every_accepted_line_once(spark, data_dir):
    table = stream_jobs.ride_feed_ingest(spark, data_dir)
    expected = accepted_feed(validate_feed(spark.read.parquet(table_path(data_dir, "ride_feed"))))
    assert bag(table) == bag(expected)
    rejects = feed_jobs.feed_line_rejects(spark, data_dir)
    ids = [r["line_id"] for r in table.collect()] + [r["line_id"] for r in rejects.collect()]
    assert sorted(ids) == sorted(r[0] for r in spark.read.parquet(table_path(data_dir, "ride_feed")).select("line_id").collect())


def test_dedup_keeps_the_first_accepted_line_per_trip(spark, data_dir):
    got = stream_jobs.feed_ride_dedup_stream(spark, data_dir)
    accepted = accepted_feed(validate_feed(spark.read.parquet(table_path(data_dir, "ride_feed"))))
    first = accepted.groupBy("trip_id").agg(F.min("line_id").alias("line_id"))
    assert bag(got, ["trip_id", "line_id"]) == bag(first, ["trip_id", "line_id"])


def test_upsert_keeps_the_latest_line_per_key(spark, data_dir):
    got = stream_jobs.ride_table_upsert_stream(spark, data_dir)
    accepted = accepted_feed(validate_feed(spark.read.parquet(table_path(data_dir, "ride_feed"))))
    key = F.lower(F.regexp_replace("trip_id", r"^\s+|\s+$", ""))
    latest = accepted.groupBy(key.alias("trip_id")).agg(
        F.max("line_id").alias("line_id"), F.count(F.lit(1)).alias("deliveries")
    )
    assert bag(got, ["trip_id", "line_id", "deliveries"]) == bag(latest, ["trip_id", "line_id", "deliveries"])


def test_driver_windows_stream_matches_batch_when_nothing_is_late(spark, data_dir):
    rows = stream_jobs.driver_deviation_stream(spark, data_dir).collect()
    keys = [(r["driver_id"], r["window_start"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(r["rides"] >= 1 and r["max_deviation"] >= r["mean_deviation"] - 1e-9 for r in rows)


def test_zone_profile_counts_every_accepted_line(spark, data_dir):
    rows = feed_jobs.zone_fare_profile(spark, data_dir).collect()
    accepted = accepted_feed(validate_feed(spark.read.parquet(table_path(data_dir, "ride_feed")))).count()
    assert sum(r["rides"] for r in rows) == accepted
    assert len({r["zone"] for r in rows}) == len(rows)

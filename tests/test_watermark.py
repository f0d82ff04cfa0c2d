"""Watermark rules on scripted micro-batches: replay operator, replay writer, Spark's own stream."""

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fareflow.operators.watermark import fare_partials, mean_of, replay_watermark
from fareflow.streaming.windows import WindowReplayWriter, native_window_stream


def t(hms: str) -> datetime:
    return datetime.fromisoformat(f"2024-03-01T{hms}")


# Scripted rides made up for the test.  Each scenario: list of batches, each a
# list of (event time or None, fare).
SCENARIO_A = [
    [("10:00:30", 10.0)],
    [("10:03:10", 20.0)],
    [("10:07:00", 30.0)],
    [("10:07:10", 40.0)],
    [("10:02:30", 100.0), ("09:50:00", 999.0)],
    [("10:20:00", 50.0)],
]
EXPECTED_A = {
    "09:56": 10.0, "09:57": 10.0, "09:58": 10.0, "09:59": 15.0, "10:00": 15.0, "10:01": 20.0,
    "10:02": 60.0, "10:03": 30.0, "10:04": 35.0, "10:05": 35.0, "10:06": 35.0, "10:07": 35.0,
}
EMITTED_AT_A = {"09:56": 2, "09:57": 2, "09:58": 3, "09:59": 3, "10:00": 3, "10:01": 3,
                "10:02": 6, "10:03": 6, "10:04": 6, "10:05": 6, "10:06": 6, "10:07": 6}

SCENARIO_B = [
    [("10:00:30", 10.0)],
    [("10:02:00", 20.0)],
    [("10:00:40", 30.0)],
    [("10:00:50", 80.0)],
    [("10:20:00", 5.0)],
]
EXPECTED_B = {"09:56": 20.0, "09:57": 40.0, "09:58": 35.0, "09:59": 35.0, "10:00": 35.0,
              "10:01": 20.0, "10:02": 20.0}
EXPECTED_C = dict(EXPECTED_B, **{"09:56": 10.0})


def lines_frame(spark, batches, first_batch=0):
    rows = []
    line = 0
    for b, batch in enumerate(batches):
        for hms, fare in batch:
            line += 1
            rows.append((line, b + first_batch, t(hms) if hms else None, fare))
    return spark.createDataFrame(rows, "line_id long, batch_id long, event_time timestamp, fare_amount double")


def window_values(rows):
    return {r["window_start"].strftime("%H:%M"): r["avg_fare"] for r in rows}


def replay(spark, batches, **kw):
    return replay_watermark(
        lines_frame(spark, batches), fare_partials(), slide="1 minute", pass_through=["line_id"], **kw
    )


def test_partly_and_fully_late_rides(spark):
    result = replay(spark, SCENARIO_A)
    emitted = result.emitted.select(
        "window_start", "emit_step", mean_of("fare_sum", "fare_n").alias("avg_fare")
    ).collect()
    assert window_values(emitted) == EXPECTED_A
    assert {r["window_start"].strftime("%H:%M"): r["emit_step"] for r in emitted} == EMITTED_AT_A
    dropped = result.contributions.where(~F.col("counted")).groupBy("step").count().collect()
    assert {r["step"]: r["count"] for r in dropped} == {4: 9}
    marks = {r["step"]: r["watermark"] for r in result.steps.collect()}
    assert marks[0] is None and marks[1] == t("09:59:30") and marks[4] == t("10:06:10")
    assert marks[6] == t("10:19:00")


def test_late_ride_in_the_batch_that_closes_its_window(spark):
    result = replay(spark, SCENARIO_B)
    emitted = result.emitted.select("window_start", mean_of("fare_sum", "fare_n").alias("avg_fare"))
    assert window_values(emitted.collect()) == EXPECTED_B


def test_null_fare_and_malformed_line(spark):
    rows = [(1, 0, t("10:00:30"), None), (2, 0, None, None), (3, 1, t("10:20:00"), 5.0)]
    lines = spark.createDataFrame(rows, "line_id long, batch_id long, event_time timestamp, fare_amount double")
    result = replay_watermark(lines, fare_partials(), slide="1 minute")
    emitted = result.emitted.select("window_start", mean_of("fare_sum", "fare_n").alias("avg_fare")).collect()
    assert window_values(emitted) == {"09:56": None, "09:57": None, "09:58": None, "09:59": None, "10:00": None}
    assert result.contributions.where(~F.col("counted")).count() == 0


def _writer(folder):
    return WindowReplayWriter(
        folder,
        prepare=lambda df: df,
        partials=fare_partials(),
        finish=lambda em: em.select(
            "window_start", "window_end", mean_of("fare_sum", "fare_n").alias("avg_fare")
        ),
    )


def _run(spark, writer, *micro_batches):
    """One run of the writer over ``(epoch, batches, first_batch)``."""
    for epoch, batches, first in micro_batches:
        writer(lines_frame(spark, batches, first_batch=first), epoch)
    writer.end_run(spark)


def test_restart_emits_every_window_once(spark, scratch):
    writer = _writer(os.path.join(scratch, "trend"))
    _run(spark, writer, (0, SCENARIO_B[:2], 0))
    _run(spark, writer, (1, SCENARIO_B[2:], 2))
    out = writer.output(spark, _schema()).collect()
    assert len(out) == len({r["window_start"] for r in out})
    assert window_values(out) == EXPECTED_C


def test_repeated_epoch_replaces_its_output(spark, scratch):
    writer = _writer(os.path.join(scratch, "trend"))
    _run(spark, writer, (0, SCENARIO_B[:2], 0), (0, SCENARIO_B[:2], 0))
    _run(spark, writer)
    _run(spark, writer, (1, SCENARIO_B[2:], 2), (1, SCENARIO_B[2:], 2))
    assert window_values(writer.output(spark, _schema()).collect()) == EXPECTED_C


@pytest.mark.parametrize("scenario,expected", [(SCENARIO_A, EXPECTED_A), (SCENARIO_B, EXPECTED_B)])
def test_micro_batches_do_not_change_the_windows(spark, scratch, scenario, expected):
    one = _writer(os.path.join(scratch, "one"))
    _run(spark, one, (0, scenario, 0))
    many = _writer(os.path.join(scratch, "many"))
    _run(spark, many, *((k, [batch], k) for k, batch in enumerate(scenario)))
    for writer in (one, many):
        assert window_values(writer.output(spark, _schema()).collect()) == expected


def _schema():
    from fareflow.plans.stream_jobs import WINDOW_SCHEMA

    return WINDOW_SCHEMA


@pytest.mark.parametrize("batches,expected", [(SCENARIO_A, EXPECTED_A), (SCENARIO_B, EXPECTED_B)])
def test_spark_stream_agrees_with_the_rules(spark, scratch, batches, expected):
    """Spark's withWatermark stream, one file per micro-batch, gives the same windows."""
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for b, batch in enumerate(batches):
        table = pa.table(
            {
                "event_time": pa.array([t(h) for h, _ in batch], pa.timestamp("us", tz="UTC")),
                "fare_amount": pa.array([f for _, f in batch], pa.float64()),
            }
        )
        path = os.path.join(landing, f"batch-{b:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + 10 * b, 1_700_000_000 + 10 * b))
    stream = (
        spark.readStream.schema("event_time timestamp, fare_amount double")
        .option("maxFilesPerTrigger", "1")
        .parquet(landing)
    )
    out = native_window_stream(stream, [F.avg("fare_amount").alias("avg_fare")])
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "checkpoint")
    query = (
        out.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert window_values(spark.read.parquet(sink).collect()) == expected

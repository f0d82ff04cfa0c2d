"""Windows of a stream come once, also when a run fails while it writes them."""

from datetime import datetime, timedelta, timezone

import pytest

from fareflow.plans.stream_jobs import WINDOW_SCHEMA, trend_writer
from fareflow.streaming import windows


def feed(spark, minutes, batch):
    """One ride a minute, made up for the test."""
    start = datetime(2026, 3, 2, tzinfo=timezone.utc)
    line = '{"trip_id":"t%d","distance_km":1.0,"fare_amount":%d.5,"timestamp":"%s"}'
    rows = [(m, batch, start, line % (m, m, (start + timedelta(minutes=m)).strftime("%Y-%m-%d %H:%M:%S"))) for m in minutes]
    return spark.createDataFrame(rows, "line_id long, batch_id long, received_at timestamp, value string")


def results(spark, writer):
    return sorted((r["window_start"], r["avg_fare"]) for r in writer.output(spark, WINDOW_SCHEMA).collect())


@pytest.mark.parametrize("failing", [1, 2, 3])
def test_windows_come_once_after_a_failed_run_end(spark, scratch, monkeypatch, failing):
    whole = trend_writer(f"{scratch}/whole", None)
    whole(feed(spark, range(20), 0), 0)
    whole(feed(spark, range(20, 40), 1), 1)
    whole.end_run(spark)

    broken, written = trend_writer(f"{scratch}/broken", None), []
    broken(feed(spark, range(20), 0), 0)

    def write_or_fail(df, folder, epoch):
        written.append(folder)
        if len(written) == failing:
            raise OSError("the disk is full")
        real(df, folder, epoch)

    real = windows.write_epoch
    monkeypatch.setattr(windows, "write_epoch", write_or_fail)
    with pytest.raises(OSError):
        broken.end_run(spark)
    monkeypatch.setattr(windows, "write_epoch", real)
    assert results(spark, broken) == []
    broken(feed(spark, range(20, 40), 1), 1)
    broken.end_run(spark)
    assert results(spark, broken) == results(spark, whole) and len(results(spark, whole)) > 30

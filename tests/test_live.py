"""The live-stream jobs on a file stream that delivers one arrival batch per micro-batch."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from fareflow.operators.regression import LinearModel
from fareflow.sources.feed import FEED_SCHEMA
from fareflow.streaming.live import start_fare_deviation, start_fare_trend
from tests.test_watermark import EXPECTED_A, SCENARIO_A, window_values


def land(folder, batches):
    """One Parquet file of feed lines per arrival batch, in arrival order."""
    os.makedirs(folder)
    line = 0
    for b, batch in enumerate(batches):
        values, ids = [], []
        for hms, fare in batch:
            line += 1
            ids.append(line)
            values.append(json.dumps({"trip_id": f"t{line}", "driver_id": 7, "distance_km": 2.0,
                                      "fare_amount": fare, "timestamp": f"2024-03-01 {hms}"}))
        values.append("keepalive")
        ids.append(10_000 + b)
        n = len(values)
        table = pa.table({
            "line_id": pa.array(ids, pa.int64()),
            "batch_id": pa.array([b] * n, pa.int64()),
            "received_at": pa.array([0] * n, pa.timestamp("us", tz="UTC")),
            "value": pa.array(values, pa.string()),
        })
        path = os.path.join(folder, f"batch-{b:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + 10 * b, 1_700_000_000 + 10 * b))


def stream(spark, folder):
    return spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", "1").parquet(folder)


def test_live_trend_follows_the_watermark_rules(spark, scratch):
    # Rides and a keepalive line per batch, made up for the test.
    landing = os.path.join(scratch, "landing")
    land(landing, SCENARIO_A)
    model = LinearModel(("hour_of_day", "minute_of_hour"), (0.5, 0.25), 10.0, "avg_fare")
    sink = os.path.join(scratch, "trend")
    start_fare_trend(stream(spark, landing), model, sink, os.path.join(scratch, "ck"), once=True).awaitTermination()
    rows = spark.read.parquet(sink).collect()
    assert window_values(rows) == EXPECTED_A
    for r in rows:
        start = r["window_start"]
        assert r["predicted_next_avg_fare"] == 10.0 + 0.5 * start.hour + 0.25 * start.minute


def test_live_deviation_scores_every_ride_line(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(landing, SCENARIO_A)
    model = LinearModel(("distance_km",), (1.5,), 4.0, "fare_amount")
    sink = os.path.join(scratch, "deviation")
    start_fare_deviation(stream(spark, landing), model, sink, os.path.join(scratch, "ck"), once=True).awaitTermination()
    rows = spark.read.parquet(sink).collect()
    fares = sorted(f for batch in SCENARIO_A for _, f in batch)
    assert sorted(r["fare_amount"] for r in rows) == fares
    assert all(r["predicted_fare"] == 7.0 and r["deviation"] == abs(r["fare_amount"] - 7.0) for r in rows)


def test_live_deviation_can_print_to_the_console(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(landing, SCENARIO_A[:2])
    model = LinearModel(("distance_km",), (1.5,), 4.0, "fare_amount")
    query = start_fare_deviation(stream(spark, landing), model, None, os.path.join(scratch, "ck"), once=True)
    query.awaitTermination()
    assert query.exception() is None
    assert sum(p["numInputRows"] for p in query.recentProgress) == 4


"""Streaming tables must not depend on the order of deliveries, on micro-batches or on restarts."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from fareflow.operators.regression import LinearModel
from fareflow.plans.stream_jobs import WINDOW_SCHEMA, start_settled_windows
from fareflow.streaming.driver_tables import DailyStatements, ShiftWriter
from fareflow.streaming.sources import feed_file_stream, stage_feed
from fareflow.streaming.writers import AlertWriter

START = datetime(2026, 3, 2, tzinfo=timezone.utc)
FEED = "line_id long, batch_id long, received_at timestamp, value string"


def lines(spark, rides):
    """Feed lines made up for the test, from line id, trip, driver, minute and fare."""
    text = '{"trip_id":"%s","driver_id":%d,"distance_km":1.0,"fare_amount":%s,"timestamp":"%s"}'
    rows = [
        (i, 0, START, text % (trip, driver, fare, (START + timedelta(minutes=minute)).strftime("%Y-%m-%d %H:%M:%S")))
        for i, trip, driver, minute, fare in rides
    ]
    return spark.createDataFrame(rows, FEED)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


MODEL = LinearModel(("distance_km",), (2.0,), 3.0, "fare_amount")


@pytest.mark.parametrize("make", [lambda f: ShiftWriter(f), lambda f: AlertWriter(f, MODEL, 17.0)], ids=["shifts", "alerts"])
def test_any_order_of_deliveries_gives_the_same_table(spark, sf_small, scratch, make):
    feed = spark.read.parquet(f"{sf_small}/ride_feed.parquet")
    whole, parts = make(f"{scratch}/whole"), make(f"{scratch}/parts")
    whole(feed, 0)
    for epoch, part in enumerate([2, 0, 1]):
        deliveries = feed.where((F.col("line_id") / 250).cast("int") % 3 == part)
        parts(deliveries, epoch)
        make(f"{scratch}/parts")(deliveries, epoch)  # a restart repeats the last micro-batch
    assert rows_of(parts.output(spark)) == rows_of(whole.output(spark)) and whole.output(spark).count() > 1


def test_a_late_ride_joins_two_shifts(spark, scratch):
    writer = ShiftWriter(scratch)
    writer(lines(spark, [(1, "a", 7, 0, 10), (2, "b", 7, 60, 20), (3, "c", 7, 300, 30), (4, "d", 8, 0, 5)]), 0)
    assert [(r["driver_id"], r["rides"]) for r in writer.output(spark).orderBy("driver_id", "first_ride").collect()] == [(7, 2), (7, 1), (8, 1)]
    writer(lines(spark, [(5, "late", 7, 180, 40), (6, "e", 7, 421, 50)]), 1)
    found = writer.output(spark).orderBy("driver_id", "first_ride").collect()
    # Breaks of exactly two hours do not end a shift, one of 121 minutes does.
    assert [(r["driver_id"], r["rides"], r["avg_fare"]) for r in found] == [(7, 4, 25.0), (7, 1, 50.0), (8, 1, 5.0)]


def test_statements_keep_what_they_said_when_issued(spark, scratch):
    statements, first, second = DailyStatements(spark, scratch), date(2026, 3, 2), date(2026, 3, 3)
    statements.run(lines(spark, [(1, "a", 7, 0, 10), (2, "b", 7, 60, 20), (3, "c", 8, 0, 5)]), first)
    corrections = lines(spark, [(4, "A ", 7, 0, 11), (5, "c", 9, 0, 5)])
    statements.run(corrections, second)
    once = rows_of(statements.output())
    statements.run(corrections, second)
    assert rows_of(statements.output()) == once
    assert {(r["driver_id"], r["issued_on"], r["issued_fare"], r["trips"], r["fare_amount"]) for r in statements.output().collect()} == {
        (7, first, 30.0, 2, 31.0), (8, first, 5.0, 0, 0.0), (9, second, 5.0, 1, 5.0)
    }


def test_settled_windows_are_the_same_after_a_restart(spark, sf_small, scratch):
    feed = spark.read.parquet(f"{sf_small}/ride_feed.parquet")
    for name, parts in (("whole", ["true"]), ("parts", ["batch_id < 5040", "batch_id >= 5040"])):
        for part in parts:
            stage_feed(feed.where(part), f"{scratch}/{name}/landing")
            stream = feed_file_stream(spark, f"{scratch}/{name}/landing")
            # Lines arrive up to 12 hours late, also after the restart.
            start_settled_windows(stream, f"{scratch}/{name}/sink", f"{scratch}/{name}/checkpoint", "13 hours").awaitTermination()
    whole, parts = (rows_of(spark.read.schema(WINDOW_SCHEMA).parquet(f"{scratch}/{name}/sink")) for name in ("whole", "parts"))
    assert len(whole) > 10 and [(r[0], pytest.approx(r[2])) for r in parts] == [(r[0], r[2]) for r in whole]

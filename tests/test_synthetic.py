"""Synthetic rides: independent of partitioning, in range, and valid feed lines."""

from pyspark.sql import functions as F

from fareflow.functions.rides import decode_ride, encode_ride
from fareflow.sources.synthetic import synth_rides


def test_same_rows_under_any_partitioning(spark):
    one = synth_rides(spark, 2000, seed=5, partitions=1).collect()
    many = synth_rides(spark, 2000, seed=5, partitions=13).collect()
    assert sorted(one) == sorted(many)
    assert synth_rides(spark, 50, seed=6).collect() != synth_rides(spark, 50, seed=5).collect()


def test_value_ranges(spark):
    df = synth_rides(spark, 5000, seed=1)
    r = df.agg(
        F.min("driver_id"), F.max("driver_id"), F.min("distance_km"), F.max("distance_km"),
        F.min("fare_amount"), F.max("fare_amount"), F.count_distinct("trip_id"),
    ).first()
    assert 1 <= r[0] and r[1] <= 100
    assert 1.0 <= r[2] and r[3] <= 50.0
    assert 5.0 <= r[4] and r[5] <= 150.0
    assert r[6] == 5000
    ids = [row["trip_id"] for row in df.limit(20).collect()]
    assert all(len(i) == 36 and i[14] == "4" and i[19] in "89ab" for i in ids)


def test_rides_round_trip_through_feed_lines(spark):
    rides = synth_rides(spark, 300, seed=2)
    lines = rides.select(
        "*",
        encode_ride(F.col("trip_id"), F.col("driver_id"), F.col("distance_km"), F.col("fare_amount"), F.col("event_time")).alias("value"),
    )
    back = lines.select("trip_id", "driver_id", "distance_km", "fare_amount", "timestamp", decode_ride(F.col("value")).alias("r"))
    for row in back.collect():
        assert row["r"]["parse_ok"]
        assert (row["r"]["trip_id"], row["r"]["driver_id"], row["r"]["distance_km"], row["r"]["fare_amount"], row["r"]["timestamp"]) == (
            row["trip_id"], row["driver_id"], row["distance_km"], row["fare_amount"], row["timestamp"]
        )

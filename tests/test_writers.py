"""foreachBatch writers over several micro-batches, including a repeated one."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fareflow.functions.parsing import strip_blanks
from fareflow.sources.feed import accepted_feed, validate_feed
from fareflow.streaming.writers import FeedIngestWriter, FirstDeliveryWriter, UpsertWriter
from fareflow.workspace import table_path

# Arrival batches at which the feed is cut into micro-batches.
CUTS = [0, 2000, 5040, 8000, 10**9]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed(request, spark, data_root):
    return spark.read.parquet(table_path(f"{data_root}/{request.param}", "ride_feed"))


def run_in_parts(writer, feed, repeat=(1, 2)):
    """Feed the writer one micro-batch per cut; some epochs are delivered twice, as after a failure."""
    for epoch, (lo, hi) in enumerate(zip(CUTS, CUTS[1:])):
        part = feed.where((F.col("batch_id") >= lo) & (F.col("batch_id") < hi))
        writer(part, epoch)
        if epoch in repeat:
            writer(part, epoch)


def rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_ingest_over_parts_equals_one_pass(spark, feed, scratch):
    writer = FeedIngestWriter(os.path.join(scratch, "ingest"))
    run_in_parts(writer, feed)
    expected = accepted_feed(validate_feed(feed))
    assert rows(writer.output(spark), ["line_id", "trip_id"]) == rows(expected, ["line_id", "trip_id"])


def test_first_delivery_over_parts(spark, feed, scratch):
    writer = FirstDeliveryWriter(os.path.join(scratch, "dedup"))
    run_in_parts(writer, feed)
    accepted = accepted_feed(validate_feed(feed))
    first = accepted.groupBy("trip_id").agg(F.min("line_id").alias("line_id"))
    assert rows(writer.output(spark), ["trip_id", "line_id"]) == rows(first, ["trip_id", "line_id"])


def test_first_delivery_when_later_lines_arrive_first(spark, feed, scratch):
    writer = FirstDeliveryWriter(os.path.join(scratch, "dedup"))
    lines = feed.where("line_id is not null").unionByName(
        feed.where("line_id is not null").withColumn("line_id", F.col("line_id") + 10**9)  # all delivered again
    )
    for epoch, part in enumerate([lines.where("line_id >= 1000000000"), lines.where("line_id < 1000000000")]):
        writer(part, epoch)
    first = accepted_feed(validate_feed(lines)).groupBy("trip_id").agg(F.min("line_id").alias("line_id"))
    assert rows(writer.output(spark), ["trip_id", "line_id"]) == rows(first, ["trip_id", "line_id"])


@pytest.mark.parametrize("compact_every", [1, 2, 16])
def test_upsert_over_parts(spark, feed, scratch, compact_every):
    writer = UpsertWriter(os.path.join(scratch, "upsert"), compact_every=compact_every)
    run_in_parts(writer, feed)
    accepted = accepted_feed(validate_feed(feed))
    key = F.lower(strip_blanks(F.col("trip_id")))
    latest = accepted.groupBy(key.alias("trip_id")).agg(
        F.max("line_id").alias("line_id"), F.count(F.lit(1)).alias("deliveries")
    )
    cols = ["trip_id", "line_id", "deliveries"]
    assert rows(writer.output(spark), cols) == rows(latest, cols)

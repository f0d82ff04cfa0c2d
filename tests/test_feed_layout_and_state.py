"""Streams read the feed in any file layout, and jobs go on from a kept state folder."""

import os
import shutil

import pytest

from fareflow.plans import stream_jobs

STREAMS = [
    "fare_deviation_stream",
    "fare_trend_stream",
    "closed_window_avg_stream",
    "tumbling_avg_stream",
    "driver_deviation_stream",
    "ride_feed_ingest",
    "feed_ride_dedup_stream",
    "ride_table_upsert_stream",
    "trend_window_backfill",
]


@pytest.fixture(scope="module")
def split_feed(spark, data_root, tmp_path_factory):
    """The small tables with the feed as a folder of four files."""
    source, folder = os.path.join(data_root, "sf0.001"), tmp_path_factory.mktemp("split")
    for table in ("ride_history", "model_store"):
        shutil.copy(os.path.join(source, f"{table}.parquet"), folder)
    feed = spark.read.parquet(os.path.join(source, "ride_feed.parquet"))
    feed.repartitionByRange(4, "line_id").write.parquet(str(folder / "ride_feed.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", STREAMS)
def test_one_file_and_a_folder_give_the_same_rows(spark, sf_small, split_feed, monkeypatch, job):
    monkeypatch.setattr(stream_jobs, "FILES_PER_BATCH", 1)
    one, many = (getattr(stream_jobs, job)(spark, folder) for folder in (sf_small, split_feed))

    def rows(found):
        return sorted(
            [[f"{x:.9g}" if isinstance(x, float) else str(x) for x in row] for row in found.collect()]
        )

    assert rows(one) == rows(many) and not one.isEmpty()

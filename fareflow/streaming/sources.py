"""Streaming sources: the ride feed from files, history CSV files, a text socket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.sources.feed import FEED_SCHEMA
from fareflow.sources.history import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, HISTORY_TEXT_SCHEMA


def feed_file_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Feed lines landing as Parquet files in ``folder`` (a path or pattern); each file is read once."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def feed_socket_stream(spark: SparkSession, host: str = "localhost", port: int = 9999) -> DataFrame:
    """Feed lines read live from a TCP text socket (no replay after a restart).

    Lines get an arrival time so the same jobs can run on them; the arrival
    batch is the minute of arrival, and a socket gives no delivery offset.
    """
    lines = spark.readStream.format("socket").option("host", host).option("port", port).load()
    received = F.current_timestamp()
    return lines.select(
        F.lit(None).cast("long").alias("line_id"),
        (F.unix_seconds(received) / 60).cast("long").alias("batch_id"),
        received.alias("received_at"),
        F.col("value"),
    )


def stage_feed(feed: DataFrame, landing: str) -> None:
    """Land feed rows as new Parquet files in a folder a feed stream reads."""
    feed.write.mode("append").parquet(landing)


def history_csv_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """History CSV files landing in ``folder``, read with the declared text schema."""
    reader = spark.readStream.options(**CSV_READ_OPTIONS).schema(HISTORY_TEXT_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.csv(folder)


def stage_history_csv(history_text: DataFrame, landing: str) -> None:
    """Land history rows as new CSV files (with header) in a folder, one for each partition."""
    history_text.write.mode("append").options(**CSV_WRITE_OPTIONS).csv(landing)

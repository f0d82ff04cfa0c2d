"""The fare jobs on a live stream of feed lines, one Spark micro-batch per arrival.

For sources that deliver lines as they arrive (a text socket, a message
queue), each Spark micro-batch is one arrival batch, so Spark's own
event-time machinery applies the watermark rules: ``withWatermark`` on the
event time and a windowed aggregation in append mode, with window state in
the state store.  Both jobs append to a Parquet folder (or print to the
console when no folder is given) and checkpoint their progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareflow.operators.regression import LinearModel
from fareflow.operators.scoring import predict_trend, score_fares
from fareflow.sources.feed import decode_feed, typed_feed
from fareflow.streaming.sources import feed_socket_stream
from fareflow.streaming.windows import native_window_stream


def _append(df: DataFrame, sink: str | None, checkpoint: str, once: bool) -> StreamingQuery:
    """Append to a Parquet folder, or print each micro-batch untruncated when ``sink`` is None."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if sink is None:
        writer = writer.format("console").option("truncate", "false")
    else:
        writer = writer.format("parquet").option("path", sink)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_fare_deviation(
    lines: DataFrame, model: LinearModel, sink: str | None, checkpoint: str, once: bool = False
) -> StreamingQuery:
    """Score each arriving ride line with the fare model and append it with its deviation."""
    return _append(score_fares(decode_feed(lines), model), sink, checkpoint, once)


def start_fare_trend(
    lines: DataFrame, model: LinearModel, sink: str | None, checkpoint: str, once: bool = False
) -> StreamingQuery:
    """Append each 5-minute window sliding by 1 minute, once closed, with its trend prediction."""
    timed = typed_feed(lines).select("event_time", "fare_amount")
    windows = native_window_stream(timed, [F.avg("fare_amount").alias("avg_fare")])
    out = predict_trend(windows, model).select(
        "window_start", "window_end", "avg_fare", "predicted_next_avg_fare"
    )
    return _append(out, sink, checkpoint, once)


def start_socket_jobs(
    spark: SparkSession,
    fare_model: LinearModel,
    trend_model: LinearModel,
    folder: str,
    host: str = "localhost",
    port: int = 9999,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Run both fare jobs on ride lines read from a TCP text socket (each job opens its own connection)."""
    deviation = start_fare_deviation(
        feed_socket_stream(spark, host, port), fare_model, f"{folder}/deviation", f"{folder}/deviation-checkpoint"
    )
    trend = start_fare_trend(
        feed_socket_stream(spark, host, port), trend_model, f"{folder}/trend", f"{folder}/trend-checkpoint"
    )
    return deviation, trend


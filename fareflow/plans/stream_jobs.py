"""Streaming jobs over the ride feed and history files, and their traces.

Each job reads its input as a stream, writes through a checkpointed
``foreachBatch`` writer into a fresh run folder, drains everything available
(``availableNow``), and returns what the sink holds.  The ``*_restart`` jobs
stop after a first delivery of the input and resume on the same checkpoint
after the rest has landed.  The trace jobs (watermark progress, emission
batches, late rides) evaluate the same watermark rules over the feed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fareflow.functions.calendar import hour_of_day, minute_of_hour, utc_date
from fareflow.operators.ranks import value_at_share
from fareflow.operators.regression import LinearModel
from fareflow.operators.scoring import has_distance
from fareflow.operators.watermark import fare_partials, mean_of, replay_watermark
from fareflow.plans.context import Inputs
from fareflow.plans.model_jobs import fare_model_in_effect, trend_model_in_effect
from fareflow.plans.scoring_jobs import trend_windows
from fareflow.sources.feed import typed_feed
from fareflow.sources.history import fare_training_rows
from fareflow.streaming.driver_tables import DailyStatements, ShiftWriter
from fareflow.streaming.epochs import write_epoch
from fareflow.streaming.sources import (
    feed_file_stream,
    history_csv_stream,
    stage_feed,
    stage_history_csv,
)
from fareflow.streaming.windows import WindowReplayWriter, native_window_stream
from fareflow.streaming.writers import (
    AlertWriter,
    DeviationWriter,
    FeedIngestWriter,
    FirstDeliveryWriter,
    HistoryLoadWriter,
    UpsertWriter,
)
from fareflow.workspace import materialize, table_path

# Arrival batch at which the restart jobs stop their first run
# (arrivals before 2026-03-05 12:00 UTC).
RESTART_BATCH = 5040

# Files of the feed that one micro-batch reads at most.
FILES_PER_BATCH = 64


def drain(stream: DataFrame, writer, checkpoint: str) -> None:
    """Run ``writer`` over everything available in ``stream``, then stop."""
    query = (
        stream.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")
    if isinstance(writer, WindowReplayWriter):
        writer.end_run(stream.sparkSession)


def feed_table_stream(spark: SparkSession, path: str) -> DataFrame:
    """A feed table as a stream, whether it is one file or a folder of part files.

    Spark streams a single file only if its path is a pattern, so the last
    character is written as one.
    """
    path = path.rstrip("/")
    return feed_file_stream(spark, f"{path[:-1]}[{path[-1]}]", max_files=FILES_PER_BATCH)


def _feed(inputs: Inputs) -> DataFrame:
    return feed_table_stream(inputs.spark, table_path(inputs.data_dir, "ride_feed"))


def _two_deliveries(inputs: Inputs, writer, landing: str) -> None:
    """Feed lines before ``RESTART_BATCH`` land and are drained; then the rest."""
    feed = inputs.feed()
    checkpoint = f"{inputs.run}/checkpoint"
    stage_feed(feed.where(F.col("batch_id") < RESTART_BATCH), landing)
    drain(feed_file_stream(inputs.spark, landing, FILES_PER_BATCH), writer, checkpoint)
    stage_feed(feed.where(F.col("batch_id") >= RESTART_BATCH), landing)
    drain(feed_file_stream(inputs.spark, landing, FILES_PER_BATCH), writer, checkpoint)


# Fare deviation -----------------------------------------------------------


def fare_deviation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feed line as it streams in; unscorable lines go to a quarantine."""
    inputs = Inputs(spark, data_dir, "fare_deviation_stream")
    writer = DeviationWriter(inputs.run, fare_model_in_effect(inputs))
    drain(_feed(inputs), writer, f"{inputs.run}/checkpoint")
    return writer.output(spark)


def fare_deviation_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deviation stream stopped part way and resumed on its checkpoint."""
    inputs = Inputs(spark, data_dir, "fare_deviation_stream_restart", keep_state=False)
    model = fare_model_in_effect(inputs)
    feed = inputs.feed()
    landing, checkpoint = f"{inputs.run}/landing", f"{inputs.run}/checkpoint"
    stage_feed(feed.where(F.col("batch_id") < RESTART_BATCH), landing)
    drain(feed_file_stream(spark, landing, FILES_PER_BATCH), DeviationWriter(inputs.run, model), checkpoint)
    stage_feed(feed.where(F.col("batch_id") >= RESTART_BATCH), landing)
    resumed = DeviationWriter(inputs.run, fare_model_in_effect(inputs))
    drain(feed_file_stream(spark, landing, FILES_PER_BATCH), resumed, checkpoint)
    return resumed.output(spark)


# Windowed streams -----------------------------------------------------------


def _timed_lines(batch: DataFrame) -> DataFrame:
    return typed_feed(batch).select("line_id", "batch_id", "event_time", "fare_amount")


WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("avg_fare", T.DoubleType()),
    ]
)

TREND_SCHEMA = T.StructType(list(WINDOW_SCHEMA.fields) + [T.StructField("predicted_next_avg_fare", T.DoubleType())])


def _window_means(emitted: DataFrame) -> DataFrame:
    return emitted.select("window_start", "window_end", mean_of("fare_sum", "fare_n").alias("avg_fare"))


def _with_trend(model: LinearModel):
    def finish(emitted: DataFrame) -> DataFrame:
        start = F.col("window_start")
        return _window_means(emitted).withColumn(
            "predicted_next_avg_fare", model.predict(hour_of_day(start), minute_of_hour(start))
        )

    return finish


def trend_writer(folder: str, model: LinearModel | None, slide: str | None = "1 minute") -> WindowReplayWriter:
    """Closed 5-minute windows of feed fares (with the trend prediction when a model is given)."""
    return WindowReplayWriter(
        folder,
        prepare=_timed_lines,
        partials=fare_partials(),
        finish=_with_trend(model) if model is not None else _window_means,
        size="5 minutes",
        slide=slide,
        delay_seconds=60,
    )


def fare_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare and trend prediction of each closed sliding window of the feed stream."""
    inputs = Inputs(spark, data_dir, "fare_trend_stream")
    writer = trend_writer(inputs.run, trend_model_in_effect(inputs))
    drain(_feed(inputs), writer, f"{inputs.run}/checkpoint")
    return writer.output(spark, TREND_SCHEMA)


def fare_trend_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend stream stopped part way and resumed; every window is emitted once."""
    inputs = Inputs(spark, data_dir, "fare_trend_stream_restart", keep_state=False)
    writer = trend_writer(inputs.run, trend_model_in_effect(inputs))
    _two_deliveries(inputs, writer, f"{inputs.run}/landing")
    return writer.output(spark, TREND_SCHEMA)


def closed_window_avg_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare of each sliding window of the feed stream once it closes."""
    inputs = Inputs(spark, data_dir, "closed_window_avg_stream")
    writer = trend_writer(inputs.run, None)
    drain(_feed(inputs), writer, f"{inputs.run}/checkpoint")
    return writer.output(spark, WINDOW_SCHEMA)


TUMBLING_SCHEMA = T.StructType(
    list(WINDOW_SCHEMA.fields)
    + [
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("minute_of_hour", T.IntegerType()),
        T.StructField("n_rides", T.LongType()),
    ]
)


def _training_rows(emitted: DataFrame) -> DataFrame:
    start = F.col("window_start")
    return emitted.select(
        "window_start",
        "window_end",
        mean_of("fare_sum", "fare_n").alias("avg_fare"),
        hour_of_day(start).alias("hour_of_day"),
        minute_of_hour(start).alias("minute_of_hour"),
        F.col("rides").cast("bigint").alias("n_rides"),
    )


def tumbling_avg_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend training rows built continuously: closed tumbling 5-minute windows of the feed."""
    inputs = Inputs(spark, data_dir, "tumbling_avg_stream")
    writer = WindowReplayWriter(
        inputs.run, prepare=_timed_lines, partials=fare_partials(), finish=_training_rows, slide=None
    )
    drain(_feed(inputs), writer, f"{inputs.run}/checkpoint")
    return writer.output(spark, TUMBLING_SCHEMA)


DRIVER_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("driver_id", T.IntegerType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("rides", T.LongType()),
        T.StructField("mean_deviation", T.DoubleType()),
        T.StructField("max_deviation", T.DoubleType()),
    ]
)


def driver_deviation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and closed tumbling 5-minute window: scored rides, mean and largest deviation.

    All lines with an event time drive the (global) watermark; only scored
    lines with a driver count in the driver windows.
    """
    inputs = Inputs(spark, data_dir, "driver_deviation_stream")
    model = fare_model_in_effect(inputs)

    def prepare(batch: DataFrame) -> DataFrame:
        decoded = typed_feed(batch)
        predicted = model.predict(F.col("distance_km"))
        deviation = F.when(has_distance(), F.abs(F.col("fare_amount") - predicted))
        used = F.col("driver_id").isNotNull() & deviation.isNotNull() & ~F.isnan(deviation)
        return decoded.select(
            "batch_id", "event_time", "driver_id", deviation.alias("deviation"), used.alias("used")
        )

    def finish(emitted: DataFrame) -> DataFrame:
        return emitted.select(
            "driver_id",
            "window_start",
            F.col("rides").cast("bigint").alias("rides"),
            (F.col("dev_sum") / F.col("rides")).alias("mean_deviation"),
            F.col("dev_max").alias("max_deviation"),
        )

    writer = WindowReplayWriter(
        inputs.run,
        prepare=prepare,
        partials={
            "rides": (F.lit(1).cast("long"), "sum"),
            "dev_sum": (F.col("deviation"), "sum"),
            "dev_max": (F.col("deviation"), "max"),
        },
        finish=finish,
        slide=None,
        keys=["driver_id"],
        key_types=[T.IntegerType()],
        use_col="used",
    )
    drain(_feed(inputs), writer, f"{inputs.run}/checkpoint")
    return writer.output(spark, DRIVER_WINDOW_SCHEMA)


# Ingest, deduplication, upsert ---------------------------------------------


def ride_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and validate the feed stream into a rides table and a quarantine."""
    inputs = Inputs(spark, data_dir, "ride_feed_ingest")
    writer = FeedIngestWriter(inputs.run)
    drain(_feed(inputs), writer, f"{inputs.run}/checkpoint")
    return writer.output(spark)


def feed_ride_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip once: the first accepted delivery, later ones dropped."""
    inputs = Inputs(spark, data_dir, "feed_ride_dedup_stream")
    writer = FirstDeliveryWriter(inputs.run)
    drain(_feed(inputs), writer, f"{inputs.run}/checkpoint")
    return writer.output(spark)


def ride_table_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rides table keyed by trip, where a later delivery replaces an earlier one."""
    inputs = Inputs(spark, data_dir, "ride_table_upsert_stream")
    writer = UpsertWriter(inputs.run)
    drain(_feed(inputs), writer, f"{inputs.run}/checkpoint")
    return writer.output(spark)


def history_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load history CSV files as they land, each once, across a stop and a restart.

    The history arrives in two deliveries of CSV files; the load drains the
    first, stops, and resumes on its checkpoint after the second has landed.
    """
    inputs = Inputs(spark, data_dir, "history_incremental_load", keep_state=False)
    landing, checkpoint = f"{inputs.run}/landing", f"{inputs.run}/checkpoint"
    first, second = inputs.history_text().randomSplit([0.5, 0.5], seed=17)
    writer = HistoryLoadWriter(inputs.run)
    stage_history_csv(first, landing)
    drain(history_csv_stream(spark, landing), writer, checkpoint)
    stage_history_csv(second, landing)
    drain(history_csv_stream(spark, landing), writer, checkpoint)
    return writer.output(spark)


# Trend window corrections -----------------------------------------------------


BACKFILL_SCHEMA = T.StructType(list(TREND_SCHEMA.fields) + [T.StructField("corrected", T.BooleanType())])


def merge_window_corrections(streamed: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace streamed window values by the late-free ones; flag changed averages."""
    b = batch.select(
        "window_start",
        F.col("window_end").alias("b_end"),
        F.col("avg_fare").alias("b_avg"),
        F.col("predicted_next_avg_fare").alias("b_pred"),
    )
    joined = streamed.join(b, "window_start", "left")
    return joined.select(
        "window_start",
        F.coalesce("b_end", "window_end").alias("window_end"),
        F.when(F.col("b_end").isNotNull(), F.col("b_avg")).otherwise(F.col("avg_fare")).alias("avg_fare"),
        F.when(F.col("b_end").isNotNull(), F.col("b_pred"))
        .otherwise(F.col("predicted_next_avg_fare"))
        .alias("predicted_next_avg_fare"),
        (F.col("b_end").isNotNull() & ~_same_average(F.col("avg_fare"), F.col("b_avg"))).alias("corrected"),
    )


def _same_average(a: F.Column, b: F.Column) -> F.Column:
    """Both null, both NaN, or equal up to rounding (the two sides add the fares in different orders)."""
    close = F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b), F.lit(1.0))
    return F.coalesce((a.isNull() & b.isNull()) | (F.isnan(a) & F.isnan(b)) | close, F.lit(False))


def trend_window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend stream's window table, corrected with averages that count late rides.

    The merge writes a new version of the window table; running it again on
    its own output changes nothing.
    """
    inputs = Inputs(spark, data_dir, "trend_window_backfill")
    model = trend_model_in_effect(inputs)
    writer = trend_writer(inputs.run, model)
    drain(_feed(inputs), writer, f"{inputs.run}/checkpoint")
    streamed = writer.output(spark, TREND_SCHEMA)
    merged = merge_window_corrections(streamed, trend_windows(inputs, model))
    write_epoch(merged, f"{inputs.run}/window_table", 1)
    return spark.read.schema(BACKFILL_SCHEMA).parquet(f"{inputs.run}/window_table/epoch=1")


# Traces of the watermark rules over the feed table --------------------------


def _feed_replay(spark: SparkSession, data_dir: str):
    lines = _timed_lines(Inputs(spark, data_dir).feed())
    return replay_watermark(
        lines, fare_partials(), size="5 minutes", slide="1 minute", delay_seconds=60, pass_through=["line_id", "event_time"]
    )


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch of the trend stream: latest event time, watermark, windows emitted."""
    result = _feed_replay(spark, data_dir)
    emitted = result.emitted.groupBy(F.col("emit_step").alias("step")).agg(
        F.count(F.lit(1)).alias("windows_emitted")
    )
    return result.steps.join(emitted, "step", "left").select(
        F.col("step").alias("batch_id"),
        "max_event_time",
        "watermark",
        F.coalesce(F.col("windows_emitted"), F.lit(0)).cast("bigint").alias("windows_emitted"),
    )


def window_emission_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per emitted window: the emitting micro-batch and the rides counted or dropped as late."""
    result = _feed_replay(spark, data_dir)
    dropped = (
        result.contributions.where(~F.col("counted"))
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("rides_dropped"))
    )
    return result.emitted.join(dropped, "window_start", "left").select(
        "window_start",
        F.col("emit_step").alias("emitted_batch_id"),
        F.col("rides").cast("bigint").alias("rides_counted"),
        F.coalesce(F.col("rides_dropped"), F.lit(0)).cast("bigint").alias("rides_dropped"),
    )


def late_ride_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that lose at least one sliding window as late, and the watermark they missed."""
    result = _feed_replay(spark, data_dir)
    return (
        result.contributions.where(~F.col("counted"))
        .groupBy("line_id", F.col("step").alias("batch_id"), "event_time")
        .agg(
            F.count(F.lit(1)).cast("int").alias("dropped_windows"),
            F.first("late_threshold").alias("watermark"),
        )
    )


# Alerts -----------------------------------------------------------------------


def deviation_threshold(inputs: Inputs, model: LinearModel, share: str) -> float:
    """The smallest fare deviation that at least ``share`` of the past rides do not exceed."""
    past = fare_training_rows(inputs.history_typed(("distance", "fare")))
    deviation = F.abs(F.col("fare_amount") - model.predict(F.col("distance_km")))
    found = value_at_share(materialize(past.select(deviation.alias("deviation")), "past-deviations"), "deviation", share)
    if found is None:
        raise ValueError("no past rides to set a threshold by")
    return found


def fare_alert_stream(spark: SparkSession, data_dir: str, share: str = "0.99") -> DataFrame:
    """One alert for each feed trip whose fare deviates more than ``share`` of past rides did."""
    inputs = Inputs(spark, data_dir, "fare_alert_stream")
    model = fare_model_in_effect(inputs)
    writer = AlertWriter(inputs.run, model, deviation_threshold(inputs, model, share))
    drain(_feed(inputs), writer, f"{inputs.run}/checkpoint")
    return writer.output(spark)


# Driver tables ------------------------------------------------------------------


def driver_shift_stream(spark: SparkSession, data_dir: str, gap_seconds: int = 2 * 3600) -> DataFrame:
    """Driver shifts, rides without a break of more than ``gap_seconds`` between them, from the feed stream."""
    inputs = Inputs(spark, data_dir, "driver_shift_stream")
    writer = ShiftWriter(inputs.run, gap_seconds)
    drain(_feed(inputs), writer, f"{inputs.run}/checkpoint")
    return writer.output(spark)


def driver_day_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, kilometres and fares per driver and day, with what each statement said when it was issued."""
    inputs = Inputs(spark, data_dir, "driver_day_statements")
    statements, feed = DailyStatements(spark, inputs.run), inputs.feed()
    arrived = utc_date(F.col("received_at"))
    for (day,) in feed.select(arrived.alias("day")).distinct().orderBy("day").collect():  # one row a day
        statements.run(feed.where(arrived == F.lit(day)), day)
    return statements.output()


# Spark's own watermark ------------------------------------------------------------


def start_settled_windows(lines: DataFrame, sink: str, checkpoint: str, lateness: str) -> StreamingQuery:
    """Append the mean fare of each 5-minute window once no ride of it can be more than ``lateness`` behind."""
    timed = typed_feed(lines).select("event_time", "fare_amount")
    windows = native_window_stream(timed, [F.avg("fare_amount").alias("avg_fare")], slide=None, delay=lateness)
    writer = windows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return writer.outputMode("append").trigger(availableNow=True).start()


def settled_window_avg_stream(spark: SparkSession, data_dir: str, lateness: str = "13 hours") -> DataFrame:
    """Mean fare of each 5-minute window of the feed, published once and never to be corrected.

    Rides arrive up to 12 hours late.  With a watermark behind that, every ride
    counts, however the stream is cut into micro-batches and runs.
    """
    inputs = Inputs(spark, data_dir, "settled_window_avg_stream")
    sink = f"{inputs.run}/sink"
    start_settled_windows(_feed(inputs), sink, f"{inputs.run}/checkpoint", lateness).awaitTermination()
    return spark.read.schema(WINDOW_SCHEMA).parquet(sink)

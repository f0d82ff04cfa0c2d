"""Windowed fare averages over a stream, emitted once each window closes.

Two implementations of the same rules (see ``fareflow.operators.watermark``):

* ``native_window_stream`` - Spark's own streaming aggregation:
  ``withWatermark`` + ``groupBy(window)`` in append mode, with window state
  in the state store.  Each Spark micro-batch is one arrival batch, which is
  what a live source such as a socket gives.
* ``WindowReplayWriter`` - a ``foreachBatch`` writer for feeds whose lines
  carry their arrival batch id.  Micro-batches only store their typed lines.
  When the run ends, the watermark rules are applied arrival batch by arrival
  batch to all lines of the run, followed by one empty batch; the windows
  still open (as mergeable partial aggregates) and the largest event time are
  kept for the next run.  How Spark cuts a run into micro-batches therefore
  does not change the windows; where a run stops does, as its empty batch
  closes windows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.operators.watermark import ReplayResult, replay_watermark
from fareflow.streaming.epochs import latest_epoch, read_epochs, write_epoch


def native_window_stream(
    lines: DataFrame,
    aggs: Sequence[Column],
    time_col: str = "event_time",
    size: str = "5 minutes",
    slide: str | None = "1 minute",
    delay: str = "1 minute",
) -> DataFrame:
    """``window_start, window_end, aggs...`` of a stream, in append mode after a watermark."""
    window = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    agged = (
        lines.where(F.col(time_col).isNotNull())
        .withWatermark(time_col, delay)
        .groupBy(window.alias("window"))
        .agg(*aggs)
    )
    values = [c for c in agged.columns if c != "window"]
    return agged.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *values
    )


class WindowReplayWriter:
    """``foreachBatch`` writer applying the watermark rules per arrival batch.

    ``prepare`` turns the raw micro-batch into rows with ``batch_id``,
    ``event_time`` (null allowed) and the columns ``partials`` reads.
    ``finish`` turns emitted windows (keys, bounds, ``emit_step`` and the
    merged partials) into the output rows.  Everything is written under the
    epoch it covers, so a repeated epoch or run end replaces its earlier
    attempt.  Call ``end_run`` when the stream has stopped.
    """

    def __init__(
        self,
        folder: str,
        prepare: Callable[[DataFrame], DataFrame],
        partials: Mapping[str, tuple[Column, str]],
        finish: Callable[[DataFrame], DataFrame],
        size: str = "5 minutes",
        slide: str | None = "1 minute",
        delay_seconds: int = 60,
        keys: Sequence[str] = (),
        key_types: Sequence[T.DataType] = (),
        use_col: str | None = None,
    ):
        self.folder = folder
        self.prepare = prepare
        self.partials = dict(partials)
        self.finish = finish
        self.size, self.slide, self.delay_seconds = size, slide, delay_seconds
        self.keys, self.key_types = list(keys), list(key_types)
        self.use_col = use_col

    @property
    def sink(self) -> str:
        return f"{self.folder}/sink"

    @property
    def _lines(self) -> str:
        return f"{self.folder}/state/lines"

    @property
    def _windows(self) -> str:
        return f"{self.folder}/state/windows"

    @property
    def _clock(self) -> str:
        return f"{self.folder}/state/clock"

    def _state_schema(self) -> T.StructType:
        fields = [T.StructField(k, t) for k, t in zip(self.keys, self.key_types)]
        fields += [T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType())]
        for name, (_, kind) in self.partials.items():
            fields.append(T.StructField(name, T.DoubleType()))
        return T.StructType(fields)

    def replay(self, spark: SparkSession, lines: DataFrame, previous: int | None) -> ReplayResult:
        carry_windows, carry_max = None, None
        self._carry_max = None
        if previous is not None:
            clock = spark.read.parquet(f"{self._clock}/epoch={previous}").first()
            carry_max = clock["max_event_micros"] if clock else None
            carry_windows = spark.read.schema(self._state_schema()).parquet(f"{self._windows}/epoch={previous}")
            self._carry_max = carry_max
        return replay_watermark(
            lines,
            self.partials,
            size=self.size,
            slide=self.slide,
            delay_seconds=self.delay_seconds,
            keys=self.keys,
            carry_windows=carry_windows,
            carry_max=carry_max,
            use_col=self.use_col,
        )

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        write_epoch(self.prepare(batch), self._lines, epoch_id)

    def end_run(self, spark: SparkSession) -> None:
        """Emit the windows that the lines stored since the last run's end have closed."""
        stored = latest_epoch(spark, self._lines)
        previous = latest_epoch(spark, self._clock)
        if stored is None or stored == previous:
            return
        epoch_id = stored
        lines = spark.read.parquet(self._lines).where(F.col("epoch") > (-1 if previous is None else previous)).drop("epoch")
        result = self.replay(spark, lines, previous).persist()
        try:
            write_epoch(self.finish(result.emitted), self.sink, epoch_id)
            pending = result.pending.select(
                *self.keys,
                "window_start",
                "window_end",
                *[F.col(n).cast("double").alias(n) for n in self.partials],
            )
            write_epoch(pending, self._windows, epoch_id)
            seen = lines.agg(F.max(F.unix_micros("event_time")).alias("m")).first()["m"]
            if self._carry_max is not None and (seen is None or self._carry_max > seen):
                seen = self._carry_max
            clock = spark.createDataFrame([(1, seen)], "marker int, max_event_micros long")
            write_epoch(clock.coalesce(1), self._clock, epoch_id)
        finally:
            result.unpersist()

    def output(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """Every row the writer has emitted so far.

        The clock is written last.  Rows of a run end that failed before that
        are left out: the next run end emits their windows.
        """
        ended = read_epochs(spark, self._clock, T.StructType([T.StructField("marker", T.IntegerType())]), keep_epoch=True)
        rows = read_epochs(spark, self.sink, schema, keep_epoch=True)
        return rows.join(F.broadcast(ended.select("epoch")), "epoch", "left_semi").select(*schema.names)

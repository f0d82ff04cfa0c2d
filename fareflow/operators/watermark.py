"""Event-time watermark rules, replayed over arrival batches.

A streaming windowed aggregation in append mode follows three rules, per
micro-batch ``k`` in arrival order:

* the watermark ``W(k)`` is the largest event time of the earlier batches
  minus the allowed delay (none before any event has been seen);
* a row of batch ``k`` counts in those of its windows that end after
  ``W(k-1)``, the watermark of the previous batch; its other windows drop it
  as late;
* a window is emitted once, in the first batch whose watermark has reached
  its end, and its state is then discarded.

When rows carry the arrival batch they came in (the feed's ``batch_id``),
these rules can be evaluated for many arrival batches at once with
ordinary DataFrame operations: a per-batch maximum, a running maximum over
the (small) table of batches, a join of rows to their batch's late
threshold, a windowed aggregation, and a lookup of the first batch whose
watermark covers each window end.  A final empty batch closes the windows
that the last watermark has passed.  Windows still open afterwards are
returned as partial aggregates, so the next run can continue from them.

Running maxima and lookups are partitioned: by blocks of batch ids and by
hour buckets of time; only the tables of block maxima and of hour buckets
are ordered as a whole.  The batch table and the window table are written
once to the session's checkpoint directory, because several later steps
read them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.workspace import materialize

# How a partial aggregate of a window merges with another one.
MERGES = {"sum": F.sum, "max": F.max, "min": F.min}


@dataclass
class ReplayResult:
    """Everything the rules decide for one run.

    * ``steps`` - one row per batch, the closing batch last: ``step,
      max_event_time, watermark, late_threshold, closing``.
    * ``contributions`` - one row per (row, window): keys, pass-through
      columns, ``step, window_start, window_end, late_threshold, counted``.
    * ``emitted`` - windows emitted in this run with ``emit_step`` and their
      merged partial aggregates.
    * ``pending`` - windows still open at the end, as partial aggregates.
    """

    steps: DataFrame
    contributions: DataFrame
    decided: DataFrame
    keys: list[str]
    partials: list[str]

    def persist(self) -> "ReplayResult":
        """Keep the decided windows in memory when both outputs are written."""
        self.decided = self.decided.persist()
        return self

    def unpersist(self) -> None:
        self.decided.unpersist()

    @property
    def emitted(self) -> DataFrame:
        group = [*self.keys, "window_start", "window_end"]
        return self.decided.where(F.col("emit_step").isNotNull()).select(*group, "emit_step", *self.partials)

    @property
    def pending(self) -> DataFrame:
        group = [*self.keys, "window_start", "window_end"]
        return self.decided.where(F.col("emit_step").isNull()).select(*group, *self.partials)


def _interval(seconds: int) -> Column:
    return F.expr(f"INTERVAL {int(seconds)} SECONDS")


def replay_watermark(
    lines: DataFrame,
    partials: Mapping[str, tuple[Column, str]],
    *,
    step_col: str = "batch_id",
    time_col: str = "event_time",
    size: str = "5 minutes",
    slide: str | None = None,
    delay_seconds: int = 60,
    keys: Sequence[str] = (),
    pass_through: Sequence[str] = (),
    carry_windows: DataFrame | None = None,
    carry_max: int | None = None,
    use_col: str | None = None,
) -> ReplayResult:
    """Apply the watermark rules to ``lines`` (all rows of one run).

    ``partials`` maps an output name to ``(row-level expression, merge)``,
    where merge is ``sum``, ``max`` or ``min``; window values are built from
    these mergeable parts.  ``carry_windows`` and ``carry_max`` are the
    ``pending`` windows and the largest event time (epoch microseconds) of
    the previous run; the
    previous run ended with its closing batch, whose watermark is
    ``carry_max - delay``.  When ``use_col`` is given, rows where it is false
    advance the watermark but count in no window.
    """
    carry_ts = (
        F.timestamp_micros(F.lit(int(carry_max)))
        if carry_max is not None
        else F.lit(None).cast("timestamp")
    )
    delay = _interval(delay_seconds)

    per_step = lines.groupBy(F.col(step_col).alias("step")).agg(
        F.max(time_col).alias("max_event_time"), F.lit(False).alias("closing")
    )
    closing = per_step.agg(
        F.coalesce(F.max("step") + 1, F.lit(0).cast("long")).alias("step"),
        F.lit(None).cast("timestamp").alias("max_event_time"),
        F.lit(True).alias("closing"),
    )
    steps = _watermarks(per_step.unionByName(closing), carry_ts, delay)
    steps = materialize(steps, "arrival-batches")

    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    timed = lines.where(F.col(time_col).isNotNull())
    if use_col is not None:
        timed = timed.where(F.col(use_col))
    contributions = (
        timed.select(
            F.col(step_col).alias("step"),
            *keys,
            *pass_through,
            win.alias("_w"),
            *[expr.alias(name) for name, (expr, _) in partials.items()],
        )
        .join(steps.select("step", "late_threshold"), "step")
        .select(
            "step",
            *keys,
            *pass_through,
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            "late_threshold",
            *partials.keys(),
        )
        .withColumn(
            "counted",
            F.col("late_threshold").isNull() | (F.col("window_end") > F.col("late_threshold")),
        )
    )

    group = [*keys, "window_start", "window_end"]
    merged_aggs = [MERGES[kind](name).alias(name) for name, (_, kind) in partials.items()]
    counted = contributions.where("counted").groupBy(*group).agg(*merged_aggs)
    if carry_windows is not None:
        counted = counted.unionByName(carry_windows.select(*group, *partials.keys())).groupBy(*group).agg(
            *merged_aggs
        )
    # Window ends and window values both come from this table: materialize it once.
    counted = materialize(counted, "windows")

    emit_at = _first_step_reaching(
        counted.select(F.col("window_end").alias("t")).distinct(),
        steps.where(F.col("watermark").isNotNull()).select(F.col("watermark").alias("t"), F.col("step").alias("s")),
    )
    decided = counted.join(emit_at, "window_end", "left")
    return ReplayResult(steps=steps, contributions=contributions, decided=decided, keys=list(keys), partials=list(partials))


# Batches per block of the running-maximum scan.
STEP_BLOCK = 1024

# Width of the time buckets of the watermark lookup, in microseconds (one hour).
TIME_BUCKET = 3600 * 1_000_000


def _watermarks(per_step: DataFrame, carry_ts: Column, delay: Column) -> DataFrame:
    """Add ``watermark`` and ``late_threshold`` to the per-batch table.

    The watermark of a batch is the largest event time of the earlier
    batches (and the carried one) minus the delay; the late threshold is the
    watermark of the batch before.  The running maximum is a blocked scan:
    within blocks of consecutive batch ids, and over the (much smaller) table
    of block maxima; the previous batch is found through each batch's
    successor.
    """
    blocked = per_step.withColumn("block", F.floor(F.col("step") / STEP_BLOCK))
    blocks = blocked.groupBy("block").agg(
        F.max("max_event_time").alias("block_max"), F.min("step").alias("block_first")
    )
    block_order = Window.orderBy("block")
    blocks = blocks.select(
        "block",
        F.max("block_max").over(block_order.rowsBetween(Window.unboundedPreceding, -1)).alias("before_block"),
        F.lead("block_first").over(block_order).alias("next_block_first"),
    )
    in_block = Window.partitionBy("block").orderBy("step")
    prior = F.greatest(
        F.max("max_event_time").over(in_block.rowsBetween(Window.unboundedPreceding, -1)),
        F.col("before_block"),
        carry_ts,
    )
    scanned = (
        blocked.join(blocks, "block")
        .withColumn("watermark", prior - delay)
        .withColumn("next_step", F.coalesce(F.lead("step").over(in_block), F.col("next_block_first")))
    )
    previous = scanned.where(F.col("next_step").isNotNull()).select(
        F.col("next_step").alias("step"), F.col("watermark").alias("previous_watermark")
    )
    return (
        scanned.join(previous, "step", "left")
        .withColumn("late_threshold", F.coalesce(F.col("previous_watermark"), carry_ts - delay))
        .select("step", "max_event_time", "closing", "watermark", "late_threshold")
    )


def _first_step_reaching(ends: DataFrame, marks: DataFrame) -> DataFrame:
    """For each window end ``t``, the first batch ``s`` whose watermark is at or after it.

    Watermarks never decrease from batch to batch, so the answer is the
    smallest batch id among the watermarks at or after the end.  Ends and
    watermarks are grouped into hour buckets: within a bucket, a running
    minimum walking times downwards (at equal times the watermark comes
    first, since it counts); when a bucket has no such watermark, the
    smallest batch id of the later buckets, from the table of buckets.
    """

    def bucket() -> Column:
        return F.floor(F.unix_micros("t") / F.lit(TIME_BUCKET))

    rows = ends.select("t", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("s")).unionByName(
        marks.select("t", F.lit(1).alias("kind"), "s")
    ).withColumn("bucket", bucket())
    walk_down = (
        Window.partitionBy("bucket")
        .orderBy(F.col("t").desc(), F.col("kind").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    in_bucket = (
        rows.withColumn("found", F.min("s").over(walk_down))
        .where(F.col("kind") == 0)
        .select("t", "bucket", "found")
    )
    buckets = rows.groupBy("bucket").agg(F.min("s").alias("bucket_first"))
    later = Window.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    after = buckets.select("bucket", F.min("bucket_first").over(later).alias("later_first"))
    return in_bucket.join(after, "bucket").select(
        F.col("t").alias("window_end"), F.coalesce("found", "later_first").alias("emit_step")
    )


# Mergeable parts of a window's mean fare and ride count.
def fare_partials(fare: str = "fare_amount") -> dict[str, tuple[Column, str]]:
    return {
        "fare_sum": (F.col(fare), "sum"),
        "fare_n": (F.col(fare).isNotNull().cast("long"), "sum"),
        "rides": (F.lit(1).cast("long"), "sum"),
    }


def mean_of(sum_col: str, n_col: str) -> Column:
    """Mean from a sum and a count of non-null values; null when the count is 0."""
    return F.when(F.col(n_col) > 0, F.col(sum_col) / F.col(n_col))

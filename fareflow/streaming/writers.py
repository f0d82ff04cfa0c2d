"""``foreachBatch`` writers for the stateless and keyed feed streams.

Every writer decodes a micro-batch once, writes each of its outputs to a
per-epoch folder (see ``fareflow.streaming.epochs``) and keeps any state it
needs as tables in its own folder, so a restart on the same checkpoint
continues where the previous run stopped and a repeated micro-batch writes
the same rows again instead of new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.functions.parsing import strip_blanks
from fareflow.operators.regression import LinearModel
from fareflow.operators.scoring import FARE_DEVIATION_COLUMNS, has_distance, score_fares
from fareflow.sources.feed import (
    ACCEPTED_COLUMNS,
    accepted_feed,
    decode_feed,
    rejected_feed,
    validate_feed,
)
from fareflow.sources.history import (
    accepted_history,
    rejected_history,
    type_history,
    validate_history,
)
from fareflow.streaming.epochs import latest_epoch, read_epochs, write_epoch

SCORED_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("driver_id", T.IntegerType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("predicted_fare", T.DoubleType()),
        T.StructField("deviation", T.DoubleType()),
    ]
)

ACCEPTED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("driver_id", T.IntegerType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

RIDES_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("driver_id", T.IntegerType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

UPSERT_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("line_id", T.LongType()),
        T.StructField("driver_id", T.IntegerType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("deliveries", T.LongType()),
    ]
)


class DeviationWriter:
    """Scores each line with a fixed fare model; unscorable lines go to a quarantine."""

    def __init__(self, folder: str, model: LinearModel):
        self.folder = folder
        self.model = model

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        decoded = decode_feed(batch, keep_value=True).persist()
        try:
            write_epoch(score_fares(decoded, self.model), f"{self.folder}/sink", epoch_id)
            bad = decoded.where(~has_distance()).select(
                "line_id", "batch_id", "value", F.lit("bad_distance").alias("reason")
            )
            write_epoch(bad, f"{self.folder}/quarantine", epoch_id)
        finally:
            decoded.unpersist()

    def output(self, spark) -> DataFrame:
        return read_epochs(spark, f"{self.folder}/sink", SCORED_SCHEMA).select(*FARE_DEVIATION_COLUMNS)


class FeedIngestWriter:
    """Accepted lines to the rides table, rejected lines with their reason to a quarantine."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        validated = validate_feed(batch).persist()
        try:
            write_epoch(accepted_feed(validated), f"{self.folder}/rides", epoch_id)
            write_epoch(rejected_feed(validated), f"{self.folder}/quarantine", epoch_id)
        finally:
            validated.unpersist()

    def output(self, spark) -> DataFrame:
        return read_epochs(spark, f"{self.folder}/rides", ACCEPTED_SCHEMA)


class FirstDeliveryWriter:
    """Emits each trip once: its accepted line with the smallest line id.

    Lines can arrive in any order, so a later micro-batch may hold a trip's
    first line.  Each micro-batch writes its own first line per trip; reading
    the result takes the first of these.
    """

    def __init__(self, folder: str):
        self.folder = folder

    @staticmethod
    def _firsts(lines: DataFrame) -> DataFrame:
        first = F.min_by(F.struct(*ACCEPTED_COLUMNS), F.col("line_id"))
        return lines.groupBy("trip_id").agg(first.alias("r")).select("r.*")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        write_epoch(self._firsts(accepted_feed(validate_feed(batch))), f"{self.folder}/sink", epoch_id)

    def output(self, spark) -> DataFrame:
        return self._firsts(read_epochs(spark, f"{self.folder}/sink", ACCEPTED_SCHEMA))


class UpsertWriter:
    """Merges accepted lines into a rides table keyed by normalised trip id.

    A micro-batch writes its own per-key merge (latest line, delivery count)
    as a delta, so its cost follows the batch, not the table.  Every
    ``compact_every`` epochs the deltas since the last base version are folded
    into a new base.  The table is the latest base merged with the deltas
    after it: per key, the line with the largest line id, and the deliveries
    summed.  Each write replaces the output of its own epoch, so replaying a
    micro-batch rebuilds the same delta and base.
    """

    def __init__(self, folder: str, compact_every: int = 16):
        self.folder = folder
        self.compact_every = compact_every

    @property
    def _deltas(self) -> str:
        return f"{self.folder}/deltas"

    @property
    def _bases(self) -> str:
        return f"{self.folder}/bases"

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        value = F.struct("line_id", "driver_id", "distance_km", "fare_amount", "event_time")
        merged = rows.groupBy("trip_id").agg(
            F.max_by(value, F.col("line_id")).alias("r"), F.sum("deliveries").alias("deliveries")
        )
        return merged.select("trip_id", "r.*", "deliveries")

    def _table(self, spark, upto: int, base_before: int | None = None) -> DataFrame:
        """The table as of epoch ``upto``: the latest base (below ``base_before``) plus later deltas."""
        base_epoch = latest_epoch(spark, self._bases, upto + 1 if base_before is None else base_before)
        deltas = spark.read.schema(
            T.StructType(list(UPSERT_SCHEMA.fields) + [T.StructField("epoch", T.LongType())])
        )
        parts = []
        if base_epoch is not None:
            parts.append(spark.read.schema(UPSERT_SCHEMA).parquet(f"{self._bases}/epoch={base_epoch}"))
        if latest_epoch(spark, self._deltas, upto + 1) is not None:
            after = -1 if base_epoch is None else base_epoch
            d = deltas.parquet(self._deltas).where((F.col("epoch") > after) & (F.col("epoch") <= upto))
            parts.append(d.select(*UPSERT_SCHEMA.names))
        if not parts:
            return spark.createDataFrame([], UPSERT_SCHEMA)
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return self._merge(rows)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        accepted = accepted_feed(validate_feed(batch)).select(
            F.lower(strip_blanks(F.col("trip_id"))).alias("trip_id"),
            "line_id",
            "driver_id",
            "distance_km",
            "fare_amount",
            "event_time",
            F.lit(1).cast("long").alias("deliveries"),
        )
        write_epoch(self._merge(accepted), self._deltas, epoch_id)
        if epoch_id % self.compact_every == self.compact_every - 1:
            # Built from earlier bases only, so a repeated epoch never reads its own half-written base.
            write_epoch(self._table(spark, epoch_id, base_before=epoch_id), self._bases, epoch_id)

    def output(self, spark) -> DataFrame:
        last = latest_epoch(spark, self._deltas, 2**62)
        if last is None:
            return spark.createDataFrame([], UPSERT_SCHEMA)
        return self._table(spark, last)


class HistoryLoadWriter:
    """Types landed history CSV rows; accepted rows to the rides table, others to a quarantine."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        validated = validate_history(type_history(batch)).persist()
        try:
            write_epoch(accepted_history(validated), f"{self.folder}/rides", epoch_id)
            write_epoch(rejected_history(validated), f"{self.folder}/quarantine", epoch_id)
        finally:
            validated.unpersist()

    def output(self, spark) -> DataFrame:
        return read_epochs(spark, f"{self.folder}/rides", RIDES_SCHEMA)


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("line_id", T.LongType()),
        T.StructField("driver_id", T.IntegerType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("predicted_fare", T.DoubleType()),
        T.StructField("deviation", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)


class AlertWriter:
    """One alert for each trip with a fare that deviates by more than a threshold.

    A trip counts by its trimmed, lower-cased id and is reported by its line
    with the smallest id.  Lines of trips with an earlier alert raise no second
    one; only a line that was delivered before that alert's own, but arrived
    after it, takes its place when the alerts are read.
    """

    def __init__(self, folder: str, model: LinearModel, threshold: float):
        self.folder = folder
        self.model = model
        self.threshold = threshold

    @staticmethod
    def _firsts(alerts: DataFrame) -> DataFrame:
        first = F.min_by(F.struct(*ALERT_SCHEMA.names[1:]), F.col("line_id"))
        return alerts.groupBy("trip_id").agg(first.alias("alert")).select("trip_id", "alert.*")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        rides = accepted_feed(validate_feed(batch)).withColumn("trip_id", F.lower(strip_blanks(F.col("trip_id"))))
        scored = score_fares(rides, self.model, keep=("line_id",)).where(F.col("deviation") > self.threshold)
        firsts = self._firsts(scored.withColumn("threshold", F.lit(self.threshold)))
        earlier = read_epochs(batch.sparkSession, f"{self.folder}/alerts", ALERT_SCHEMA, before=epoch_id)
        raised = earlier.groupBy("trip_id").agg(F.min("line_id").alias("raised"))
        new = firsts.join(raised, "trip_id", "left").where("raised is null or line_id < raised")
        write_epoch(new.select(*ALERT_SCHEMA.names), f"{self.folder}/alerts", epoch_id)

    def output(self, spark) -> DataFrame:
        return self._firsts(read_epochs(spark, f"{self.folder}/alerts", ALERT_SCHEMA))

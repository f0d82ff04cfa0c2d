"""Tables about drivers that each delivery of feed lines brings up to date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.functions.calendar import utc_date
from fareflow.functions.parsing import strip_blanks
from fareflow.sources.feed import accepted_feed, validate_feed
from fareflow.streaming.epochs import epoch_path, read_epochs, write_epoch


def _schema(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


SHIFT_SCHEMA = _schema(
    driver_id=T.IntegerType(), first_ride=T.TimestampType(), last_ride=T.TimestampType(), rides=T.LongType(), avg_fare=T.DoubleType()
)
_RIDE_SCHEMA = _schema(
    driver_id=T.IntegerType(), stretch=T.LongType(), event_time=T.TimestampType(), trip_id=T.StringType(), fare_amount=T.DoubleType()
)


def driver_shifts(rides: DataFrame, gap: int) -> DataFrame:
    """Shifts of each driver: rides of which none is more than ``gap`` microseconds after the one before.

    ``stretch`` numbers the spans of time of that length.  Rides in one stretch
    always belong together, so only stretches are put in order, a few for each
    day, however many rides a driver has.
    """
    stretches = rides.groupBy("driver_id", "stretch").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    in_order = Window.partitionBy("driver_id").orderBy("stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = stretches.withColumn("begins", F.coalesce(pause > gap, F.lit(True)).cast("int"))
    shifts = starts.select("driver_id", "stretch", F.sum("begins").over(in_order).alias("shift"))
    return rides.join(shifts, ["driver_id", "stretch"]).groupBy("driver_id", "shift").agg(
        F.min("event_time").alias("first_ride"),
        F.max("event_time").alias("last_ride"),
        F.count_distinct("trip_id").alias("rides"),
        F.avg("fare_amount").alias("avg_fare"),
    ).drop("shift")


class ShiftWriter:
    """``foreachBatch`` writer of the shift table.

    A micro-batch stores its rides and then the shifts, as they are now, of the
    drivers it has rides of.  These replace all earlier shifts of the same
    drivers, so shifts that a late ride joins or lengthens disappear.
    """

    def __init__(self, folder: str, gap_seconds: int = 2 * 3600):
        self.folder = folder
        self.gap = gap_seconds * 1_000_000

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rides = accepted_feed(validate_feed(batch)).where(F.col("driver_id").isNotNull())
        stretch = F.floor(F.unix_micros("event_time") / F.lit(self.gap)).alias("stretch")
        write_epoch(rides.select("driver_id", stretch, "event_time", "trip_id", "fare_amount"), f"{self.folder}/rides", epoch_id)
        new = spark.read.schema(_RIDE_SCHEMA).parquet(epoch_path(f"{self.folder}/rides", epoch_id))
        known = read_epochs(spark, f"{self.folder}/rides", _RIDE_SCHEMA, before=epoch_id + 1)
        touched = known.join(new.select("driver_id").distinct(), "driver_id", "left_semi")
        write_epoch(driver_shifts(touched, self.gap), f"{self.folder}/shifts", epoch_id)

    def output(self, spark: SparkSession) -> DataFrame:
        """The shift table: of each driver, the shifts that were stored last."""
        shifts = read_epochs(spark, f"{self.folder}/shifts", SHIFT_SCHEMA, keep_epoch=True)
        latest = shifts.groupBy("driver_id").agg(F.max("epoch").alias("epoch"))
        return shifts.join(latest, ["driver_id", "epoch"], "left_semi").select(*SHIFT_SCHEMA.names)


# Statements -------------------------------------------------------------

_TRIP_SCHEMA = _schema(
    trip_id=T.StringType(), line_id=T.LongType(), driver_id=T.IntegerType(), ride_date=T.DateType(),
    distance_km=T.DoubleType(), fare_amount=T.DoubleType(),
)
_STATEMENT_SCHEMA = _schema(
    driver_id=T.IntegerType(), ride_date=T.DateType(), trips=T.LongType(), distance_km=T.DoubleType(), fare_amount=T.DoubleType()
)
STATEMENT = ["driver_id", "ride_date"]


def _latest(trips: DataFrame) -> DataFrame:
    """Each trip as its line with the greatest id has it."""
    values = F.max_by(F.struct(*_TRIP_SCHEMA.names[1:]), F.col("line_id"))
    return trips.groupBy("trip_id").agg(values.alias("trip")).select("trip_id", "trip.*")


class DailyStatements:
    """Statements of each driver's trips per day, kept up to date by one run for each day of deliveries.

    A run stores the trips of its lines and, of every statement that these
    change, the new sums.  Both are stored under the day, so repeating a run
    changes nothing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.trips, self.statements = f"{folder}/trips", f"{folder}/statements"

    def run(self, lines: DataFrame, day: date) -> None:
        """Take in the feed lines that arrived on ``day``; days come in order."""
        number = (day - date(1970, 1, 1)).days
        rides = accepted_feed(validate_feed(lines)).select(
            F.lower(strip_blanks(F.col("trip_id"))).alias("trip_id"),
            "line_id", "driver_id", utc_date(F.col("event_time")).alias("ride_date"), "distance_km", "fare_amount",
        )
        write_epoch(_latest(rides), self.trips, number)
        new = self.spark.read.schema(_TRIP_SCHEMA).parquet(epoch_path(self.trips, number))
        replaced = read_epochs(self.spark, self.trips, _TRIP_SCHEMA, before=number).join(new.select("trip_id"), "trip_id", "left_semi")
        changed = new.select(*STATEMENT).union(replaced.select(*STATEMENT)).na.drop().distinct()
        current = _latest(read_epochs(self.spark, self.trips, _TRIP_SCHEMA, before=number + 1))
        sums = changed.join(current, STATEMENT, "left").groupBy(*STATEMENT).agg(
            F.count("trip_id").alias("trips"),
            F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("distance_km"),
            F.coalesce(F.sum("fare_amount"), F.lit(0.0)).alias("fare_amount"),
        )
        write_epoch(sums, self.statements, number)

    def output(self) -> DataFrame:
        """Every statement ever issued: when and with which sum, and its trips and sums by now."""
        runs = read_epochs(self.spark, self.statements, _STATEMENT_SCHEMA, keep_epoch=True)
        epoch, sums = F.col("epoch"), F.struct("trips", "distance_km", "fare_amount")
        with_trips: Column = F.when(F.col("trips") > 0, epoch)
        issued = runs.groupBy(*STATEMENT).agg(
            F.min(with_trips).alias("issued"), F.min_by("fare_amount", with_trips).alias("issued_fare"), F.max_by(sums, epoch).alias("now")
        )
        return issued.where("issued is not null").select(
            *STATEMENT, F.date_from_unix_date(F.col("issued").cast("int")).alias("issued_on"), "issued_fare", "now.*"
        )

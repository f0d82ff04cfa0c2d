"""Jobs over the ride feed table: decoding, quality, delays, demand, windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.functions.calendar import hour_of_day, utc_date
from fareflow.functions.parsing import strip_blanks
from fareflow.operators.windows import window_aggregate, window_avg
from fareflow.plans.context import Inputs
from fareflow.sources.feed import accepted_feed, decode_feed, rejected_feed, timed_feed, validate_feed
from fareflow.sources.history import accepted_history, timed_fares
from fareflow.workspace import materialize


def decode_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line decoded against the ride schema, with ``parse_ok``."""
    return decode_feed(Inputs(spark, data_dir).feed())


def feed_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines the ingest rejects, as received, with the first failed rule."""
    return rejected_feed(Inputs(spark, data_dir).feed_validated())


def _delay_seconds() -> F.Column:
    return (F.unix_micros("received_at") - F.unix_micros("event_time")).cast("double") / F.lit(1e6)


def feed_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival batch: lines, parsed, accepted, missing fare, repeated and late lines.

    A line repeats an earlier one when another line with a smaller id has
    the same bytes.  Instead of joining every line to its value's group, the
    first line of every value is found by one aggregation (pre-aggregated per
    task, so a value sent very often is no hot spot) and counted per batch.
    """
    feed = Inputs(spark, data_dir).feed()
    per_batch = validate_feed(feed).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("parse_ok")).alias("parsed"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("parse_ok") & F.col("fare_amount").isNull()).alias("null_fare"),
        F.count_if(F.col("reason").isNull() & (_delay_seconds() > 60)).alias("late"),
    )
    # Values are grouped by their SHA-256 digest: 32 bytes cross the network
    # per line instead of the whole line, and nothing is decoded for it.
    first_of_value = feed.groupBy(F.unhex(F.sha2("value", 256)).alias("digest")).agg(
        F.min_by("batch_id", "line_id").alias("batch_id")
    )
    firsts = first_of_value.groupBy("batch_id").agg(F.count(F.lit(1)).alias("firsts"))
    return per_batch.join(firsts, "batch_id", "left").select(
        "batch_id",
        "lines",
        "parsed",
        "accepted",
        "null_fare",
        (F.col("lines") - F.coalesce(F.col("firsts"), F.lit(0))).alias("repeated"),
        "late",
    )


def feed_redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values delivered on more than one line, with copy count and first/last delivery."""
    feed = Inputs(spark, data_dir).feed()
    return (
        feed.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("copies") > 1)
    )


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_feed(Inputs(spark, data_dir).feed_validated())


def arrival_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay of accepted rides per UTC hour of event time."""
    rides = _accepted(spark, data_dir).withColumn("delay_s", _delay_seconds())
    return rides.groupBy(hour_of_day(F.col("event_time")).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("delay_s").alias("mean_delay_s"),
        F.max("delay_s").alias("max_delay_s"),
        F.count_if(F.col("delay_s") > 60).alias("late_lines"),
    )


def arrival_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 99th and 99.9th percentile of arrival delay per UTC day."""
    rides = _accepted(spark, data_dir).withColumn("delay_s", _delay_seconds())
    q = F.percentile_approx("delay_s", [0.5, 0.99, 0.999], 100000)
    return (
        rides.groupBy(utc_date(F.col("event_time")).alias("event_date"))
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
        .select("event_date", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"), F.col("q")[2].alias("p999"))
    )


def heavy_hitter_drivers_approx(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Drivers with at least ``share`` of the accepted rides, with their ride counts.

    Counts are exact: one grouped count, combined per task before the
    shuffle, so the result is exact at no more cost than a sketch would have.
    The per-driver counts are written once; the total is summed from them.
    """
    rides = _accepted(spark, data_dir).where(F.col("driver_id").isNotNull())
    counts = materialize(rides.groupBy("driver_id").agg(F.count(F.lit(1)).alias("est_rides")), "driver-counts")
    total = counts.agg(F.sum("est_rides")).first()[0] or 0
    return counts.where(F.col("est_rides") >= F.lit(share * total))


def active_drivers_per_window_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and distinct active drivers per tumbling 5-minute window (exact counts)."""
    rides = _accepted(spark, data_dir).where(F.col("driver_id").isNotNull())
    return window_aggregate(
        rides,
        "event_time",
        [F.count(F.lit(1)).alias("rides"), F.count_distinct("driver_id").alias("active_drivers")],
    ).drop("window_end")


def ride_demand_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride lines, distinct trips, active drivers and mean fare per 5-minute window."""
    rides = _accepted(spark, data_dir)
    return window_aggregate(
        rides,
        "event_time",
        [
            F.count(F.lit(1)).alias("rides"),
            F.count_distinct("trip_id").alias("distinct_trips"),
            F.count_distinct("driver_id").alias("active_drivers"),
            F.avg("fare_amount").alias("avg_fare"),
        ],
    ).drop("window_end")


def driver_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and mean fare per driver and 5-minute window."""
    rides = _accepted(spark, data_dir).where(F.col("driver_id").isNotNull())
    return window_aggregate(
        rides,
        "event_time",
        [F.count(F.lit(1)).alias("rides"), F.avg("fare_amount").alias("avg_fare")],
        keys=["driver_id"],
    ).drop("window_end")


def tumbling_fare_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean feed fare per tumbling 5-minute window over the whole feed."""
    return window_avg(timed_feed(Inputs(spark, data_dir).feed()))


def sliding_fare_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean feed fare per 5-minute window sliding by 1 minute over the whole feed."""
    return window_avg(timed_feed(Inputs(spark, data_dir).feed()), slide="1 minute")


def hour_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per UTC hour in the history and in the feed, and their difference."""
    inputs = Inputs(spark, data_dir)
    hist = (
        timed_fares(inputs.history_typed(("fare", "event_time")))
        .groupBy(hour_of_day(F.col("event_time")).alias("hour_of_day"))
        .agg(F.avg("fare_amount").alias("history_avg_fare"))
    )
    feed = (
        accepted_feed(inputs.feed_validated())
        .groupBy(hour_of_day(F.col("event_time")).alias("hour_of_day"))
        .agg(F.avg("fare_amount").alias("feed_avg_fare"))
    )
    joined = hist.join(feed, "hour_of_day", "full_outer")
    return joined.select(
        "hour_of_day",
        "history_avg_fare",
        "feed_avg_fare",
        (F.col("feed_avg_fare") - F.col("history_avg_fare")).alias("diff"),
    )


def trip_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids seen with different ride contents across the history and the feed.

    Rows are first reduced to one row per (trip, version) with per-source
    counts, then to one row per trip, so a trip id sent very often is
    aggregated inside the tasks rather than shuffled row by row.
    """
    inputs = Inputs(spark, data_dir)
    hist = accepted_history(inputs.history_validated()).select(
        "trip_id", "distance_km", "fare_amount", "event_time", F.lit(1).alias("h"), F.lit(0).alias("f")
    )
    feed = accepted_feed(inputs.feed_validated()).select(
        F.lower(strip_blanks(F.col("trip_id"))).alias("trip_id"),
        "distance_km",
        "fare_amount",
        "event_time",
        F.lit(0).alias("h"),
        F.lit(1).alias("f"),
    )
    versions = hist.unionByName(feed).groupBy("trip_id", "distance_km", "fare_amount", "event_time").agg(
        F.sum("h").alias("h"), F.sum("f").alias("f")
    )
    per_trip = versions.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("h").cast("bigint").alias("history_rows"),
        F.sum("f").cast("bigint").alias("feed_rows"),
        F.min("fare_amount").alias("min_fare"),
        F.max("fare_amount").alias("max_fare"),
    )
    return per_trip.where(F.col("versions") >= 2)


def zone_fare_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rides per feed zone: count, mean fare, mean surge and mean fare per km.

    The zone and surge are optional extra fields of a feed line; lines
    without a zone form the row with a null zone.  Shows whether pricing
    differs by zone, which the distance-only fare model cannot see.
    """
    optional = [T.StructField(name, T.StringType()) for name in ("zone", "surge")]
    validated = validate_feed(Inputs(spark, data_dir).feed(), extra=optional)
    rides = validated.where(F.col("reason").isNull()).select(
        "zone",
        F.col("surge").try_cast("double").alias("surge"),
        "fare_amount",
        F.when(F.col("distance_km") > 0, F.col("fare_amount") / F.col("distance_km")).alias("per_km"),
    )
    return rides.groupBy("zone").agg(
        F.count(F.lit(1)).alias("rides"),
        F.avg("fare_amount").alias("mean_fare"),
        F.avg("surge").alias("mean_surge"),
        F.avg("per_km").alias("fare_per_km"),
    )


def driver_fare_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver, the fare line of the history against the fare line of the live feed.

    Both sides are one grouped least-squares fit each (valid history rows;
    accepted feed rides), joined on the driver; a driver present on one side
    only has nulls for the other.  A large slope change flags a driver whose
    pricing moved since the model was trained.
    """
    from fareflow.operators.regression import fit_line_by

    inputs = Inputs(spark, data_dir)
    typed = inputs.history_typed(("driver", "distance", "fare"))
    history = typed.where(
        F.col("driver").isNotNull() & F.col("distance").isNotNull() & F.col("fare").isNotNull()
    ).select(F.col("driver").alias("driver_id"), F.col("distance").alias("x"), F.col("fare").alias("y"))
    feed = _accepted(spark, data_dir).where(F.col("driver_id").isNotNull()).select(
        "driver_id", F.col("distance_km").alias("x"), F.col("fare_amount").alias("y")
    )

    def side(df: DataFrame, prefix: str) -> DataFrame:
        fits = fit_line_by(df, ["driver_id"], "x", "y")
        return fits.select(
            "driver_id",
            F.col("rides").alias(f"{prefix}_rides"),
            F.col("slope").alias(f"{prefix}_slope"),
            F.col("intercept").alias(f"{prefix}_intercept"),
        )

    joined = side(history, "history").join(side(feed, "feed"), "driver_id", "full_outer")
    return joined.withColumn("slope_change", F.col("feed_slope") - F.col("history_slope"))

"""Missing positions and arrival hours of stop visits, filled from the same stop and trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecount.functions.clock import arrival_hour

# A clock time of an operating day: hours of 24 and over are past midnight.
SERVICE_CLOCK = r"^([0-3]?[0-9]|4[0-7]):([0-5][0-9])(:([0-5][0-9]))?\z"


def has_position() -> Column:
    """Whether a visit's latitude and longitude are both there: not NULL, NaN or 0."""
    there = [F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) != 0) for c in ("latitude", "longitude")]
    return there[0] & there[1]


def fill_positions(visits: DataFrame) -> DataFrame:
    """Give visits without a position the most frequent one of their ``station_id``.

    On a tie the smaller latitude counts, then the smaller longitude. A station without any position leaves NULL.
    """
    counts = visits.where(has_position()).groupBy("station_id", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    usual = counts.groupBy("station_id").agg(F.max(F.struct(
        "n", (-F.col("latitude")).alias("latitude"), (-F.col("longitude")).alias("longitude"))).alias("usual_position"))
    filled = {c: F.when(has_position(), F.col(c)).otherwise(-F.col("usual_position")[c]) for c in ("latitude", "longitude")}
    return visits.join(usual, "station_id", "left").withColumns(filled).select(*visits.columns)


def service_seconds(text: Column) -> Column:
    """Seconds since the start of the operating day of a clock time, else NULL."""
    hours, minutes, seconds = (F.regexp_extract(text, SERVICE_CLOCK, group) for group in (1, 2, 4))
    total = hours.try_cast("int") * 3600 + minutes.try_cast("int") * 60 + F.coalesce(seconds.try_cast("int"), F.lit(0))
    return F.when(text.rlike(SERVICE_CLOCK), total.cast("bigint"))


def add_filled_hour(visits: DataFrame, trip: list[str]) -> DataFrame:
    """Add ``arrival_hour`` (0 to 23), estimated from the other stops of the trip where the arrival time is no time.

    ``trip`` names the columns that tell trips apart. Between two stops with clock times, time runs evenly over
    ``station_index``; before the first and after the last, the nearest one counts. The latest clock time of a stop
    counts. A trip without clock times leaves NULL.
    """
    timed = visits.withColumn("seconds", service_seconds(F.col("arrival_time")))
    # One row per stop: however often a trip's rows repeat, the windows see each stop once.
    stops = timed.groupBy(*trip, "station_index").agg(F.max("seconds").alias("seconds"))
    known = F.when(F.col("seconds").isNotNull(), F.struct(F.col("station_index").alias("at"), "seconds"))
    nearest = {name: F.last(known, ignorenulls=True).over(Window.partitionBy(*trip).orderBy(order))
               for name, order in (("before", F.asc("station_index")), ("after", F.desc("station_index")))}
    estimated = stops.withColumns(nearest).select(*trip, "station_index", F.expr("""
        CASE WHEN before IS NULL THEN after.seconds DIV 3600
             WHEN after IS NULL OR after.at = before.at THEN before.seconds DIV 3600
             ELSE (before.seconds * (after.at - station_index) + after.seconds * (station_index - before.at))
                  DIV (3600 * (after.at - before.at)) END""").alias("estimated_hour"))
    own = F.coalesce(F.floor(F.col("seconds") / 3600), arrival_hour("arrival_time"), "estimated_hour")
    return timed.join(estimated, [*trip, "station_index"], "left").select(*visits.columns, (own % 24).cast("int").alias("arrival_hour"))

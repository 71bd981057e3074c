"""Feature construction jobs over the labelled stop visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from ridecount.functions import nan_to_null
from ridecount.functions import to_count as count_of
from ridecount.jobs.cleaning import VALID_TIME_PREDICATE_SQL, stop_visits
from ridecount.operators import features
from ridecount.schema import KEY, ONE_HOT_COLUMNS, PRODUCT_FEATURES


def add_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key with the position product and the estimated-flag times stop-index product."""
    df = features.add_products(stop_visits(spark, data_dir), PRODUCT_FEATURES)
    return df.select(KEY, *PRODUCT_FEATURES)


PRODUCTS_SQL = """
SELECT trip_id_unique_station,
       CASE WHEN isnan(latitude) OR isnan(longitude) THEN NULL ELSE latitude * longitude END AS latitude_longitude,
       CAST(arrival_is_estimated AS DOUBLE) * station_index AS arrival_station_product
FROM stop_visits
"""


def parse_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, arrival time as given, and the parsed ``HH:MM:SS`` clock or NULL."""
    df = features.parse_time(stop_visits(spark, data_dir), "arrival_time", "arrival_clock")
    return df.select(KEY, "arrival_time", "arrival_clock")


_CLOCK_PARTS_SQL = "regexp_extract(arrival_time, '^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?$', {})"

ARRIVAL_CLOCK_SQL = f"""
SELECT trip_id_unique_station, arrival_time,
  CASE WHEN NOT {VALID_TIME_PREDICATE_SQL} THEN NULL
       WHEN length(arrival_time) = 19 THEN substr(arrival_time, 12, 8)
       ELSE lpad({_CLOCK_PARTS_SQL.format(1)}, 2, '0') || ':' || {_CLOCK_PARTS_SQL.format(2)} || ':' ||
            CASE WHEN {_CLOCK_PARTS_SQL.format(4)} = '' THEN '00' ELSE {_CLOCK_PARTS_SQL.format(4)} END
  END AS arrival_clock
FROM stop_visits
"""


def add_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and the hour of day of the arrival time, NULL when it does not parse."""
    df = features.add_hour(stop_visits(spark, data_dir), "arrival_time", "arrival_hour")
    return df.select(KEY, "arrival_hour")


ARRIVAL_HOUR_SQL = f"""
SELECT trip_id_unique_station,
  CAST(CASE WHEN NOT {VALID_TIME_PREDICATE_SQL} THEN NULL
            WHEN length(arrival_time) = 19 THEN substr(arrival_time, 12, 2)
            ELSE {_CLOCK_PARTS_SQL.format(1)} END AS INTEGER) AS arrival_hour
FROM stop_visits
"""


def encode_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and the estimated-arrival flag as 1 or 0."""
    return features.encode_flag(stop_visits(spark, data_dir), "arrival_is_estimated").select(
        KEY, "arrival_is_estimated")


FLAG_SQL = """
SELECT trip_id_unique_station, CASE WHEN arrival_is_estimated THEN 1 ELSE 0 END AS arrival_is_estimated
FROM stop_visits
"""


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator features of the six categorical columns with their order and row counts."""
    return features.one_hot_vocabulary(stop_visits(spark, data_dir), ONE_HOT_COLUMNS)


def _vocab_sql() -> str:
    numeric = {"line_id", "station_id", "station_index"}
    parts = []
    for c in ONE_HOT_COLUMNS:
        order = f"{c}" if c in numeric else f"encode({c})"
        parts.append(
            f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, '{c}_' || CAST({c} AS VARCHAR) AS feature, "
            f"CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position, rows "
            f"FROM (SELECT {c}, count(*) AS rows FROM stop_visits WHERE {c} IS NOT NULL GROUP BY {c})"
        )
    return " UNION ALL ".join(parts)


ONE_HOT_VOCABULARY_SQL = _vocab_sql()


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form indicators ``(key, feature, 1)`` of the six categorical columns."""
    return features.one_hot_long(stop_visits(spark, data_dir), KEY, ONE_HOT_COLUMNS)


ONE_HOT_SQL = " UNION ALL ".join(
    f"SELECT trip_id_unique_station, '{c}_' || CAST({c} AS VARCHAR) AS feature, 1 AS value "
    f"FROM stop_visits WHERE {c} IS NOT NULL"
    for c in ONE_HOT_COLUMNS
)


def stand_in_raw(df: DataFrame) -> DataFrame:
    """A closed-form stand-in prediction, riders on board / 4 - 1, for checking count logic."""
    return df.withColumn("raw", nan_to_null("passengers_continue_menupach") / 4 - 1)


def to_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, stand-in raw prediction and its non-negative integer count."""
    df = stand_in_raw(stop_visits(spark, data_dir))
    return df.select(KEY, "raw", count_of("raw").alias("passengers_up"))


COUNTS_SQL = """
SELECT trip_id_unique_station, raw,
       CASE WHEN raw IS NULL THEN NULL ELSE greatest(0, CAST(round_even(raw, 0) AS BIGINT)) END AS passengers_up
FROM (SELECT trip_id_unique_station,
             CASE WHEN isnan(passengers_continue_menupach) THEN NULL
                  ELSE passengers_continue_menupach / 4 - 1 END AS raw FROM stop_visits)
"""


def boardings_by_stop_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled visits, total and mean boardings per stop and hour of arrival (invalid times left out).

    The demand table behind the hour features: one grouped aggregate,
    pre-aggregated per task, so popular stops never gather in one task.
    """
    df = features.add_hour(stop_visits(spark, data_dir), "arrival_time", "arrival_hour")
    labelled = df.where(F.col("passengers_up").isNotNull() & F.col("arrival_hour").isNotNull())
    return labelled.groupBy("station_id", "arrival_hour").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("passengers_up").alias("boardings"),
        F.avg("passengers_up").alias("mean_boardings"),
    )


BOARDINGS_BY_STOP_HOUR_SQL = f"""
SELECT station_id, arrival_hour, count(*) AS visits, sum(passengers_up) AS boardings,
       avg(passengers_up) AS mean_boardings
FROM ({ARRIVAL_HOUR_SQL.replace("SELECT trip_id_unique_station,", "SELECT station_id, passengers_up,")})
WHERE passengers_up IS NOT NULL AND arrival_hour IS NOT NULL
GROUP BY station_id, arrival_hour
"""

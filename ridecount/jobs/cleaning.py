"""Cleaning jobs over the labelled stop visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridecount.operators import cleaning
from ridecount.schema import (
    BASELINE_FEATURES,
    ID_COLUMNS,
    KEY,
    LABEL,
    STOP_VISIT_COLUMNS,
    STOP_VISIT_SCHEMA,
    TEXT_COLUMNS,
    load_table,
)


def stop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "stop_visits")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, the six baseline features and the label, values unchanged."""
    return cleaning.select_features(stop_visits(spark, data_dir), BASELINE_FEATURES, LABEL, KEY)


BASELINE_FEATURES_SQL = """
SELECT trip_id_unique_station, latitude, longitude, direction, arrival_is_estimated,
       mekadem_nipuach_luz, passengers_continue_menupach, passengers_up
FROM stop_visits
"""


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All columns but the four identifiers; an absent identifier is an error."""
    return cleaning.drop_columns(stop_visits(spark, data_dir), ID_COLUMNS)


WITHOUT_IDENTIFIERS_SQL = """
SELECT part, line_id, direction, alternative, cluster, station_index, station_id, arrival_time,
       door_closing_time, arrival_is_estimated, latitude, longitude, mekadem_nipuach_luz,
       passengers_continue_menupach, passengers_up
FROM stop_visits
"""


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column but the key as a double; non-numbers become NULL."""
    return cleaning.coerce_numeric(stop_visits(spark, data_dir), keep=[KEY])


def _num(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$') "
            f"THEN TRY_CAST(trim({c}) AS DOUBLE) + 0.0 END")


def _dbl(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


ALL_NUMERIC_SQL = f"""
SELECT CAST(trip_id AS DOUBLE) AS trip_id, {_num('part')} AS part, {_num('trip_id_unique')} AS trip_id_unique,
       trip_id_unique_station, CAST(line_id AS DOUBLE) AS line_id, CAST(direction AS DOUBLE) AS direction,
       {_num('alternative')} AS alternative, {_num('cluster')} AS cluster,
       CAST(station_index AS DOUBLE) AS station_index, CAST(station_id AS DOUBLE) AS station_id,
       {_num('station_name')} AS station_name, {_num('arrival_time')} AS arrival_time,
       {_num('door_closing_time')} AS door_closing_time, CAST(arrival_is_estimated AS DOUBLE) AS arrival_is_estimated,
       {_dbl('latitude')} AS latitude, {_dbl('longitude')} AS longitude,
       {_dbl('mekadem_nipuach_luz')} AS mekadem_nipuach_luz,
       {_dbl('passengers_continue_menupach')} AS passengers_continue_menupach,
       CAST(passengers_up AS DOUBLE) AS passengers_up
FROM stop_visits
"""


def cast_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven text-like columns as strings; NULL stays NULL."""
    return cleaning.cast_categorical(stop_visits(spark, data_dir), TEXT_COLUMNS)


CATEGORICAL_TEXT_SQL = """
SELECT trip_id, CAST(part AS VARCHAR) AS part, CAST(trip_id_unique AS VARCHAR) AS trip_id_unique,
       CAST(trip_id_unique_station AS VARCHAR) AS trip_id_unique_station, line_id, direction, alternative,
       CAST(cluster AS VARCHAR) AS cluster, station_index, station_id, CAST(station_name AS VARCHAR) AS station_name,
       CAST(arrival_time AS VARCHAR) AS arrival_time, CAST(door_closing_time AS VARCHAR) AS door_closing_time,
       arrival_is_estimated, latitude, longitude, mekadem_nipuach_luz, passengers_continue_menupach, passengers_up
FROM stop_visits
"""


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the integer and floating-point columns."""
    return cleaning.numeric_columns(stop_visits(spark, data_dir))


NUMERIC_COLUMNS_SQL = """
SELECT trip_id, line_id, direction, station_index, station_id, latitude, longitude,
       mekadem_nipuach_luz, passengers_continue_menupach, passengers_up
FROM stop_visits
"""


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(column_name, values)`` for each coerced column that keeps at least one value."""
    coerced = cleaning.coerce_numeric(stop_visits(spark, data_dir), keep=[KEY])
    cols = [c for c in coerced.columns if c != KEY]
    return cleaning.value_counts(coerced, cols).where("values > 0")


def _present_counts_sql() -> str:
    parts = [f"SELECT '{c}' AS column_name, count({c}) AS values FROM ({ALL_NUMERIC_SQL})"
             for c in STOP_VISIT_COLUMNS if c != KEY]
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE values > 0"


NON_EMPTY_COLUMNS_SQL = _present_counts_sql()


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with no NULL and no NaN in any column."""
    return cleaning.drop_incomplete_rows(stop_visits(spark, data_dir))


COMPLETE_ROWS_SQL = "SELECT * FROM stop_visits WHERE " + (
    " AND ".join(f"{c} IS NOT NULL" for c, _ in STOP_VISIT_SCHEMA)
    + " AND NOT isnan(latitude) AND NOT isnan(longitude) AND NOT isnan(mekadem_nipuach_luz)"
    + " AND NOT isnan(passengers_continue_menupach)"
)


def drop_invalid_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose arrival time is a valid clock time or timestamp."""
    return cleaning.drop_invalid_times(stop_visits(spark, data_dir), "arrival_time")


VALID_TIME_PREDICATE_SQL = (
    "(coalesce(regexp_matches(arrival_time, '^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$'), false) "
    "OR coalesce(regexp_matches(arrival_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$') "
    "AND try_strptime(arrival_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false))"
)

VALID_TIME_ROWS_SQL = f"SELECT * FROM stop_visits WHERE {VALID_TIME_PREDICATE_SQL}"


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct whole row."""
    return cleaning.drop_duplicate_rows(stop_visits(spark, data_dir))


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM stop_visits"


def quarantine_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by training cleaning, with the first failing check."""
    return cleaning.quarantine_training_rows(stop_visits(spark, data_dir), KEY, "arrival_time")


_ALL = ", ".join(c for c, _ in STOP_VISIT_SCHEMA)
_COMPLETE = (" AND ".join(f"{c} IS NOT NULL" for c, _ in STOP_VISIT_SCHEMA)
             + " AND NOT isnan(latitude) AND NOT isnan(longitude)"
             + " AND NOT isnan(mekadem_nipuach_luz) AND NOT isnan(passengers_continue_menupach)")

QUARANTINE_SQL = f"""
WITH flagged AS (
  SELECT *, ({_COMPLETE}) AS ok FROM stop_visits
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {_ALL}) AS copy_no FROM flagged WHERE ok
)
SELECT trip_id_unique_station, 'missing_value' AS reason FROM flagged WHERE NOT ok
UNION ALL
SELECT trip_id_unique_station, 'duplicate' FROM numbered WHERE copy_no > 1
UNION ALL
SELECT trip_id_unique_station, 'invalid_time' FROM numbered WHERE copy_no = 1 AND NOT {VALID_TIME_PREDICATE_SQL}
"""

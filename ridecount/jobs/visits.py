"""Jobs on stop visits as such: repair, merging with delivered exports, and riders between stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecount.operators.repair import add_filled_hour, fill_positions
from ridecount.operators.rider_flows import rider_flows
from ridecount.plans import merging
from ridecount.schema import load_table
from ridecount.session import new_output_dir


def repair_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position and arrival hour of every labelled visit and visit to score, missing ones filled from stop and trip."""
    needed = ["trip_id_unique_station", "trip_id_unique", "station_index", "station_id", "latitude", "longitude", "arrival_time"]
    labelled, unlabelled = (load_table(spark, data_dir, name).select(F.lit(name).alias("source"), *needed)
                            for name in ("stop_visits", "visits_to_score"))
    filled = add_filled_hour(fill_positions(labelled.union(unlabelled)), ["source", "trip_id_unique"])
    return filled.select("source", "trip_id_unique_station", "latitude", "longitude", "arrival_hour")


REPAIRED_VISITS_SQL = r"""
WITH visits AS (
    SELECT 'stop_visits' AS source, trip_id_unique_station, trip_id_unique, station_index, station_id, latitude, longitude,
           arrival_time FROM stop_visits
    UNION ALL
    SELECT 'visits_to_score', trip_id_unique_station, trip_id_unique, station_index, station_id, latitude, longitude,
           arrival_time FROM visits_to_score),
parsed AS (
    SELECT *, coalesce(latitude <> 0 AND longitude <> 0 AND NOT isnan(latitude) AND NOT isnan(longitude), false) AS usable,
           CASE WHEN regexp_full_match(arrival_time, '([0-3]?[0-9]|4[0-7]):[0-5][0-9](:[0-5][0-9])?')
                THEN split_part(arrival_time, ':', 1)::BIGINT * 3600 + split_part(arrival_time, ':', 2)::BIGINT * 60
                     + coalesce(nullif(split_part(arrival_time, ':', 3), '')::BIGINT, 0) END AS clock,
           CASE WHEN regexp_full_match(arrival_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                     AND try_cast(left(arrival_time, 10) AS DATE) IS NOT NULL
                THEN substr(arrival_time, 12, 2)::BIGINT END AS stamp_hour
    FROM visits),
positions AS (
    SELECT station_id, latitude AS usual_latitude, longitude AS usual_longitude FROM parsed WHERE usable
    GROUP BY station_id, latitude, longitude
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, latitude, longitude) = 1),
known AS (
    SELECT source, trip_id_unique, station_index AS stop, max(clock) AS clock FROM parsed WHERE clock IS NOT NULL
    GROUP BY source, trip_id_unique, station_index),
near AS (
    SELECT source, trip_id_unique, station_index,
           max(stop) FILTER (WHERE stop <= station_index) AS at0, arg_max(clock, stop) FILTER (WHERE stop <= station_index) AS clock0,
           min(stop) FILTER (WHERE stop >= station_index) AS at1, arg_min(clock, stop) FILTER (WHERE stop >= station_index) AS clock1
    FROM (SELECT DISTINCT source, trip_id_unique, station_index FROM parsed) JOIN known USING (source, trip_id_unique)
    GROUP BY source, trip_id_unique, station_index)
SELECT source, trip_id_unique_station,
       CASE WHEN usable THEN latitude ELSE usual_latitude END AS latitude,
       CASE WHEN usable THEN longitude ELSE usual_longitude END AS longitude,
       (coalesce(clock // 3600, stamp_hour, CASE
            WHEN at0 IS NULL THEN clock1 // 3600
            WHEN at1 IS NULL OR at1 = at0 THEN clock0 // 3600
            ELSE (clock0 * (at1 - at0) + (clock1 - clock0) * (station_index - at0)) // (3600 * (at1 - at0)) END) % 24)::INT AS arrival_hour
FROM parsed LEFT JOIN positions USING (station_id) LEFT JOIN near USING (source, trip_id_unique, station_index)
"""


def merge_exports(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """One row per stop visit with its newest known values, from the labelled visits and every delivered export.

    Run again with the same ``table_dir``, it merges only files delivered since.
    """
    out = table_dir or new_output_dir(spark, "merged-visits")
    merging.merge_visits(load_table(spark, data_dir, "stop_visits"), out)
    merging.merge_exports(load_table(spark, data_dir, "export_lines"), load_table(spark, data_dir, "export_arrivals"), out)
    return merging.merged_visits(spark, out)


def estimate_rider_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and expected riders from each station of a line to each later one, to plan routes."""
    return rider_flows(load_table(spark, data_dir, "stop_visits"))

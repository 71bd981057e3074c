"""Output jobs: CSV round trips, prepared feature tables, and realigning keys and column groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecount.functions import fraction_threshold, keyed_hash, to_count
from ridecount.jobs.cleaning import stop_visits
from ridecount.jobs.evaluation import RUN_PERCENTAGES
from ridecount.jobs.statistics import scoring_table
from ridecount.operators.cleaning import coerce_numeric
from ridecount.operators.joins import attach_key as attach, combine_columns as combine, with_row_id
from ridecount.operators.sampling import split_train_test
from ridecount.plans import preparation
from ridecount.schema import KEY, LABEL, STOP_VISIT_SCHEMA, TEXT_COLUMNS
from ridecount.session import new_output_dir
from ridecount.sources import csv_files

PREDICTION_SCHEMA = f"{KEY} string, {LABEL} bigint"


def write_predictions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write labelled (key, count) pairs as a headered CSV and return them as read back."""
    out = output_dir or new_output_dir(spark, "write_predictions")
    pairs = stop_visits(spark, data_dir).where(F.col(LABEL).isNotNull()).select(KEY, LABEL)
    path = csv_files.write_predictions(pairs, f"{out}/predicted_passengers_up.csv")
    return csv_files.read_csv(spark, path, PREDICTION_SCHEMA)


LABELLED_PAIRS_SQL = "SELECT trip_id_unique_station, passengers_up FROM stop_visits WHERE passengers_up IS NOT NULL"


def write_by_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write each nested sample run's pairs to its own output in one job and read them all back."""
    out = output_dir or new_output_dir(spark, "write_by_run")
    h = keyed_hash("sample42:", F.col(KEY))
    runs = F.filter(F.array(*[F.lit(p) for p in RUN_PERCENTAGES]),
                    lambda p: h < F.element_at(F.create_map(*sum(
                        ([F.lit(q), F.lit(fraction_threshold(q / 100))] for q in RUN_PERCENTAGES), [])), p))
    tagged = (stop_visits(spark, data_dir).where(F.col(LABEL).isNotNull())
              .select(KEY, LABEL, F.explode(runs).alias("pct"))
              .withColumn("output_file", F.concat(F.lit("predicted_passengers_up_random_forest_"),
                                                  F.col("pct").cast("string"), F.lit(".csv"))))
    path = csv_files.write_by_run(tagged, f"{out}/runs", "output_file", [KEY, LABEL])
    back = csv_files.read_by_run(spark, path, "output_file", PREDICTION_SCHEMA)
    return back.select("output_file", KEY, LABEL)


RUN_OUTPUTS_SQL = " UNION ALL ".join(
    f"SELECT 'predicted_passengers_up_random_forest_{p}.csv' AS output_file, trip_id_unique_station, passengers_up "
    f"FROM stop_visits WHERE passengers_up IS NOT NULL AND "
    f"('0x' || substr(md5('sample42:' || trip_id_unique_station), 1, 8))::BIGINT < {fraction_threshold(p / 100)}"
    for p in RUN_PERCENTAGES
)


def write_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write all rows without the label as UTF-8 CSV and return them as read back with their types."""
    out = output_dir or new_output_dir(spark, "write_features")
    path = csv_files.write_features(stop_visits(spark, data_dir), f"{out}/features.csv", LABEL)
    schema = ", ".join(f"`{c}` {t}" for c, t in STOP_VISIT_SCHEMA if c != LABEL)
    return csv_files.read_csv(spark, path, schema)


ROWS_WITHOUT_LABEL_SQL = "SELECT * EXCLUDE (passengers_up) FROM stop_visits"


def prepare_training_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Long-form training features of the 5 percent subsample; wide train and test CSVs are written."""
    out = output_dir or new_output_dir(spark, "prepare_training_features")
    return preparation.prepare_training_features(stop_visits(spark, data_dir), out).features


def prepare_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form features of every visit to score, with the vocabulary of complete labelled visits."""
    complete = preparation.nan_as_null(stop_visits(spark, data_dir)).na.drop("any")
    vocab = preparation.vocabulary(complete)
    return preparation.prepare_scoring_features(preparation.nan_as_null(scoring_table(spark, data_dir)), vocab)


def attach_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row counts computed on key-less feature rows, then paired with their keys by row id."""
    visits = stop_visits(spark, data_dir).select(KEY, "passengers_continue_menupach")
    numbered = with_row_id(split_train_test(visits, KEY, 0.2, 42))
    features = numbered.where("is_test").select("row_id", "passengers_continue_menupach")
    preds = features.select("row_id", to_count(F.col("passengers_continue_menupach") / 4 - 1).alias(LABEL))
    return attach(preds, numbered.select("row_id", KEY), "row_id", KEY).select(KEY, LABEL)


ATTACHED_COUNTS_SQL = """
SELECT trip_id_unique_station,
       CASE WHEN passengers_continue_menupach IS NULL OR isnan(passengers_continue_menupach) THEN NULL
            ELSE greatest(0, CAST(round_even(passengers_continue_menupach / 4 - 1, 0) AS BIGINT)) END AS passengers_up
FROM stop_visits
WHERE ('0x' || substr(md5('42:' || trip_id_unique_station), 1, 8))::BIGINT < 858993459
"""


def combine_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns and coerced numeric columns of the same rows put side by side by row id."""
    numbered = with_row_id(stop_visits(spark, data_dir))
    text = numbered.select("row_id", *TEXT_COLUMNS)
    numbers = coerce_numeric(numbered.drop(*TEXT_COLUMNS), keep=["row_id"])
    return combine(text, numbers, "row_id")

"""Sampling and splitting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridecount.jobs.cleaning import stop_visits
from ridecount.operators import sampling
from ridecount.schema import KEY


def _h(salt: str) -> str:
    """DuckDB form of the keyed hash."""
    return f"('0x' || substr(md5('{salt}' || trip_id_unique_station), 1, 8))::BIGINT"


def split_train_test(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Key and ``is_test`` for every row, by the keyed hash."""
    return sampling.split_train_test(stop_visits(spark, data_dir), KEY, test_size, seed).select(KEY, "is_test")


TEST_SIDE_SQL = f"SELECT trip_id_unique_station, {_h('42:')} < 858993459 AS is_test FROM stop_visits"


def split_train_test_exact(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Key and ``is_test`` with exactly ceil(test_size * n) test rows."""
    return sampling.split_train_test_exact(stop_visits(spark, data_dir), KEY, test_size, seed).select(KEY, "is_test")


EXACT_TEST_SIDE_SQL = f"""
SELECT trip_id_unique_station,
       row_number() OVER (ORDER BY {_h('42:')}, encode(trip_id_unique_station))
         <= ceil(0.2 * count(*) OVER ()) AS is_test
FROM stop_visits
"""


def sample_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """The sampled rows, all columns."""
    return sampling.sample_fraction(stop_visits(spark, data_dir), KEY, fraction, seed)


SAMPLE_SQL = f"SELECT * FROM stop_visits WHERE {_h('sample42:')} < 858993459"


def subsample_and_split(spark: SparkSession, data_dir: str, fraction: float = 0.05, train_size: float = 0.75,
                        seed: int = 30) -> DataFrame:
    """Key and ``is_test`` for the rows of a 5 percent sample split 75/25."""
    df = sampling.subsample_and_split(stop_visits(spark, data_dir), KEY, fraction, train_size, seed)
    return df.select(KEY, "is_test")


SUBSAMPLE_SPLIT_SQL = f"""
SELECT trip_id_unique_station, {_h('30:')} < 1073741824 AS is_test
FROM stop_visits WHERE {_h('sample30:')} < 214748364
"""

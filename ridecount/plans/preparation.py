"""Feature preparation: clean and encode training rows, encode rows to score with the training vocabulary.

The one-hot vocabulary has one entry per category value, so it stays bounded
by the number of stops, lines and route variants however many rows there are.
Written tables name the set indicators in one text column, so they have the same
columns whatever the vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ridecount.functions import arrival_hour, flag_to_int, nan_to_null
from ridecount.operators.cleaning import drop_incomplete_rows, drop_invalid_times
from ridecount.operators.features import add_hour, add_powers, category_values, encode_flag, one_hot_long, one_hot_names
from ridecount.operators.sampling import subsample_and_split
from ridecount.schema import ID_COLUMNS, KEY, LABEL, ONE_HOT_COLUMNS
from ridecount.sources.csv_files import write_csv
from ridecount.sources.exports import require_rows

# Plain numeric features kept as they are, in output order.
PLAIN_FEATURES = ["direction", "latitude", "longitude", "mekadem_nipuach_luz", "passengers_continue_menupach"]


def nan_as_null(df: DataFrame) -> DataFrame:
    """NaN becomes NULL in every floating-point column."""
    return df.withColumns({
        f.name: nan_to_null(F.col(f"`{f.name}`")) for f in df.schema.fields
        if isinstance(f.dataType, (DoubleType, FloatType))
    })


def vocabulary(df: DataFrame, cols: Sequence[str] = ONE_HOT_COLUMNS) -> DataFrame:
    """Distinct ``(column_name, value)`` pairs of the categorical columns."""
    return category_values(df, cols).where(F.col("value").isNotNull()).distinct()


def _long_features(df: DataFrame, key: str, hour: Column | None, flag: Column) -> DataFrame:
    """Long form ``(key, feature, value)`` of the plain, flag and hour features; NULL and 0 left out.

    NaN is kept: Spark orders NaN above every number, so it is not 0.
    """
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in PLAIN_FEATURES]
    entries.append(F.struct(F.lit("arrival_is_estimated").alias("feature"), flag.cast("double").alias("value")))
    if hour is not None:
        h = hour.cast("double")
        entries += [F.struct(F.lit("arrival_hour").alias("feature"), h.alias("value")),
                    F.struct(F.lit("arrival_hour^2").alias("feature"), (h * h).alias("value")),
                    F.struct(F.lit("arrival_hour^3").alias("feature"), (h * h * h).alias("value"))]
    cells = df.select(F.col(key), F.inline(F.array(*entries)))
    return cells.where(F.col("value").isNotNull() & (F.col("value") != 0))


@dataclass
class PreparedTraining:
    features: DataFrame
    vocabulary: DataFrame
    train_csv: str | None
    test_csv: str | None


def clean_training_rows(train: DataFrame) -> DataFrame:
    """Drop rows with any missing value, then repeated whole rows, then rows with an invalid time."""
    return drop_invalid_times(drop_incomplete_rows(nan_as_null(train)).dropDuplicates(), "arrival_time")


def encode_rows(df: DataFrame, vocab: DataFrame) -> DataFrame:
    """Identifiers dropped, the hour and its powers, the flag as 1/0, and the names of the set indicators."""
    flagged = encode_flag(df.drop(*ID_COLUMNS), "arrival_is_estimated")
    return one_hot_names(add_powers(add_hour(flagged)), ONE_HOT_COLUMNS, vocab)


def prepare_training_features(df: DataFrame, output_dir: str | None = None, fraction: float = 0.05,
                              train_size: float = 0.75, seed: int = 30) -> PreparedTraining:
    """Guard, subsample, split, clean and encode; long-form training features, plus CSVs when asked.

    Written when ``output_dir`` is given: the clean training rows as Parquet, from
    which all else is made; as CSV, the training features without identifiers
    or the label, and the test rows encoded with the training vocabulary.
    """
    require_rows(df, "input")
    split = subsample_and_split(df, KEY, fraction, train_size, seed)
    train = clean_training_rows(split.where(~F.col("is_test")).drop("is_test"))
    if output_dir:
        train.write.parquet(f"{output_dir}/clean_train")
        train = df.sparkSession.read.parquet(f"{output_dir}/clean_train")
    vocab = vocabulary(train)
    long_rows = _long_features(train, KEY, arrival_hour(F.col("arrival_time")),
                               flag_to_int(F.col("arrival_is_estimated"), train.schema["arrival_is_estimated"].dataType))
    indicators = one_hot_long(train, KEY, ONE_HOT_COLUMNS).select(KEY, "feature", F.col("value").cast("double"))
    features = long_rows.unionByName(indicators)
    train_csv = test_csv = None
    if output_dir:
        train_csv = write_csv(encode_rows(train, vocab).drop(LABEL), f"{output_dir}/train_X.csv")
        test = split.where(F.col("is_test")).drop("is_test", LABEL)
        test_csv = write_csv(encode_rows(test, vocab), f"{output_dir}/test_X.csv")
    return PreparedTraining(features, vocab, train_csv, test_csv)


def prepare_scoring_features(to_score: DataFrame, vocab: DataFrame, key: str = KEY) -> DataFrame:
    """Long-form features of every row to score; indicators only for values in the training vocabulary."""
    flag = flag_to_int(F.col("arrival_is_estimated"), to_score.schema["arrival_is_estimated"].dataType)
    base = _long_features(to_score, key, arrival_hour(F.col("arrival_time")), flag)
    vocab = vocab.select("column_name", "value")
    indicators = one_hot_long(to_score, key, ONE_HOT_COLUMNS, vocab)
    return base.unionByName(indicators.select(key, "feature", F.col("value").cast("double")))

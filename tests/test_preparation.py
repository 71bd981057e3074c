"""Feature preparation with large vocabularies, and how forecasts fill and scale."""

import json

import pytest
from pyspark.sql import functions as F

from ridecount.operators.features import one_hot_names
from ridecount.operators.sampling import split_train_test
from ridecount.plans import forecasting, preparation
from ridecount.schema import BASELINE_FEATURES, KEY, LABEL, ONE_HOT_COLUMNS
from table_checks import data_dir

SMALL_FOREST = {"kind": "forest", "trees": 3, "max_depth": 3}


@pytest.fixture(scope="module")
def visits(spark):
    return spark.read.parquet(f"{data_dir('odd')}/stop_visits.parquet")


def test_indicator_names_of_a_large_vocabulary(spark):
    rows = spark.range(30_000).select("id", F.col("id").alias("stop"), F.lit('a, "b"').alias("line"))
    vocabulary = preparation.vocabulary(rows.where("id < 25000"), ["stop", "line"])
    named = one_hot_names(rows.unionByName(rows.limit(1)), ["line", "stop"], vocabulary)
    assert named.columns == ["id", "indicators"]
    found = [(r.id, json.loads(r.indicators)) for r in named.collect()]
    assert len(found) == 30_001
    assert all(names == ['line_a, "b"', *([f"stop_{i}"] if i < 25_000 else [])] for i, names in found)


def test_means_take_in_unlabelled_training_rows(spark, visits, tmp_path):
    feature = "passengers_continue_menupach"
    extreme = visits.withColumn(feature, F.when(F.col(LABEL).isNull(), 1e6).otherwise(F.col(feature)))
    forecasting.baseline_forecast(extreme, str(tmp_path / "run"), SMALL_FOREST)
    means = forecasting.load_fill_scale(spark, str(tmp_path / "run/fill_scale")).means
    assert visits.where(F.col(LABEL).isNull()).count() > 0
    assert means[BASELINE_FEATURES.index(feature)] > 1000


def test_fitting_on_all_rows_and_imputed_labels(spark, visits, tmp_path):
    run = forecasting.baseline_forecast(visits, str(tmp_path / "run"), SMALL_FOREST, fit_on="all", impute_target=True)
    means = forecasting.load_fill_scale(spark, str(tmp_path / "run/fill_scale")).means
    want = forecasting.fit_fill_scale(forecasting.baseline_frame(visits), BASELINE_FEATURES).means
    assert means == pytest.approx(want)
    split = split_train_test(visits, KEY)
    assert run.metrics["rows"] == split.where(F.col("is_test") & F.col(LABEL).isNotNull()).count() < run.predictions.count()
    with pytest.raises(ValueError):
        forecasting.baseline_forecast(visits, str(tmp_path / "other"), fit_on="some")

"""Refits, drift, prepared variants and the encoded forecast."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from ridecount.operators.sampling import split_train_test
from ridecount.plans import encoded, forecasting
from ridecount.schema import KEY, LABEL
from table_checks import data_dir

SMALL = {"kind": "forest", "trees": 3, "max_depth": 4}


def table(spark, name, folder="odd"):
    return spark.read.parquet(f"{data_dir(folder)}/{name}.parquet")


def labelled(spark, name, trips, shift):
    """Visits made up for this test: boardings follow the riders on board."""
    rows = spark.range(trips * 5).select(
        F.concat(F.lit(name), "id").alias(KEY), (F.col("id") / 5).cast("bigint").alias("trip_id"), F.lit(32.0).alias("latitude"),
        F.lit(34.0).alias("longitude"), F.lit(1).alias("direction"), F.lit(True).alias("arrival_is_estimated"),
        F.lit(1.0).alias("mekadem_nipuach_luz"), (F.col("id") % 20).cast("double").alias("passengers_continue_menupach"))
    return rows.withColumn(LABEL, (F.col("passengers_continue_menupach") + shift).cast("bigint"))


def test_preparations_differ_in_rows_and_labels_only(spark, tmp_path):
    visits = table(spark, "stop_visits")
    rows = {(r.fit_on, r.missing_labels): r for r in forecasting.compare_preparations(visits, str(tmp_path), SMALL).collect()}
    assert len(rows) == 4
    split = split_train_test(visits, KEY)
    train = split.where(~F.col("is_test"))
    known, every = train.where(F.col(LABEL).isNotNull()).count(), train.count()
    assert {k: r.training_rows for k, r in rows.items()} == {
        (fit_on, labels): known if labels == "drop" else every for fit_on in ("training", "all") for labels in ("drop", "impute")}
    assert rows["training", "impute"].label_fill == pytest.approx(train.agg(F.avg(LABEL)).first()[0])
    assert rows["all", "impute"].label_fill == pytest.approx(visits.agg(F.avg(LABEL)).first()[0])
    assert rows["all", "drop"].label_fill is None


def test_encoded_forecast_beats_the_mean_and_keeps_every_test_row(spark, tmp_path):
    visits = table(spark, "stop_visits", "sf0.01")
    run = encoded.encoded_forecast(visits, str(tmp_path))
    split = split_train_test(visits, KEY, 0.25, 30)
    test = split.where("is_test")
    mean = round(encoded.clean_training_rows(split.where(~F.col("is_test"))).agg(F.avg(LABEL)).first()[0])
    limit = test.agg(F.sqrt(F.avg((F.col(LABEL) - mean) ** 2))).first()[0]
    assert run.metrics["rmse"] < 0.95 * limit
    assert run.predictions.count() == test.count() and run.predictions.where(F.col(LABEL).isNull()).count() == 0
    written = spark.read.option("header", "true").csv(str(tmp_path / "coefficients.csv"))
    assert {"arrival_hour^3", "intercept"} <= {r.feature for r in written.collect()}


def test_encoding_of_many_values(spark):
    rows = spark.range(100_000).select(*[
        F.lit(1.0).alias(c) if c != "arrival_hour" else (F.col("id") % 24).cast("double").alias(c) for c in encoded.NUMERIC_FEATURES],
        *[F.col("id").cast("string").alias(c) if c == "station_id" else F.lit("x").alias(c) for c in encoded.ONE_HOT_COLUMNS],
        (F.col("id") % 24).cast("double").alias(LABEL))
    model = encoded.fit_encoded(rows, prior_rows=1)
    unseen = rows.limit(1).withColumns({"station_id": F.lit("new"), "cluster": F.lit(None).cast("string")})
    features = model.transform(unseen).first()["_features"]
    assert features.size > 100_000 and features.numNonzeros() <= len(encoded.NUMERIC_FEATURES) + 4
    assert model.transform(rows).agg(F.avg(F.abs(F.col("_raw") - F.col(LABEL)))).first()[0] < 0.5


def test_nested_samples_of_the_learning_curve(spark, tmp_path):
    rows = forecasting.learning_curve(table(spark, "stop_visits"), str(tmp_path), preset=SMALL).collect()
    sizes = [r.sample_rows for r in rows]
    assert [r.percentage for r in rows] == [5, 20, 50, 75] and sizes == sorted(sizes)
    for r in rows:
        assert sum(i.importance for i in r.importances) == pytest.approx(1)
        assert spark.read.option("header", "true").csv(r.output_path).columns == [KEY, LABEL]

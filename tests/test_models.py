"""Model checks: exact least squares, ensemble bounds, importances, preparation schemas."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from ridecount.jobs import outputs
from ridecount.operators import models
from ridecount.plans import forecasting
from ridecount.schema import KEY, LABEL


@pytest.fixture(scope="module")
def visits(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/stop_visits.parquet")


def test_linear_coefficients_match_numpy(spark, visits):
    frame, terms = forecasting.interaction_frame(visits)
    pdf = frame.toPandas()
    x = np.column_stack([np.ones(len(pdf))] + [pdf[f"t{i}"].to_numpy() for i, _, _ in terms])
    beta, *_ = np.linalg.lstsq(x, pdf[LABEL].to_numpy(dtype=float), rcond=None)
    got = {r.term_index: r.coefficient for r in forecasting.fit_interactions(visits).collect()}
    assert got[-1] == pytest.approx(beta[0], abs=1e-6)
    for i, _, _ in terms:
        assert got[i] == pytest.approx(beta[i + 1], abs=1e-6)


def test_rank_interactions_writes_ranking(spark, visits, tmp_path):
    top = forecasting.rank_interactions(visits, str(tmp_path))
    rows = top.collect()
    assert len(rows) == 10
    assert [r.importance for r in rows] == sorted((r.importance for r in rows), reverse=True)
    written = spark.read.option("header", "true").csv(str(tmp_path / "interaction_rankings.csv"))
    assert written.columns == ["term_index", "Feature", "Coefficient", "Importance"]
    assert written.count() == 10


def test_scoring_features_use_training_names(spark):
    train = outputs.prepare_training_features(spark, data_dir("sf0.01"))
    scoring = outputs.prepare_scoring_features(spark, data_dir("sf0.01"))
    visits = spark.read.parquet(f"{data_dir('sf0.01')}/visits_to_score.parquet")
    assert scoring.select(KEY).distinct().count() <= visits.count()
    indicator = scoring.where(F.col("feature").rlike("^(part|line_id|alternative|station_id|station_index|cluster)_"))
    assert indicator.where(F.col("value") != 1).count() == 0
    assert train.where(F.col("value") == 0).count() == 0
    assert scoring.where(F.isnan("value")).count() == 0


def test_saved_scoring_model_gives_the_same_counts(spark, tmp_path):
    visits = spark.read.parquet(f"{data_dir('odd')}/stop_visits.parquet")
    to_score = spark.read.parquet(f"{data_dir('odd')}/visits_to_score.parquet")
    small = {"kind": "forest", "trees": 3, "max_depth": 3}
    fitted = forecasting.fit_scoring_model(visits, preset=small, output_dir=str(tmp_path / "model"))
    loaded = forecasting.load_scoring_model(spark, str(tmp_path / "model"))
    first, again = fitted.score(to_score), loaded.score(to_score)
    assert first.count() == to_score.count()
    assert first.where(F.col(LABEL).isNull()).count() == 0
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_training_parts_stay_few_on_large_tables(spark):
    for rows, parts in ((1_000, 16), (3_000_000, 16), (10_000_000, 20)):
        dealt = models.spread(spark.range(rows).select("id", F.col("id").alias("order")), "order")
        assert dealt.rdd.getNumPartitions() == parts

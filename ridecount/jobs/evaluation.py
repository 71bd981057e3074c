"""Evaluation jobs with closed-form stand-in predictors, so results can be stated exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecount.functions import fraction_threshold, keyed_hash, nan_to_null, to_count
from ridecount.jobs.cleaning import stop_visits
from ridecount.jobs.features import stand_in_raw
from ridecount.operators import evaluation, stats
from ridecount.operators.features import interaction_terms, numeric_features
from ridecount.schema import BASELINE_FEATURES, KEY, LABEL

RUN_PERCENTAGES = (5, 20, 50, 75)


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    df = stand_in_raw(stop_visits(spark, data_dir))
    return df.withColumn("prediction", to_count("raw"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MSE and RMSE of the stand-in counts against the labels."""
    return evaluation.regression_metrics(_counted(spark, data_dir), LABEL, "prediction").select(
        "rows", "mae", "mse", "rmse")


_COUNTED_SQL = """
SELECT *, CASE WHEN passengers_continue_menupach IS NULL OR isnan(passengers_continue_menupach) THEN NULL
               ELSE greatest(0, CAST(round_even(passengers_continue_menupach / 4 - 1, 0) AS BIGINT)) END AS prediction
FROM stop_visits
"""

METRICS_SQL = f"""
SELECT count(*) AS rows, avg(abs(prediction - passengers_up)) AS mae,
       avg((prediction - passengers_up) * (prediction - passengers_up)) AS mse,
       sqrt(avg((prediction - passengers_up) * (prediction - passengers_up))) AS rmse
FROM ({_COUNTED_SQL}) WHERE passengers_up IS NOT NULL AND prediction IS NOT NULL
"""


def metrics_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same metrics per service area, NULL its own group."""
    return evaluation.regression_metrics(_counted(spark, data_dir), LABEL, "prediction", by=["cluster"]).select(
        "cluster", "rows", "mae", "mse", "rmse")


METRICS_BY_CLUSTER_SQL = f"""
SELECT cluster, count(*) AS rows, avg(abs(prediction - passengers_up)) AS mae,
       avg((prediction - passengers_up) * (prediction - passengers_up)) AS mse,
       sqrt(avg((prediction - passengers_up) * (prediction - passengers_up))) AS rmse
FROM ({_COUNTED_SQL}) WHERE passengers_up IS NOT NULL AND prediction IS NOT NULL
GROUP BY cluster
"""


def _abs_corr_importances(df: DataFrame) -> DataFrame:
    num = numeric_features(df, BASELINE_FEATURES)
    wide = num.agg(*[
        F.coalesce(F.abs(stats.pearson(F.col(c), F.col(LABEL).cast("double"))), F.lit(0.0)).alias(c)
        for c in BASELINE_FEATURES
    ])
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("importance")) for c in BASELINE_FEATURES]
    return wide.select(F.inline(F.array(*entries)))


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline features ranked by a stand-in importance, |corr| with boardings."""
    return evaluation.rank_features(_abs_corr_importances(stop_visits(spark, data_dir)))


def _feature_sql(c: str) -> str:
    if c == "arrival_is_estimated":
        return "CAST(arrival_is_estimated AS DOUBLE)"
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


def _abs_corr_sql(source: str) -> str:
    y = "CAST(passengers_up AS DOUBLE)"
    parts = []
    for c in BASELINE_FEATURES:
        x = _feature_sql(c)
        parts.append(
            f"SELECT '{c}' AS feature, coalesce(CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 "
            f"AND regr_syy({y}, {x}) > 0 THEN abs(regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))) END, 0.0) "
            f"AS importance FROM {source}"
        )
    return " UNION ALL ".join(parts)


RANKED_FEATURES_SQL = f"""
SELECT feature, importance, CAST(row_number() OVER (ORDER BY importance DESC, encode(feature)) AS INTEGER) AS rank
FROM ({_abs_corr_sql('stop_visits')})
"""


def top_coefficients(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten main and pair terms with the largest single-term least-squares slope."""
    num = numeric_features(stop_visits(spark, data_dir), BASELINE_FEATURES)
    terms = interaction_terms(BASELINE_FEATURES)
    y = F.col(LABEL).cast("double")

    def term_col(parts):
        out = F.col(parts[0])
        for p in parts[1:]:
            out = out * F.col(p)
        return out

    aggs = []
    for i, _, parts in terms:
        x = term_col(parts)
        aggs.append(F.when(F.regr_sxx(y, x) > 0, F.regr_sxy(y, x) / F.regr_sxx(y, x)).alias(f"t{i}"))
    wide = num.agg(*aggs)
    entries = [
        F.struct(F.lit(i).alias("term_index"), F.lit(name).alias("feature"), F.col(f"t{i}").alias("coefficient"))
        for i, name, _ in terms
    ]
    return evaluation.top_coefficients(wide.select(F.inline(F.array(*entries))), k)


def _top_coef_sql() -> str:
    y = "CAST(passengers_up AS DOUBLE)"
    parts = []
    for i, name, cols in interaction_terms(BASELINE_FEATURES):
        x = " * ".join(f"({_feature_sql(c)})" for c in cols)
        parts.append(f"SELECT {i} AS term_index, '{name}' AS feature, CASE WHEN regr_sxx({y}, {x}) > 0 "
                     f"THEN regr_sxy({y}, {x}) / regr_sxx({y}, {x}) END AS coefficient FROM stop_visits")
    return (f"SELECT CAST(term_index AS INTEGER) AS term_index, feature, coefficient, abs(coefficient) AS importance "
            f"FROM ({' UNION ALL '.join(parts)}) WHERE coefficient IS NOT NULL "
            f"ORDER BY abs(coefficient) DESC, term_index LIMIT 10")


TOP_COEFFICIENTS_SQL = _top_coef_sql()

# Three closed-form stand-in models in contest order: name -> prediction from riders on board.
STAND_IN_MODELS = [
    ("quarter_minus_one", lambda c: c / 4 - 1),
    ("quarter", lambda c: c / 4),
    ("constant_one", lambda c: F.lit(1.0)),
]


def model_contest_metrics(df: DataFrame) -> DataFrame:
    """``model, position, rows, mae, rmse`` for the stand-in models, in one pass over the rows."""
    on_board = nan_to_null(F.col("passengers_continue_menupach"))
    label = F.col(LABEL).cast("double")
    aggs = []
    for pos, (name, model) in enumerate(STAND_IN_MODELS, start=1):
        pred = to_count(F.when(on_board.isNotNull() | F.lit(name == "constant_one"), model(on_board)))
        err = F.when(label.isNotNull() & pred.isNotNull(), pred - label)
        aggs += [F.count(err).alias(f"n{pos}"), F.avg(F.abs(err)).alias(f"mae{pos}"),
                 F.sqrt(F.avg(err * err)).alias(f"rmse{pos}")]
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(name).alias("model"), F.lit(pos).alias("position"), F.col(f"n{pos}").alias("rows"),
                 F.col(f"mae{pos}").alias("mae"), F.col(f"rmse{pos}").alias("rmse"))
        for pos, (name, _) in enumerate(STAND_IN_MODELS, start=1)
    ]
    return wide.select(F.inline(F.array(*entries)))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stand-in model with the lowest MAE; the first listed wins a tie."""
    metrics = model_contest_metrics(stop_visits(spark, data_dir))
    return evaluation.best_model(metrics).select("model", "position", "mae")


BEST_MODEL_SQL = """
WITH p AS (
  SELECT passengers_up AS y,
         CASE WHEN isnan(passengers_continue_menupach) THEN NULL ELSE passengers_continue_menupach END AS c
  FROM stop_visits
), m AS (
  SELECT 'quarter_minus_one' AS model, 1 AS position,
         avg(abs(greatest(0, CAST(round_even(c / 4 - 1, 0) AS BIGINT)) - y)) AS mae FROM p WHERE c IS NOT NULL AND y IS NOT NULL
  UNION ALL
  SELECT 'quarter', 2, avg(abs(greatest(0, CAST(round_even(c / 4, 0) AS BIGINT)) - y)) FROM p WHERE c IS NOT NULL AND y IS NOT NULL
  UNION ALL
  SELECT 'constant_one', 3, avg(abs(1 - y)) FROM p WHERE y IS NOT NULL
)
SELECT model, CAST(position AS INTEGER) AS position, mae FROM m ORDER BY mae, position LIMIT 1
"""


def collect_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per nested sample run: rows, stand-in MAE and RMSE, and nested |corr| importances.

    Each row is tagged with every run whose sample holds it (runs nest), so all
    four runs are one grouped aggregate over 1.5x the rows instead of four scans.
    """
    df = _counted(spark, data_dir)
    h = keyed_hash("sample42:", F.col(KEY))
    runs = F.filter(
        F.array(*[F.lit(p) for p in RUN_PERCENTAGES]),
        lambda p: h < F.element_at(F.create_map(*sum(
            ([F.lit(q), F.lit(fraction_threshold(q / 100))] for q in RUN_PERCENTAGES), [])), p),
    )
    tagged = numeric_features(df, BASELINE_FEATURES).withColumn("percentage", F.explode(runs))
    label = F.col(LABEL).cast("double")
    err = F.when(label.isNotNull() & F.col("prediction").isNotNull(), F.col("prediction") - label)
    aggs = [F.count(err).alias("rows"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse")]
    aggs += [F.coalesce(F.abs(stats.pearson(F.col(c), label)), F.lit(0.0)).alias(f"imp_{i}")
             for i, c in enumerate(BASELINE_FEATURES)]
    per_run = tagged.groupBy("percentage").agg(*aggs)
    items = F.array(*[
        F.struct((-F.col(f"imp_{i}")).alias("_neg"), F.lit(c).cast("binary").alias("_name"),
                 F.lit(c).alias("feature"), F.col(f"imp_{i}").alias("importance"))
        for i, c in enumerate(BASELINE_FEATURES)
    ])
    nested = F.transform(F.array_sort(items),
                         lambda s: F.struct(s["feature"].alias("feature"), s["importance"].alias("importance")))
    return per_run.select(F.col("percentage").cast("int"), "rows", "mae", "rmse", nested.alias("importances"))


def metrics_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in count metrics per bus line, to find the lines where predictions are worst.

    One grouped aggregate with map-side partial aggregation, so the line that
    carries a tenth of all rows is pre-aggregated in every task.
    """
    return evaluation.regression_metrics(_counted(spark, data_dir), LABEL, "prediction", by=["line_id"]).select(
        "line_id", "rows", "mae", "mse", "rmse")


METRICS_BY_LINE_SQL = f"""
SELECT line_id, count(*) AS rows, avg(abs(prediction - passengers_up)) AS mae,
       avg((prediction - passengers_up) * (prediction - passengers_up)) AS mse,
       sqrt(avg((prediction - passengers_up) * (prediction - passengers_up))) AS rmse
FROM ({_COUNTED_SQL}) WHERE passengers_up IS NOT NULL AND prediction IS NOT NULL
GROUP BY line_id
"""

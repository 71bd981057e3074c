"""End-to-end forecasting workflows: split, fill and scale, fit, score, write, evaluate.

Each workflow scores its test rows once and writes them (key, label, count)
as Parquet in its output folder. The prediction CSV and the metrics are then
both read from that written table, so the model is applied once and a lost
executor never forces a refit.
"""

from __future__ import annotations

import json
import logging
import random
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecount.functions import flag_to_int, nan_to_null, to_count
from ridecount.operators import evaluation, forest, models, moments
from ridecount.operators.cleaning import coerce_numeric, non_empty_columns
from ridecount.operators.features import add_products, interaction_terms
from ridecount.operators.sampling import nested_samples, split_train_test
from ridecount.operators.stats import FillScale, correlations_with, fit_fill_scale
from ridecount.schema import BASELINE_FEATURES, KEY, LABEL, PRODUCT_FEATURES
from ridecount.sources.csv_files import read_csv, run_output_name, write_csv, write_predictions

log = logging.getLogger("ridecount")

COUNT_SCHEMA = f"{KEY} string, {LABEL} bigint"


@dataclass
class Forecast:
    """What one forecasting run produced."""

    predictions: DataFrame
    metrics: dict
    output_dir: str
    seed: int
    features: list[str]
    importances: DataFrame | None = None
    extra: dict = field(default_factory=dict)


def baseline_frame(df: DataFrame, key: str = KEY, label: str = LABEL) -> DataFrame:
    """Key, the six baseline features as doubles (flag 1/0, NaN as NULL) and the label."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for c in BASELINE_FEATURES:
        if c == "arrival_is_estimated":
            cols.append(flag_to_int(F.col(c), types[c]).cast("double").alias(c))
        else:
            cols.append(nan_to_null(F.col(c).cast("double")).alias(c))
    return df.select(F.col(key), *cols, F.col(label))


def engineered_frame(df: DataFrame, key: str = KEY, label: str = LABEL,
                     products: bool = True) -> tuple[DataFrame, list[str]]:
    """Every column but key and label made numeric, plus the two product features."""
    frame = coerce_numeric(df, keep=[key, label])
    if products:
        frame = add_products(frame, PRODUCT_FEATURES)
    return frame, [c for c in frame.columns if c not in (key, label)]


def _labelled(df: DataFrame, label: str) -> DataFrame:
    return df.where(F.col(label).isNotNull())


def save_fill_scale(stats: FillScale, path: str, spark) -> None:
    spark.createDataFrame(stats.to_rows(), "feature string, position int, mean double, stddev double") \
        .coalesce(1).write.parquet(path)


def load_fill_scale(spark, path: str) -> FillScale:
    rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r.position)
    return FillScale(tuple(r.feature for r in rows), tuple(r.mean for r in rows), tuple(r.stddev for r in rows))


def write_metrics(spark, metrics: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(metrics, sort_keys=True),)], "value string").coalesce(1) \
        .write.text(path)


def _metrics_row(scored: DataFrame, label: str, count: str) -> dict:
    row = evaluation.regression_metrics(scored, label, count).first()
    return {"rows": row["rows"], "mae": row["mae"], "mse": row["mse"], "rmse": row["rmse"]}


def score_and_write(model, test: DataFrame, features: Sequence[str], output_dir: str, key: str = KEY,
                    label: str = LABEL, csv_name: str = "predicted_passengers_up.csv") -> tuple[DataFrame, dict]:
    """Score test rows once into Parquet, then write the prediction CSV and compute metrics from it."""
    spark = test.sparkSession
    scored_path = f"{output_dir}/scored"
    models.predict(model, test, features, keep=[key, label], out="_raw") \
        .select(key, label, to_count("_raw").alias("_count")) \
        .write.parquet(scored_path)
    scored = spark.read.parquet(scored_path)
    write_predictions(scored.select(key, F.col("_count").alias(LABEL)), f"{output_dir}/{csv_name}")
    metrics = _metrics_row(scored, label, "_count")
    predictions = read_csv(spark, f"{output_dir}/{csv_name}", COUNT_SCHEMA)
    return predictions, metrics


def forecast(frame: DataFrame, features: Sequence[str], output_dir: str, preset: str = "rf_unbounded",
             seed: int = 42, test_size: float = 0.2, drop_empty: bool = False, key: str = KEY,
             label: str = LABEL, model_seed: int = 42, with_importances: bool = False,
             fit_on: str = "train", impute_target: bool = False) -> Forecast:
    """Hash split, fill and scale, fit a preset to the labelled training rows, score and evaluate.

    Means and scales come from all training rows, or with ``fit_on="all"`` from the test rows too. With
    ``impute_target`` training rows without a label are fitted too, with the mean label. Errors are always over
    test rows with a label of their own.
    """
    if fit_on not in ("train", "all"):
        raise ValueError(f"fit_on must be 'train' or 'all', not {fit_on!r}")
    spark = frame.sparkSession
    split = split_train_test(frame, key, test_size, seed)
    train = split.where(~F.col("is_test"))
    features = list(features)
    if drop_empty:
        features = non_empty_columns(train, features)
    stats = fit_fill_scale(split if fit_on == "all" else train, features)
    prepared = stats.fill_and_scale(split)
    fitted = prepared.where(~F.col("is_test"))
    if impute_target:
        fitted = fit_fill_scale(split if fit_on == "all" else train, [label]).fill(fitted)
    model = models.fit_model(fitted, features, label, preset, model_seed)
    models.save_model(model, f"{output_dir}/model")
    save_fill_scale(stats, f"{output_dir}/fill_scale", spark)
    predictions, metrics = score_and_write(model, prepared.where(F.col("is_test")), features, output_dir, key, label)
    metrics.update({"seed": seed, "preset": preset, "features": features})
    importances = None
    if with_importances:
        importances = evaluation.rank_features(models.feature_importances(model, features))
        write_csv(importances.select(F.col("feature").alias("Feature"), F.col("importance").alias("Importance"),
                                     "rank").coalesce(1), f"{output_dir}/feature_importances.csv")
    write_metrics(spark, metrics, f"{output_dir}/metrics")
    log.info("forecast %s seed %s: MAE %s RMSE %s", preset, seed, metrics["mae"], metrics["rmse"])
    return Forecast(predictions, metrics, output_dir, seed, features, importances)


def baseline_forecast(df: DataFrame, output_dir: str, preset: str = "rf_unbounded", seed: int = 42,
                      **options) -> Forecast:
    """Six fixed features and a 100-tree forest without depth limit; ``options`` are those of ``forecast``."""
    return forecast(baseline_frame(df), BASELINE_FEATURES, output_dir, preset, seed, **options)


def engineered_forecast(df: DataFrame, output_dir: str, preset: str = "rf_depth10", seed: int = 42,
                        **options) -> Forecast:
    """Every numeric column plus two products, columns empty on training rows dropped, with importances.

    ``options`` are those of ``forecast``.
    """
    frame, candidates = engineered_frame(df)
    return forecast(frame, candidates, output_dir, preset, seed, drop_empty=True, with_importances=True, **options)


def tuned_forecast(df: DataFrame, output_dir: str, seed: int | None = 42, preset: str = "rf_tuned") -> Forecast:
    """The engineered forecast with the tuned forest; a run without a seed draws one and reports it."""
    if seed is None:
        seed = random.randrange(2**31)
        log.info("tuned forecast drew split seed %s", seed)
    frame, candidates = engineered_frame(df)
    return forecast(frame, candidates, output_dir, preset, seed, drop_empty=True, with_importances=True)


# The model contest: name, position, preset.
CONTEST = [
    ("random_forest", 1, "rf_depth10"),
    ("gradient_boosting", 2, "gbt"),
    ("histogram_boosting", 3, "hist_boost"),
]


def compare_models(df: DataFrame, output_dir: str, threshold: float = 0.1, seed: int = 42,
                   contest: Sequence[tuple[str, int, str]] = CONTEST) -> Forecast:
    """Select features by correlation on training rows, fit each contest model, score all on one split.

    All models score the same test rows in one projection written once; the
    metrics of every model come from one aggregate over that table, and the
    winner's counts are written as ``predicted_passengers_up_{model}.csv``.
    """
    spark = df.sparkSession
    frame, candidates = engineered_frame(df, products=False)
    split = split_train_test(frame, KEY, 0.2, seed)
    train = split.where(~F.col("is_test"))
    corr = correlations_with(train, LABEL, candidates).where(F.abs("corr") > F.lit(threshold)).collect()
    picked = {r.feature for r in corr}
    features = [c for c in candidates if c in picked]
    if not features:
        raise ValueError(f"no feature has |corr| > {threshold} with {LABEL} on training rows")
    stats = fit_fill_scale(train, features)
    # All fits and the scoring read the prepared rows from one table.
    stats.fill_and_scale(split.select(KEY, LABEL, "is_test", *features)).write.parquet(f"{output_dir}/prepared")
    prepared = spark.read.parquet(f"{output_dir}/prepared")
    fitted = [(name, pos, models.fit_model(prepared.where(~F.col("is_test")), features, LABEL, preset, 42))
              for name, pos, preset in contest]
    scored = prepared.where(F.col("is_test")).select(KEY, LABEL, *features)
    for i, (_, _, model) in enumerate(fitted):
        scored = models.predict(model, scored, features, keep=scored.columns, out=f"_raw{i}")
    scored_path = f"{output_dir}/scored"
    scored.select(KEY, LABEL, *[to_count(f"_raw{i}").alias(f"_c{i}") for i in range(len(fitted))]) \
        .write.parquet(scored_path)
    table = spark.read.parquet(scored_path)
    y = F.col(LABEL).cast("double")
    aggs = []
    for i in range(len(fitted)):
        err = F.when(y.isNotNull(), F.col(f"_c{i}") - y)
        aggs += [F.avg(F.abs(err)).alias(f"mae{i}"), F.sqrt(F.avg(err * err)).alias(f"rmse{i}")]
    wide = table.agg(*aggs)
    entries = [F.struct(F.lit(name).alias("model"), F.lit(pos).alias("position"), F.col(f"mae{i}").alias("mae"),
                        F.col(f"rmse{i}").alias("rmse")) for i, (name, pos, _) in enumerate(fitted)]
    metrics = evaluation.mark_best(wide.select(F.inline(F.array(*entries))))
    rows = metrics.collect()
    best = next(r for r in rows if r.is_best)
    best_i = [name for name, _, _ in fitted].index(best.model)
    csv_name = run_output_name(best.model)
    write_predictions(table.select(KEY, F.col(f"_c{best_i}").alias(LABEL)), f"{output_dir}/{csv_name}")
    summary = spark.createDataFrame([r.asDict() for r in rows],
                                    "model string, position int, mae double, rmse double, is_best boolean")
    write_metrics(spark, {"features": features, "best": best.model, "csv": csv_name}, f"{output_dir}/metrics")
    return Forecast(summary, {"best": best.model, "features": features}, output_dir, seed, features,
                    extra={"csv": f"{output_dir}/{csv_name}"})


LEARNING_FRACTIONS = (0.05, 0.2, 0.5, 0.75)


def learning_curve(df: DataFrame, output_dir: str, fractions: Sequence[float] = LEARNING_FRACTIONS,
                   preset: str = "rf_tuned", seed: int = 42) -> DataFrame:
    """Refit fill, scale and forest on nested samples; one summary row per fraction.

    The samples nest, so each row is cut into bins and counted once, with the smallest sample that holds it, and
    every fit reads its rows and its means from these two tables. Each sample's test counts go to
    ``predicted_passengers_up_random_forest_P.csv`` in the output folder, and the summary nests each run's ranked
    importances.
    """
    spark = df.sparkSession
    frame, candidates = engineered_frame(df)
    split = split_train_test(nested_samples(frame, KEY, fractions, seed), KEY, 0.2, seed)
    moments.moments(split, candidates, by=["sample", "is_test"]).write.parquet(f"{output_dir}/moments")
    counted = spark.read.parquet(f"{output_dir}/moments")
    train = split.where(~F.col("is_test") & F.col(LABEL).isNotNull())
    edges = forest.bin_edges(train, candidates)
    forest.binned_rows(train, candidates, LABEL, edges, keep=["sample"]).write.parquet(f"{output_dir}/binned")
    binned = spark.read.parquet(f"{output_dir}/binned")
    settings = models.forest_settings(preset)

    summaries = []
    for position, fraction in enumerate(fractions):
        percent = int(round(fraction * 100))
        held = F.col("sample") <= position
        present = {r.feature: r for r in moments.merged(counted.where(held)).collect()}
        stats = moments.fill_scale(counted.where(held & ~F.col("is_test")))
        model = forest.grow_forest(binned.where(held), candidates, edges, seed=42, fill=stats.means, **settings)
        model = model.scaled(stats.means, stats.scales)
        name, run_dir = run_output_name(percent), f"{output_dir}/run_{percent}"
        models.save_model(model, f"{run_dir}/model")
        save_fill_scale(stats, f"{run_dir}/fill_scale", spark)
        test = stats.fill_and_scale(split.where(held & F.col("is_test")))
        _, metrics = score_and_write(model, test, candidates, run_dir, csv_name=name)
        ranked = sorted(((f, v) for f, v in zip(candidates, model.feature_importances()) if present[f].n),
                        key=lambda t: (-t[1], t[0].encode("utf-8")))
        log.info("learning curve %s%%: MAE %s RMSE %s", percent, metrics["mae"], metrics["rmse"])
        summaries.append((percent, present[candidates[0]].total, metrics["mae"], metrics["rmse"], ranked, f"{run_dir}/{name}"))
    out = spark.createDataFrame(
        summaries,
        "percentage int, sample_rows bigint, mae double, rmse double, "
        "importances array<struct<feature:string,importance:double>>, output_path string",
    )
    return out.withColumn("output_file", F.concat(F.lit("predicted_passengers_up_random_forest_"),
                                                  F.col("percentage").cast("string"), F.lit(".csv")))


def compare_preparations(df: DataFrame, output_dir: str, preset: str = "rf_depth10", seed: int = 42) -> DataFrame:
    """The engineered forecast's error by how its rows are prepared; one row per pair of choices.

    ``fit_on`` tells which rows give means, scales and the mean label: those of "training" or "all". With
    ``missing_labels`` "impute" training rows without a label are fitted with the mean label; with "drop" they are
    not. Test rows are never fitted, and errors are over rows with a label of their own. All fits share one
    split and one table of binned rows, in which missing values stay marked, so that each fills them its own way.
    """
    spark = df.sparkSession
    frame, candidates = engineered_frame(df)
    split = split_train_test(frame, KEY, 0.2, seed)
    moments.moments(split, [*candidates, LABEL], by=["is_test"]).write.parquet(f"{output_dir}/moments")
    counted = spark.read.parquet(f"{output_dir}/moments")
    edges = forest.bin_edges(split.where(~F.col("is_test")), candidates)
    forest.binned_rows(split, candidates, LABEL, edges, keep=["is_test"]).write.parquet(f"{output_dir}/binned")
    binned = spark.read.parquet(f"{output_dir}/binned")
    settings = models.forest_settings(preset)

    found = []
    for fit_on in ("training", "all"):
        means = moments.fill_scale(counted.where(~F.col("is_test")) if fit_on == "training" else counted).means
        for missing_labels in ("drop", "impute"):
            fitted = binned.where(~F.col("is_test"))
            fitted = fitted.fillna({"y": means[-1]}) if missing_labels == "impute" else fitted.where("y IS NOT NULL")
            model = forest.grow_forest(fitted, candidates, edges, seed=42, fill=means[:-1], **settings)
            errors = {r.is_test: r for r in evaluation.binned_errors(model, binned, means[:-1], by=["is_test"]).collect()}
            test, own = errors.get(True), errors[False]
            found.append((fit_on, missing_labels, fitted.agg(F.sum("n")).first()[0], means[-1] if missing_labels == "impute" else None,
                          test and test.mae, test and test.rmse, own.rmse))
    return spark.createDataFrame(found, "fit_on string, missing_labels string, training_rows bigint, label_fill double, "
                                        "mae double, rmse double, fit_rmse double")


def interaction_frame(df: DataFrame) -> tuple[DataFrame, list[tuple[int, str, tuple[str, ...]]]]:
    """Labelled rows with the six features filled, standardized, and their 15 pair products (not rescaled)."""
    frame = _labelled(baseline_frame(df), LABEL)
    stats = fit_fill_scale(frame, BASELINE_FEATURES)
    scaled = stats.fill_and_scale(frame)
    terms = interaction_terms(BASELINE_FEATURES)
    cols = []
    for i, _, parts in terms:
        expr = F.col(parts[0])
        for p in parts[1:]:
            expr = expr * F.col(p)
        cols.append(expr.alias(f"t{i}"))
    return scaled.select(*cols, F.col(LABEL)), terms


def fit_interactions(df: DataFrame) -> DataFrame:
    """Least-squares coefficients of all 21 terms plus the intercept (term -1)."""
    frame, terms = interaction_frame(df)
    model = models.fit_linear(frame, [f"t{i}" for i, _, _ in terms], LABEL)
    return models.linear_coefficients(model, [name for _, name, _ in terms])


def rank_interactions(df: DataFrame, output_dir: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` terms with the largest absolute coefficient, optionally written as CSV."""
    coefficients = fit_interactions(df).where(F.col("term_index") >= 0)
    top = evaluation.top_coefficients(coefficients, k)
    if output_dir:
        write_csv(top.select(F.col("term_index"), F.col("feature").alias("Feature"),
                             F.col("coefficient").alias("Coefficient"), F.col("importance").alias("Importance"))
                  .coalesce(1), f"{output_dir}/interaction_rankings.csv")
    return top


@dataclass
class ScoringModel:
    """Fitted state for scoring new visits: fill and scale statistics and the forest."""

    stats: FillScale
    model: object
    features: list[str]

    def score(self, df: DataFrame, key: str = KEY) -> DataFrame:
        """``key`` and the count for every visit of ``df``, which needs no label."""
        return self.score_frame(baseline_frame(df.withColumn(LABEL, F.lit(None).cast("bigint"))), [key])

    def score_frame(self, frame: DataFrame, keep: Sequence[str], out: str = LABEL) -> DataFrame:
        """``keep`` columns and the count for every row of a ``baseline_frame``."""
        return models.predict_counts(self.model, self.stats.fill_and_scale(frame), self.features, keep, out)

    def save(self, spark, output_dir: str) -> None:
        models.save_model(self.model, f"{output_dir}/model")
        save_fill_scale(self.stats, f"{output_dir}/fill_scale", spark)


def fit_on_frame(frame: DataFrame, preset: str | dict = "rf_unbounded") -> ScoringModel:
    """Fit fill, scale and forest on the labelled rows of a ``baseline_frame``."""
    labelled = _labelled(frame, LABEL)
    stats = fit_fill_scale(labelled, BASELINE_FEATURES)
    model = models.fit_model(stats.fill_and_scale(labelled), BASELINE_FEATURES, LABEL, preset, 42)
    return ScoringModel(stats, model, list(BASELINE_FEATURES))


def fit_scoring_model(stop_visits: DataFrame, preset: str | dict = "rf_unbounded", output_dir: str | None = None
                      ) -> ScoringModel:
    """Fit fill, scale and forest on all labelled visits; save them when ``output_dir`` is given."""
    scorer = fit_on_frame(baseline_frame(stop_visits), preset)
    if output_dir:
        scorer.save(stop_visits.sparkSession, output_dir)
    return scorer


def load_scoring_model(spark, output_dir: str) -> ScoringModel:
    model = forest.ForestModel.load(spark, f"{output_dir}/model")
    return ScoringModel(load_fill_scale(spark, f"{output_dir}/fill_scale"), model, list(BASELINE_FEATURES))


def score_new_visits(stop_visits: DataFrame, to_score: DataFrame, output_dir: str,
                     preset: str = "rf_unbounded") -> DataFrame:
    """Fit on all labelled visits, count boardings for every visit to score, write them as CSV."""
    scorer = fit_scoring_model(stop_visits, preset, output_dir)
    write_predictions(scorer.score(to_score), f"{output_dir}/predicted_passengers_up.csv")
    return read_csv(stop_visits.sparkSession, f"{output_dir}/predicted_passengers_up.csv", COUNT_SCHEMA)

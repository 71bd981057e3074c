"""Error metrics, rankings and run summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecount.functions import to_count
from ridecount.operators.forest import ForestModel


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def regression_metrics(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """``rows, mae, mse, rmse`` of ``prediction - label`` over rows where both are present.

    One pass with partial aggregation; grouped by ``by`` when given (NULL is
    its own group). With no scored row and no grouping the metrics are NULL.
    """
    err = (_q(prediction).cast("double") - _q(label).cast("double"))
    scored = df.where(_q(label).isNotNull() & _q(prediction).isNotNull() & ~F.isnan(_q(prediction).cast("double")))
    scored = scored.select(*[_q(c) for c in by], err.alias("_e"))
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs("_e")).alias("mae"),
        F.avg(F.col("_e") * F.col("_e")).alias("mse"),
    ]
    grouped = scored.groupBy(*[_q(c) for c in by]).agg(*aggs) if by else scored.agg(*aggs)
    return grouped.withColumn("rmse", F.sqrt("mse"))


def binned_errors(model: ForestModel, rows: DataFrame, fill: Sequence[float | None] | None = None,
                  by: Sequence[str] = ()) -> DataFrame:
    """``mae`` and ``rmse`` of a forest's counts over labelled ``binned_rows``, per group of ``by``, and ``rows`` of them."""
    labelled = rows.where(F.col("y").isNotNull())
    scored = model.score_binned(labelled, fill or [None] * len(model.features))
    error, n = F.abs(to_count("prediction") - F.col("y")), F.col("n")
    return scored.groupBy(*by).agg(
        F.sum("n").alias("rows"), F.try_divide(F.sum(n * error), F.sum(n)).alias("mae"),
        F.sqrt(F.try_divide(F.sum(n * error * error), F.sum(n))).alias("rmse"))


def rank_features(df: DataFrame, feature: str = "feature", importance: str = "importance") -> DataFrame:
    """Add ``rank``: 1 for the largest importance, ties by feature name in code point order.

    One row per feature, so the single-partition window holds only as many
    rows as there are features.
    """
    order = Window.orderBy(F.desc_nulls_last(importance), _q(feature).cast("binary"))
    return df.withColumn("rank", F.row_number().over(order).cast("int"))


def top_coefficients(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` terms with the largest ``|coefficient|``, ties by lower ``term_index``; NULL never."""
    return (
        df.where(F.col("coefficient").isNotNull() & ~F.isnan("coefficient"))
        .withColumn("importance", F.abs("coefficient"))
        .orderBy(F.desc("importance"), F.asc("term_index"))
        .limit(k)
        .select(F.col("term_index").cast("int"), "feature", "coefficient", "importance")
    )


def best_model(metrics: DataFrame, score: str = "mae", position: str = "position") -> DataFrame:
    """The row with the lowest score; the lower position wins a tie."""
    return metrics.orderBy(F.asc_nulls_last(score), F.asc(position)).limit(1)


def mark_best(metrics: DataFrame, score: str = "mae", position: str = "position") -> DataFrame:
    """Add ``is_best``, true only for the lowest score, the lower position on ties."""
    order = Window.orderBy(F.asc_nulls_last(score), F.asc(position))
    return metrics.withColumn("is_best", F.row_number().over(order) == 1)


def nest_importances(importances: DataFrame, run_col: str, feature: str = "feature",
                     importance: str = "importance") -> DataFrame:
    """Per run, ``importances`` as ``array<struct<feature, importance>>`` sorted by importance descending, then name."""
    keyed = importances.select(
        _q(run_col),
        F.struct(
            (-F.col(importance)).alias("_neg"), F.col(feature).cast("binary").alias("_name"),
            F.col(feature).alias("feature"), F.col(importance).alias("importance"),
        ).alias("_item"),
    )
    return keyed.groupBy(_q(run_col)).agg(F.sort_array(F.collect_list("_item")).alias("_items")).select(
        _q(run_col),
        F.transform("_items", lambda s: F.struct(s["feature"].alias("feature"), s["importance"].alias("importance")))
        .alias("importances"),
    )


def collect_runs(metrics: DataFrame, importances: DataFrame, run_col: str) -> DataFrame:
    """One row per run: its metrics with its ranked importances nested (features per run are few)."""
    return metrics.join(nest_importances(importances, run_col), run_col, "left")

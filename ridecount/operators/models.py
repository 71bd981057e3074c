"""Regression models by preset, least squares, and the exact one-split tree.

Features arrive as named double columns. For MLlib's models they are assembled into a
vector right before the estimator, and training rows are dealt out by a hash of their
values and persisted once, since it makes one pass over them per tree level.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecount.functions import nan_to_null, to_count
from ridecount.operators.forest import ForestModel, Rules, fit_forest

FEATURES_VECTOR = "_features"
MIN_PARTS = 16
# Few large parts: every level of every boosted tree runs one task per part and sends its report to the driver.
ROWS_PER_PART = 500_000
LABEL_COLUMN = "_label"

# Model presets. Boosted trees need a least number of rows per leaf, or their many rounds fit the few very
# large counts. Spark fits each boosting stage to twice the residual under squared loss, so a step size of half
# the nominal learning rate gives the nominal rate.
PRESETS: dict[str, dict] = {
    "rf_unbounded": {"kind": "forest", "trees": 100},
    "rf_depth10": {"kind": "forest", "trees": 100, "max_depth": 10},
    "rf_tuned": {"kind": "forest", "trees": 117, "max_depth": 18, "min_leaf": 2, "min_split": 6},
    "gbt": {"kind": "boosting", "maxIter": 100, "maxDepth": 5, "stepSize": 0.05, "minInstancesPerNode": 20},
    # Histogram boosting with an L2 leaf penalty, fitted by ``ridecount.operators.boosting``.
    "hist_boost": {"kind": "histogram", "rounds": 100, "max_depth": 5, "rate": 0.3, "bins": 256, "l2": 1.0,
                   "min_child_weight": 100.0},
}


def q(name: str) -> Column:
    return F.col(f"`{name}`")


def spread(df: DataFrame, order: str) -> DataFrame:
    """Deal rows out by the column ``order``, which it drops, and sort each part.

    Trees depend on how rows are partitioned. The number of parts follows from the row count alone, so that
    the same rows give the same model on any cluster.
    """
    parts = max(MIN_PARTS, -(-df.count() // ROWS_PER_PART))
    return df.repartition(parts, order).sortWithinPartitions(order).drop(order)


def assemble(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Named double columns to one vector column ``_features``, keeping ``keep`` columns."""
    renamed = df.select(*[q(c) for c in keep], *[q(f).cast("double").alias(f"_f{i}") for i, f in enumerate(features)])
    assembler = VectorAssembler(inputCols=[f"_f{i}" for i in range(len(features))], outputCol=FEATURES_VECTOR,
                                handleInvalid="keep")
    return assembler.transform(renamed).select(*[q(c) for c in keep], FEATURES_VECTOR)


def training_rows(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Assembled labelled rows, spread and persisted for the passes of a fit."""
    order = F.xxhash64(*[q(f).cast("double") for f in features], q(label).cast("double"))
    rows = df.where(q(label).isNotNull()).withColumns({LABEL_COLUMN: q(label).cast("double"), "_order": order})
    out = spread(assemble(rows, features, keep=[LABEL_COLUMN, "_order"]), "_order")
    return out.persist(StorageLevel.MEMORY_AND_DISK)


def forest_settings(preset: str | dict) -> dict:
    """A forest preset as arguments of ``grow_forest``."""
    params = dict(PRESETS[preset] if isinstance(preset, str) else preset)
    if params.pop("kind", "forest") != "forest":
        raise ValueError(f"{preset} is not a forest")
    trees, bootstrap = params.pop("trees"), params.pop("bootstrap", True)
    return {"trees": trees, "bootstrap": bootstrap, "rules": Rules(**params)}


def fit_model(train: DataFrame, features: Sequence[str], label: str, preset: str | dict = "rf_depth10",
              seed: int = 42, **overrides):
    """Fit a preset (a name or its settings) on the labelled rows of ``train``."""
    params = {**(PRESETS[preset] if isinstance(preset, str) else preset), **overrides}
    kind = params.pop("kind", "forest")
    if kind == "forest":
        return fit_forest(train, features, label, seed=seed, **params)
    if kind == "histogram":
        from ridecount.operators.boosting import fit_histogram_boosting as fit_boosting
        return fit_boosting(train, features, label, **params)
    if kind != "boosting":
        raise ValueError(f"unknown model kind {kind}")
    rows = training_rows(train, features, label)
    try:
        return GBTRegressor(featuresCol=FEATURES_VECTOR, labelCol=LABEL_COLUMN, seed=seed, lossType="squared",
                            featureSubsetStrategy="all", **params).fit(rows)
    finally:
        rows.unpersist()


def fit_random_forest(train: DataFrame, features: Sequence[str], label: str, preset: str = "rf_depth10",
                      seed: int = 42, **overrides):
    """Bagged regression trees in one of the ``rf_*`` presets."""
    return fit_model(train, features, label, preset, seed, **overrides)


def fit_gradient_boosting(train: DataFrame, features: Sequence[str], label: str, seed: int = 42, **overrides):
    """Boosted regression trees with squared loss and nominal learning rate 0.1."""
    return fit_model(train, features, label, "gbt", seed, **overrides)


def fit_histogram_boosting(train: DataFrame, features: Sequence[str], label: str, seed: int = 42, **overrides):
    """Boosted trees over 256 quantile bins at rate 0.3 with an L2 leaf-weight penalty of 1."""
    return fit_model(train, features, label, "hist_boost", seed, **overrides)


def save_model(model, path: str) -> None:
    """Write a fitted model under the new folder ``path``."""
    if isinstance(model, ForestModel):
        model.save(_session(), path)
    else:
        model.write().save(path)


def predict(model, df: DataFrame, features: Sequence[str], keep: Sequence[str], out: str = "prediction") -> DataFrame:
    """Score rows: ``keep`` columns plus the raw model output."""
    if not isinstance(model, GBTRegressionModel):
        return model.transform(df, keep, out)
    scored = model.transform(assemble(df, features, keep=keep))
    return scored.select(*[q(c) for c in keep], F.col(model.getPredictionCol()).alias(out))


def predict_counts(model, df: DataFrame, features: Sequence[str], keep: Sequence[str],
                   out: str = "passengers_up") -> DataFrame:
    """Score rows and turn outputs into non-negative integer counts (round half to even)."""
    scored = predict(model, df, features, keep, "_raw")
    return scored.select(*[q(c) for c in keep], to_count("_raw").alias(out))


def feature_importances(model, features: Sequence[str]) -> DataFrame:
    """``(feature, importance)`` from a tree ensemble's impurity importances (sum 1)."""
    spark = _session()
    values = (model.featureImportances.toArray().tolist() if isinstance(model, GBTRegressionModel)
              else model.feature_importances())
    return spark.createDataFrame([(f, float(v)) for f, v in zip(features, values)], "feature string, importance double")


def fit_linear(train: DataFrame, features: Sequence[str], label: str):
    """Ordinary least squares with an intercept and no penalty (normal equations, one pass)."""
    rows = training_rows(train, features, label)
    try:
        lr = LinearRegression(featuresCol=FEATURES_VECTOR, labelCol=LABEL_COLUMN, solver="normal", regParam=0.0,
                              elasticNetParam=0.0, standardization=False, fitIntercept=True)
        return lr.fit(rows)
    finally:
        rows.unpersist()


def linear_coefficients(model, names: Sequence[str]) -> DataFrame:
    """``(term_index, feature, coefficient)`` with the intercept as term -1."""
    spark = _session()
    rows = [(-1, "intercept", float(model.intercept))]
    rows += [(i, n, float(c)) for i, (n, c) in enumerate(zip(names, model.coefficients.toArray().tolist()))]
    return spark.createDataFrame(rows, "term_index int, feature string, coefficient double")


@dataclass(frozen=True)
class Line:
    """A least-squares line ``intercept + slope * x``."""

    intercept: float | None
    slope: float | None


def fit_line(df: DataFrame, x: str, y: str) -> Line:
    """Least-squares line of ``y`` on ``x`` over rows where both are present (NaN is missing)."""
    xv, yv = nan_to_null(q(x).cast("double")), nan_to_null(q(y).cast("double"))
    row = df.agg(F.regr_intercept(yv, xv).alias("a"), F.regr_slope(yv, xv).alias("b")).first()
    return Line(row["a"], row["b"])


def running_totals(df: DataFrame, order: str, sums: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Add ``cum_{c}``: totals of ``sums`` over all rows with ``order`` at or below this row's.

    A distributed prefix sum: rows are range-partitioned by ``order``, each
    partition's totals are collected (one row per partition), and each row adds
    its partition's offset to a running sum inside its partition. ``order``
    must be unique per row.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, q(order)).withColumn("_part", F.spark_partition_id())
    ranged = ranged.persist(StorageLevel.MEMORY_AND_DISK)
    totals = ranged.groupBy("_part").agg(*[F.sum(q(c)).alias(c) for c in sums]).collect()
    offsets = {c: {} for c in sums}
    running = dict.fromkeys(sums, 0)
    for r in sorted(totals, key=lambda r: r["_part"]):
        for c in sums:
            offsets[c][r["_part"]] = running[c]
            running[c] = running[c] + (r[c] or 0)
    from pyspark.sql import Window
    w = Window.partitionBy("_part").orderBy(q(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged
    for c in sums:
        offset_map = F.create_map(*sum(([F.lit(p), F.lit(v)] for p, v in offsets[c].items()), [])) \
            if offsets[c] else F.create_map()
        out = out.withColumn(f"cum_{c}", F.sum(q(c)).over(w) + F.coalesce(offset_map[F.col("_part")], F.lit(0)))
    return out.drop("_part")


STUMP_SCHEMA = ("feature string, threshold double, left_rows bigint, left_mean double, "
                "right_rows bigint, right_mean double")


def fit_stump(df: DataFrame, feature: str, label: str) -> DataFrame:
    """The exact best single split of ``label`` on ``feature``.

    Rows go left when ``value <= t``; ``t`` ranges over distinct values except
    the largest; the split minimises the summed squared error around each
    side's mean (equivalently maximises ``S_L^2/n_L + S_R^2/n_R``); ties go to
    the smaller ``t``. Rows are first reduced to one row per distinct value, so
    the prefix sum runs over distinct values only.
    """
    x = nan_to_null(q(feature).cast("double"))
    y = q(label).cast("double")
    per_value = (
        df.where(x.isNotNull() & y.isNotNull())
        .groupBy(x.alias("t"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("s"))
    )
    totals = per_value.agg(F.sum("n").alias("N"), F.sum("s").alias("S")).first()
    if not totals["N"]:
        return df.sparkSession.createDataFrame([], STUMP_SCHEMA)
    big_n, big_s = F.lit(totals["N"]), F.lit(totals["S"])
    scored = running_totals(per_value, "t", ["n", "s"]).where(F.col("cum_n") < big_n)
    left_n, left_s = F.col("cum_n"), F.col("cum_s")
    right_n, right_s = big_n - left_n, big_s - left_s
    gain = left_s * left_s / left_n + right_s * right_s / right_n
    best = scored.select(F.struct(
        (-gain).alias("neg_gain"), F.col("t").alias("threshold"),
        left_n.alias("left_rows"), (left_s / left_n).alias("left_mean"),
        right_n.alias("right_rows"), (right_s / right_n).alias("right_mean"),
    ).alias("s")).agg(F.min("s").alias("s"))
    return best.select(
        F.lit(feature).alias("feature"), "s.threshold", F.col("s.left_rows").cast("bigint").alias("left_rows"),
        "s.left_mean", F.col("s.right_rows").cast("bigint").alias("right_rows"), "s.right_mean",
    ).where(F.col("threshold").isNotNull())


def _session():
    from pyspark.sql import SparkSession
    return SparkSession.builder.getOrCreate()

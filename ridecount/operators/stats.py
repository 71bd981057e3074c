"""Global aggregates and the transforms fitted from them.

Every statistic here is one aggregate over all requested columns, which Spark
runs as map-side partial aggregates plus one small final merge. Fitted state
(means and scales) is a handful of numbers per column, collected once and
applied as literals, so scoring rows needs no join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ridecount.functions import nan_to_null, to_double


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _stack(cols: Sequence[str], wide: DataFrame, fields: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Turn one wide row with ``{i}_{field}`` columns into one row per column."""
    parts = []
    for i, c in enumerate(cols):
        lit = c.replace("'", "\\'")
        parts.append(", ".join([f"'{lit}'", str(i + 1)] + [f"`{i}_{f}`" for f in fields]))
    select = f"stack({len(cols)}, {', '.join(parts)}) as (column_name, position, {', '.join(names)})"
    return wide.selectExpr(select)


@dataclass(frozen=True)
class FillScale:
    """Fitted filling and scaling state: per column mean of present values and scale.

    ``scale`` is the population standard deviation of the column after its
    NULLs are filled with the mean, or 1 when that is 0.
    """

    columns: tuple[str, ...]
    means: tuple[float | None, ...]
    stddevs: tuple[float | None, ...]

    @property
    def scales(self) -> tuple[float, ...]:
        return tuple(1.0 if not s else s for s in self.stddevs)

    def fill(self, df: DataFrame) -> DataFrame:
        return df.withColumns({
            c: F.coalesce(nan_to_null(_q(c).cast("double")), F.lit(m).cast("double"))
            for c, m in zip(self.columns, self.means)
        })

    def fill_and_scale(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, m, s in zip(self.columns, self.means, self.scales):
            filled = F.coalesce(nan_to_null(_q(c).cast("double")), F.lit(m).cast("double"))
            out[c] = (filled - F.lit(m if m is not None else 0.0)) / F.lit(s)
        return df.withColumns(out)

    def to_rows(self) -> list[tuple]:
        return [(c, i + 1, m, s) for i, (c, m, s) in enumerate(zip(self.columns, self.means, self.stddevs))]


def fill_scale_aggregates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: per column ``{i}_n`` present values, ``{i}_mean``, ``{i}_sd`` and the total ``_rows``.

    The sd of the mean-filled column equals the present values' squared
    deviations divided by all rows, so it follows from ``var_pop`` of the
    present values in the same pass.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        v = nan_to_null(_q(c).cast("double"))
        aggs += [F.count(v).alias(f"{i}_n"), F.avg(v).alias(f"{i}_mean"), F.var_pop(v).alias(f"{i}_var")]
    wide = df.agg(*aggs)
    return wide.select(
        "_rows",
        *[F.col(f"{i}_n") for i in range(len(cols))],
        *[F.col(f"{i}_mean") for i in range(len(cols))],
        *[
            F.sqrt(F.col(f"{i}_var") * F.col(f"{i}_n") / F.col("_rows")).alias(f"{i}_sd")
            for i in range(len(cols))
        ],
    )


def fit_fill_scale(df: DataFrame, cols: Sequence[str]) -> FillScale:
    """Fit means and population scales on ``df`` (normally the training rows)."""
    row = fill_scale_aggregates(df, cols).first()
    means = tuple(row[f"{i}_mean"] for i in range(len(cols)))
    sds = tuple(row[f"{i}_sd"] for i in range(len(cols)))
    return FillScale(tuple(cols), means, sds)


def feature_statistics(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``feature, position, non_null, mean, stddev`` per column, without collecting anything."""
    wide = fill_scale_aggregates(df, cols)
    return _stack(cols, wide, ["n", "mean", "sd"], ["non_null", "mean", "stddev"]).select(
        F.col("column_name").alias("feature"),
        F.col("position").cast("int").alias("position"),
        F.col("non_null").cast("bigint").alias("non_null"),
        "mean",
        "stddev",
    )


def impute_mean(df: DataFrame, cols: Sequence[str], stats: FillScale | None = None) -> DataFrame:
    """Fill NULL and NaN in ``cols`` with their means (fitted on ``df`` unless given)."""
    return (stats or fit_fill_scale(df, cols)).fill(df)


def impute_target(df: DataFrame, target: str, stats: FillScale | None = None) -> DataFrame:
    """Fill missing labels with the mean label, as a double."""
    return impute_mean(df, [target], stats)


def standardize(df: DataFrame, cols: Sequence[str], stats: FillScale | None = None) -> DataFrame:
    """Fill with the mean, then ``(x - mean) / sd`` with the population sd (1 when 0)."""
    return (stats or fit_fill_scale(df, cols)).fill_and_scale(df)


def pearson(x: Column, y: Column, same: bool = False) -> Column:
    """Pearson correlation over rows where both are present; NULL when undefined, never NaN."""
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    defined = (F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0)
    value = F.lit(1.0) if same else F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy)))
    return F.when(defined, value)


def numeric_view(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """The listed columns as doubles: flags 1/0, NaN NULL, text parsed only when a plain number; ``keep`` as they are."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[_q(c) for c in keep], *[to_double(_q(c), types[c]).alias(c) for c in cols])


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long form ``(col_a, col_b, corr)`` for every ordered pair, diagonal included.

    Each task sums products of its rows' distances from the column means as matrix products over Arrow batches,
    and hands on one row per pair. Pairs take the rows where both values are present.
    """
    numbers = numeric_view(df, cols)
    means = numbers.agg(*[F.avg(_q(c)) for c in cols]).first()
    centre = np.array([m or 0.0 for m in means])
    size = len(cols)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, size, size))
        for batch in batches:
            away = np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns], axis=1) - centre
            present = ~np.isnan(away)
            away[~present] = 0
            known = present.astype(float)
            sums += np.stack([known.T @ known, away.T @ known, (away * away).T @ known, away.T @ away])
        i, j = (v.ravel() for v in np.indices((size, size)))
        columns = [i.astype(np.int32), j.astype(np.int32), *sums[:, i, j], sums[1, j, i], sums[2, j, i]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    names = ["i", "j", "n", "x", "xx", "xy", "y", "yy"]
    parts = numbers.mapInArrow(add_up, "i int, j int, " + ", ".join(f"{c} double" for c in names[2:]))
    total = parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in names[2:]])
    spread = lambda square, a, b: F.col(square) - F.col(a) * F.col(b) / F.nullif("n", F.lit(0.0))
    sxx, syy, sxy = spread("xx", "x", "x"), spread("yy", "y", "y"), spread("xy", "x", "y")
    # Sums of equal values differ from their mean by rounding only.
    varies = (sxx > 1e-12 * F.col("xx")) & (syy > 1e-12 * F.col("yy"))
    value = F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy))))
    named = F.array(*[F.lit(c) for c in cols])
    return total.select(F.element_at(named, F.col("i") + 1).alias("col_a"), F.element_at(named, F.col("j") + 1).alias("col_b"),
                        F.when((F.col("n") >= 2) & varies, value).alias("corr"))


def correlations_with(df: DataFrame, target: str, candidates: Sequence[str]) -> DataFrame:
    """``(feature, position, corr)`` of each candidate with the target, in one aggregate."""
    num = numeric_view(df, list(candidates) + [target])
    wide = num.agg(*[pearson(_q(c), _q(target)).alias(f"c{i}") for i, c in enumerate(candidates)])
    entries = [
        F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("position"), F.col(f"c{i}").alias("corr"))
        for i, c in enumerate(candidates)
    ]
    return wide.select(F.inline(F.array(*entries)))


def select_by_correlation(df: DataFrame, target: str, candidates: Sequence[str], threshold: float = 0.1,
                          positions: dict[str, int] | None = None) -> DataFrame:
    """Candidates whose correlation with the target is defined and strictly above ``threshold`` in size.

    Raises ``ValueError`` when none passes. ``positions`` renumbers features
    (for example by their place in the source table).
    """
    corr = correlations_with(df, target, candidates).where(F.abs("corr") > F.lit(threshold))
    picked = corr.collect()
    if not picked:
        raise ValueError(f"no feature has |corr| > {threshold} with {target}")
    rows = [(r.feature, (positions or {}).get(r.feature, r.position), r.corr) for r in picked]
    return df.sparkSession.createDataFrame(rows, "feature string, position int, corr double")


def _distinct_key(c: Column, data_type) -> Column:
    """A text form equal exactly when values are equal (NaN one value, -0.0 as 0.0)."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return (c.cast("double") + F.lit(0.0)).cast("string")
    return c.cast("string")


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, NaNs and exact distinct non-NULL values.

    Counts come from one aggregate. Distinct values come from one long-form
    ``(column, value)`` grouping, which pre-aggregates per task, instead of one
    distinct aggregate per column, which Spark would expand per column.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(_q(f.name).isNull()).alias(f"{i}_nulls"))
        if isinstance(f.dataType, (DoubleType, FloatType)):
            aggs.append(F.count_if(F.isnan(_q(f.name))).alias(f"{i}_nans"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{i}_nans"))
    wide = df.agg(*aggs)
    counts = wide.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col("_rows").alias("rows"),
                 F.col(f"{i}_nulls").alias("nulls"), F.col(f"{i}_nans").alias("nans"))
        for i, f in enumerate(fields)
    ])))
    cells = df.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), _distinct_key(_q(f.name), f.dataType).alias("value"))
        for f in fields
    ]))).where(F.col("value").isNotNull())
    distinct = cells.distinct().groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"))
    return counts.join(distinct, "column_name", "left").select(
        "column_name", "rows", "nulls", "nans",
        F.coalesce("distinct_values", F.lit(0).cast("bigint")).alias("distinct_values"),
    )


def feature_bin_edges(df: DataFrame, cols: Sequence[str], bins: int = 256, accuracy: int = 2000) -> DataFrame:
    """Approximate quantile edges ``(feature, bin, edge)`` for bins 1..bins-1.

    One Greenwald-Khanna sketch per column in a single aggregate; the rank
    error is about ``1 / accuracy``.
    """
    probs = [b / bins for b in range(1, bins)]
    wide = df.agg(*[
        F.percentile_approx(nan_to_null(_q(c).cast("double")), probs, accuracy).alias(f"e{i}")
        for i, c in enumerate(cols)
    ])
    entries = [F.struct(F.lit(c).alias("feature"), F.col(f"e{i}").alias("edges")) for i, c in enumerate(cols)]
    return (
        wide.select(F.inline(F.array(*entries)))
        .select("feature", F.posexplode("edges").alias("pos", "edge"))
        .select("feature", (F.col("pos") + 1).cast("int").alias("bin"), "edge")
    )


def approx_category_counts(df: DataFrame, cols: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-NULL values per column, in one aggregate."""
    wide = df.agg(*[F.approx_count_distinct(_q(c), rsd).alias(f"d{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").alias("distinct_values")) for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*entries)))

"""Projections, filters and row cleaning.

Each operator is a plain function usable with ``df.transform``. None of them
collects rows; the only driver round trips are the one-row aggregate of
``non_empty_columns``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, NumericType

from ridecount.functions import is_valid_clock, to_double
from ridecount.operators.expand import repeat_rows


def _q(name: str) -> Column:
    """A column by name, quoted so spaces, dots and ``^`` are safe."""
    return F.col(f"`{name}`")


def select_features(df: DataFrame, features: Sequence[str], target: str | None = None,
                    key: str | None = None) -> DataFrame:
    """Project the key, the features and the label, in that order."""
    cols = ([key] if key else []) + list(features) + ([target] if target else [])
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the input: {missing}")
    return df.select(*[_q(c) for c in cols])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop columns by exact name; an absent name is an error, not a no-op."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop absent columns: {missing}")
    drop = set(cols)
    return df.select(*[_q(c) for c in df.columns if c not in drop])


def coerce_numeric(df: DataFrame, keep: Sequence[str] = (), float32: bool = False) -> DataFrame:
    """Make every column but ``keep`` a double under its own name.

    Booleans give 1/0, NaN becomes NULL and text is parsed only when it is a
    plain number. ``float32`` narrows the result to floats.
    """
    keep_set = set(keep)
    target = "float" if float32 else "double"
    out = []
    for field in df.schema.fields:
        if field.name in keep_set:
            out.append(_q(field.name))
        else:
            out.append(to_double(_q(field.name), field.dataType).cast(target).alias(field.name))
    return df.select(*out)


def cast_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast the listed columns to text; NULL stays NULL."""
    wanted = set(cols)
    missing = wanted - set(df.columns)
    if missing:
        raise ValueError(f"columns not in the input: {sorted(missing)}")
    return df.select(*[
        _q(c).cast("string").alias(c) if c in wanted else _q(c) for c in df.columns
    ])


def numeric_columns(df: DataFrame) -> DataFrame:
    """Keep the integer and floating-point columns; booleans and text go."""
    keep = [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and not isinstance(f.dataType, BooleanType)]
    return df.select(*[_q(c) for c in keep])


def value_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, values)``: non-NULL, non-NaN values per column, in one aggregate."""
    cols = list(cols if cols is not None else df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    counts = []
    for c in cols:
        value = _q(c)
        if isinstance(types[c], (DoubleType, FloatType)):
            value = F.when(~F.isnan(value), value)
        counts.append(F.count(value).alias(c))
    wide = df.agg(*counts)
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    return wide.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, values)")


def non_empty_columns(df: DataFrame, cols: Sequence[str] | None = None) -> list[str]:
    """Names of the columns holding at least one value, in input order."""
    cols = list(cols if cols is not None else df.columns)
    if not cols:
        return []
    row = value_counts(df, cols).where("values > 0").select("column_name").collect()
    present = {r[0] for r in row}
    return [c for c in cols if c in present]


def drop_empty_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop the columns with no value at all; ``keep`` columns always stay."""
    candidates = [c for c in df.columns if c not in set(keep)]
    present = set(non_empty_columns(df, candidates))
    return df.select(*[_q(c) for c in df.columns if c in present or c in set(keep)])


def complete_row(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """True when no listed column is NULL and no double column is NaN."""
    cols = list(cols if cols is not None else df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    checks = []
    for c in cols:
        check = _q(c).isNotNull()
        if isinstance(types[c], (DoubleType, FloatType)):
            check = check & ~F.isnan(_q(c))
        checks.append(check)
    out = checks[0]
    for check in checks[1:]:
        out = out & check
    return out


def drop_incomplete_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with a value in every column (NaN counts as missing)."""
    return df.where(complete_row(df, cols))


def drop_invalid_times(df: DataFrame, col: str = "arrival_time") -> DataFrame:
    """Keep rows whose time is a valid clock time or timestamp."""
    return df.where(is_valid_clock(_q(col)))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct. NULL equals NULL and NaN equals NaN.

    Spark plans this as a hash aggregate with a map-side partial step, so many
    copies of one row collapse before the shuffle.
    """
    return df.dropDuplicates()


def quarantine_training_rows(df: DataFrame, key: str, time_col: str = "arrival_time") -> DataFrame:
    """The rows training cleaning removes, with the first reason for each.

    Reasons in order: ``missing_value`` (a NULL or NaN anywhere),
    ``duplicate`` (each copy of a whole row beyond the first, among complete
    rows), ``invalid_time``. Duplicates are found by grouping whole rows and
    counting, not by numbering rows in a window, so a row repeated a billion
    times still splits across map-side partial aggregates.
    """
    complete = complete_row(df)
    missing = df.where(~complete).select(_q(key), F.lit("missing_value").alias("reason"))
    groups = df.where(complete).groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    copies = repeat_rows(
        groups.select(_q(key), F.lit("duplicate").alias("reason"), (F.col("_copies") - 1).alias("_extra")),
        "_extra",
    ).drop("_extra")
    bad_time = groups.where(~is_valid_clock(_q(time_col))).select(_q(key), F.lit("invalid_time").alias("reason"))
    return missing.unionByName(copies).unionByName(bad_time)

"""Feature construction: products, clock parsing, flags, one-hot encoding, interactions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from ridecount.functions import arrival_clock, arrival_hour, flag_to_int, to_double


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _types(df: DataFrame) -> dict:
    return {f.name: f.dataType for f in df.schema.fields}


def add_products(df: DataFrame, products: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add ``name = a * b`` per entry; booleans count as 1/0, NaN and NULL give NULL."""
    types = _types(df)
    return df.withColumns({
        name: to_double(_q(a), types[a]) * to_double(_q(b), types[b]) for name, (a, b) in products.items()
    })


def parse_time(df: DataFrame, col: str = "arrival_time", out: str = "arrival_clock") -> DataFrame:
    """Add the parsed time of day as ``HH:MM:SS`` text, NULL when the time is invalid."""
    return df.withColumn(out, arrival_clock(_q(col)))


def add_hour(df: DataFrame, col: str = "arrival_time", out: str = "arrival_hour", keep_source: bool = False) -> DataFrame:
    """Replace a time column by its hour of day (0-23, NULL when invalid)."""
    df = df.withColumn(out, arrival_hour(_q(col)))
    return df if keep_source else df.drop(col)


def add_powers(df: DataFrame, col: str = "arrival_hour", degrees: Sequence[int] = (2, 3)) -> DataFrame:
    """Integer powers named ``{col}^{d}``, computed by repeated products to stay integral."""
    def power(d: int) -> Column:
        out = _q(col).cast("bigint")
        for _ in range(d - 1):
            out = out * _q(col).cast("bigint")
        return out
    return df.withColumns({f"{col}^{d}": power(d) for d in degrees})


def encode_flag(df: DataFrame, col: str = "arrival_is_estimated") -> DataFrame:
    """Boolean true or text TRUE (any case) -> 1; false, NULL and anything else -> 0."""
    return df.withColumn(col, flag_to_int(_q(col), _types(df)[col]))


def category_text(c: Column, data_type) -> Column:
    """The text form of a category value; integers in decimal."""
    if isinstance(data_type, IntegralType):
        return c.cast("bigint").cast("string")
    return c.cast("string")


def category_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long form ``(column_name, value)`` of the listed columns, one row per input row and column."""
    types = _types(df)
    entries = [F.struct(F.lit(c).alias("column_name"), category_text(_q(c), types[c]).alias("value")) for c in cols]
    return df.select(F.inline(F.array(*entries)))


def one_hot_vocabulary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The indicator features one-hot encoding makes: one row per column and non-NULL value.

    Columns ``column_name, value, feature, position, rows``; ``position`` orders
    values within a column, integer columns numerically and text by code point.
    The distinct step is a grouped count, so a hot value is pre-aggregated on
    the map side; the numbering window then runs per column over distinct values
    only.
    """
    types = _types(df)
    numeric = [c for c in cols if isinstance(types[c], NumericType)]
    counted = (
        category_values(df, cols)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # Integer columns sort by number; text sorts by its UTF-8 bytes, which is code point order.
    num_key = F.when(F.col("column_name").isin(numeric), F.col("value").cast("decimal(38,0)"))
    order = F.row_number().over(
        _window_by_column().orderBy(num_key.asc_nulls_last(), F.col("value").cast("binary"))
    )
    return counted.select(
        "column_name",
        "value",
        F.concat(F.col("column_name"), F.lit("_"), F.col("value")).alias("feature"),
        order.cast("int").alias("position"),
        "rows",
    )


def _window_by_column():
    from pyspark.sql import Window
    return Window.partitionBy("column_name")


def one_hot_long(df: DataFrame, key: str, cols: Sequence[str], vocabulary: DataFrame | None = None) -> DataFrame:
    """Long-form one-hot encoding: ``(key, feature, value=1)`` per row and set indicator.

    Without a vocabulary every non-NULL value is its own feature, so no join is
    needed. With one (``column_name, value``), unseen values set nothing.
    """
    cells = df.select(_q(key), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), category_text(_q(c), _types(df)[c]).alias("value")) for c in cols
    ]))).where(F.col("value").isNotNull())
    if vocabulary is not None:
        vocab = vocabulary.select("column_name", "value").distinct()
        cells = cells.join(vocab, ["column_name", "value"], "left_semi")
    return cells.select(
        _q(key),
        F.concat(F.col("column_name"), F.lit("_"), F.col("value")).alias("feature"),
        F.lit(1).alias("value"),
    )


def sql_text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """A quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def one_hot_wide(df: DataFrame, cols: Sequence[str], vocabulary: Sequence[tuple[str, str]],
                 extra: Sequence[str] = ()) -> DataFrame:
    """Replace the listed columns by named 0/1 indicator columns ``{col}_{value}``.

    ``vocabulary`` is a list of ``(column_name, value)`` pairs, normally from
    ``one_hot_vocabulary`` and bounded by the number of category values.
    Unseen values and NULL give all zeros. The indicators are one
    ``selectExpr``, so thousands of them are parsed and analysed once in the
    JVM. ``extra`` holds further SQL select expressions placed before them.
    """
    types = _types(df)
    texts = {f"_cat_{i}": category_text(_q(c), types[c]) for i, c in enumerate(cols)}
    index = {c: i for i, c in enumerate(cols)}
    keep = [sql_name(c) for c in df.columns if c not in set(cols)]
    indicators = [f"CASE WHEN _cat_{index[c]} = {sql_text(v)} THEN 1 ELSE 0 END AS {sql_name(f'{c}_{v}')}"
                  for c, v in vocabulary]
    return df.withColumns(texts).selectExpr(*keep, *extra, *indicators)


def one_hot_names(df: DataFrame, cols: Sequence[str], vocabulary: DataFrame, out: str = "indicators") -> DataFrame:
    """Replace the listed columns by one text column that names the set indicators ``{col}_{value}``.

    The names are a JSON array in the order of ``cols``, so the table stays as wide however many values there
    are. NULL and values that ``vocabulary`` (``column_name, value``) lacks set nothing.
    """
    types = _types(df)
    names = []
    for i, c in enumerate(cols):
        known = vocabulary.where(F.col("column_name") == c).select(F.col("value").alias(f"_known_{i}")).distinct()
        df = df.join(known, category_text(_q(c), types[c]) == F.col(f"_known_{i}"), "left")
        names.append(F.concat(F.lit(f"{c}_"), F.col(f"_known_{i}")))
    named = df.withColumn(out, F.to_json(F.array_compact(F.array(*names))))
    return named.drop(*cols, *[f"_known_{i}" for i in range(len(cols))])


def interaction_terms(cols: Sequence[str]) -> list[tuple[int, str, tuple[str, ...]]]:
    """Term numbering: the features (0..k-1), then each pair in order, named ``'a b'``."""
    terms = [(i, c, (c,)) for i, c in enumerate(cols)]
    for a, b in combinations(cols, 2):
        terms.append((len(terms), f"{a} {b}", (a, b)))
    return terms


def add_interactions(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add every pairwise product of the listed columns, named ``'a b'``; no squares, no bias."""
    return df.withColumns({
        name: _q(parts[0]) * _q(parts[1]) for _, name, parts in interaction_terms(cols) if len(parts) == 2
    })


def numeric_features(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Make the listed columns doubles (flags 1/0, NaN NULL) and keep the rest."""
    types = _types(df)
    return df.withColumns({c: to_double(_q(c), types[c]) for c in cols})

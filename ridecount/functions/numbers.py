"""Numeric coercion and count rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, FractionalType, NumericType, StringType

# A plain signed decimal or exponent number, spaces allowed around it.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# A signed whole number written without a fraction or exponent.
WHOLE_PATTERN = r"^\s*[+-]?\d{1,18}\s*$"



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def parse_number(text: Column | str) -> Column:
    """Text to double when it matches ``NUMBER_PATTERN``, else NULL.

    The pattern guard keeps ``try_cast`` from accepting ``111d``, ``1_000``
    style input or ``nan``. ``-0`` becomes ``0.0``.
    """
    text = _col(text)
    parsed = F.trim(text).try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN), parsed + F.lit(0.0))


def parse_whole(text: Column | str) -> Column:
    """Text to bigint when it is a number with a whole value, else NULL.

    ``12``, ``12.0`` and ``1.2e1`` give 12; ``12.5`` and ``3d`` give NULL.
    """
    text = _col(text)
    direct = F.trim(text).try_cast("bigint")
    as_double = parse_number(text)
    via_double = F.when(
        (as_double == F.floor(as_double)) & (F.abs(as_double) < F.lit(9.2e18)), as_double.cast("bigint")
    )
    return F.when(text.rlike(WHOLE_PATTERN), direct).otherwise(via_double)


def to_double(c: Column | str, data_type: DataType) -> Column:
    """Make a column of any type a double: booleans 1/0, NaN NULL, text by ``parse_number``."""
    c = _col(c)
    if isinstance(data_type, BooleanType):
        return c.cast("double")
    if isinstance(data_type, FractionalType):
        return nan_to_null(c.cast("double"))
    if isinstance(data_type, NumericType):
        return c.cast("double")
    if isinstance(data_type, StringType):
        return parse_number(c)
    return parse_number(c.cast("string"))


def flag_to_int(c: Column | str, data_type: DataType | None = None) -> Column:
    """1 for true (or text TRUE in any case), 0 for false, NULL and anything else."""
    c = _col(c)
    if isinstance(data_type, BooleanType):
        return F.when(c, F.lit(1)).otherwise(F.lit(0))
    return F.when(F.upper(c.cast("string")) == "TRUE", F.lit(1)).otherwise(F.lit(0))


def to_count(raw: Column | str) -> Column:
    """Round half to even, make integer, raise negatives to 0; NULL and NaN stay NULL."""
    raw = nan_to_null(_col(raw).cast("double"))
    return F.when(raw.isNotNull(), F.greatest(F.lit(0), F.bround(raw, 0).cast("bigint")))

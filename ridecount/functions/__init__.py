"""Column expressions built from Spark's own functions, so they stay inside whole-stage codegen."""
from ridecount.functions.hashing import fraction_threshold, keyed_hash
from ridecount.functions.numbers import (
    NUMBER_PATTERN,
    flag_to_int,
    nan_to_null,
    parse_number,
    parse_whole,
    to_count,
    to_double,
)

__all__ = [
    "NUMBER_PATTERN",
    "flag_to_int",
    "fraction_threshold",
    "keyed_hash",
    "nan_to_null",
    "parse_number",
    "parse_whole",
    "to_count",
    "to_double",
]

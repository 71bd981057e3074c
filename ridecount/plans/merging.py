"""One row per stop visit, merged from the labelled visits and all delivered exports.

Layout under the table folder:

* ``values``: for each visit and merge, the newest value of every column with the place it comes from: its file's
  first arrival, the file and the line. Labelled visits have no place and are older than all exports;
* ``files``: the files merged so far, each with its first arrival.

A merge appends only what its own deliveries say. Reading takes each column's newest value over all merges. Since
the newest of the newest is the same in any order and however often it is appended, deliveries may be merged one by
one or together, and a merge that stopped in the middle is simply run again.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ridecount.schema import KEY, STOP_VISIT_SCHEMA
from ridecount.sources import exports

PLACE = {"arrived_at": "timestamp", "file_name": "string", "line_no": "bigint"}
VALUES = [(name, kind) for name, kind in STOP_VISIT_SCHEMA if name != KEY]
FILES_SCHEMA = "file_name string, arrived_at timestamp"


def visit_key(key: Column) -> Column:
    """The form of a visit's key in which its copies agree: no surrounding spaces, A-Z in lower case; NULL if empty."""
    plain = F.translate(F.trim(key), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(plain != "", plain)


def append_newest(rows: DataFrame, table_dir: str) -> None:
    """Append the newest values of ``rows``: stop visits with the columns of ``PLACE``."""
    place = [F.col(name).cast(kind).alias(name) for name, kind in PLACE.items()]
    placed = []
    for name, kind in VALUES:
        value = F.col(name).cast(kind)
        there = value.isNotNull() & ~F.isnan(value) if kind == "double" else value.isNotNull()
        placed.append(F.when(there, F.struct(*place, value.alias("value"))).alias(name))
    keyed = rows.select(visit_key(F.col(KEY)).alias(KEY), *placed).where(F.col(KEY).isNotNull())
    newest(keyed).write.mode("append").parquet(f"{table_dir}/values")


def newest(placed: DataFrame) -> DataFrame:
    """For each visit the last value of every column by place; at one place the largest value counts."""
    return placed.groupBy(KEY).agg(*[F.max(name).alias(name) for name, _ in VALUES])


def merge_visits(visits: DataFrame, table_dir: str) -> None:
    """Merge labelled visits into the table, as the oldest values of their keys."""
    append_newest(visits.withColumns({name: F.lit(None) for name in PLACE}), table_dir)


def merged_files(spark: SparkSession, table_dir: str) -> DataFrame:
    try:
        return spark.read.schema(FILES_SCHEMA).parquet(f"{table_dir}/files")
    except AnalysisException:  # no export merged yet
        return spark.createDataFrame([], FILES_SCHEMA)


def merge_exports(lines: DataFrame, arrivals: DataFrame, table_dir: str) -> None:
    """Merge the files of ``arrivals`` (file_name, arrived_at) that the table does not hold yet."""
    first = arrivals.groupBy("file_name").agg(F.min(F.col("arrived_at").cast("timestamp")).alias("arrived_at"))
    pending = first.join(merged_files(lines.sparkSession, table_dir), "file_name", "left_anti").persist()
    if not pending.isEmpty():
        picked = lines.join(pending, "file_name", "left_semi")
        files = exports.file_table(picked)
        append_newest(exports.read_exports_auto(picked, files).join(pending, "file_name"), table_dir)
        pending.write.mode("append").parquet(f"{table_dir}/files")
        files.unpersist()
    pending.unpersist()


def merged_visits(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table's visits, one row per key, with the columns of a stop visit."""
    current = newest(spark.read.parquet(f"{table_dir}/values"))
    return current.select(*[F.col(KEY) if name == KEY else F.col(name)["value"].alias(name) for name, _ in STOP_VISIT_SCHEMA])

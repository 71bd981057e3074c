"""Test data folders and comparison of Spark rows with DuckDB SQL."""

import math
import os

import duckdb
import pandas as pd

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["stop_visits", "visits_to_score", "export_lines", "export_arrivals"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same_rows(spark_df, con, sql: str):
    got = rows_of(spark_df.collect())
    want = rows_of(con.execute(sql).fetchall())
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()])

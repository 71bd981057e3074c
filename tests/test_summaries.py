"""Sketch bounds and nested run summaries against brute force over the same rows."""

import hashlib
import math

import numpy as np
import pandas as pd
import pytest

from table_checks import data_dir
from ridecount.jobs import evaluation
from ridecount.schema import BASELINE_FEATURES


@pytest.fixture(scope="module")
def visits():
    return pd.read_parquet(f"{data_dir('sf0.01')}/stop_visits.parquet")


def h(s: str) -> int:
    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:8], 16)


def _abs_corr(x, y):
    ok = ~(np.isnan(x) | np.isnan(y))
    x, y = x[ok], y[ok]
    if len(x) < 2 or np.var(x) == 0 or np.var(y) == 0:
        return 0.0
    return abs(float(np.corrcoef(x, y)[0, 1]))


def test_collect_runs_brute_force(spark, visits):
    got = {r.percentage: r for r in evaluation.collect_runs(spark, data_dir("sf0.01")).collect()}
    df = visits.copy()
    df["hash"] = [h("sample42:" + k) for k in df["trip_id_unique_station"]]
    df["arrival_is_estimated"] = df["arrival_is_estimated"].map({True: 1.0, False: 0.0})
    raw = df["passengers_continue_menupach"] / 4 - 1
    df["pred"] = np.where(raw.isna(), np.nan, np.maximum(0, np.round(raw)))
    for pct in (5, 20, 50, 75):
        run = df[df["hash"] < math.floor(pct / 100 * 2**32)]
        scored = run.dropna(subset=["passengers_up", "pred"])
        err = scored["pred"] - scored["passengers_up"]
        row = got[pct]
        assert row.rows == len(scored)
        assert row.mae == pytest.approx(float(np.mean(np.abs(err))))
        assert row.rmse == pytest.approx(float(np.sqrt(np.mean(err ** 2))))
        y = run["passengers_up"].astype(float).to_numpy()
        want = sorted(((f, _abs_corr(run[f].astype(float).to_numpy(), y)) for f in BASELINE_FEATURES),
                      key=lambda t: (-t[1], t[0]))
        assert [i.feature for i in row.importances] == [f for f, _ in want]
        assert [i.importance for i in row.importances] == pytest.approx([v for _, v in want])


def test_combine_columns_keeps_every_row_once(spark):
    from ridecount.jobs import outputs
    from ridecount.schema import STOP_VISIT_COLUMNS, TEXT_COLUMNS
    combined = outputs.combine_columns(spark, data_dir("odd"))
    visits = spark.read.parquet(f"{data_dir('odd')}/stop_visits.parquet")
    assert set(combined.columns) == set(STOP_VISIT_COLUMNS) | {"row_id"}
    assert combined.count() == visits.count()
    assert combined.select("row_id").distinct().count() == visits.count()
    text = combined.select(*TEXT_COLUMNS)
    assert text.exceptAll(visits.select(*TEXT_COLUMNS)).count() == 0

"""Repaired and merged stop visits against brute force."""

import math

from ridecount.operators.repair import add_filled_hour, fill_positions
from ridecount.plans import merging
from ridecount.schema import KEY, STOP_VISIT_COLUMNS
from table_checks import data_dir


def test_positions_come_from_the_same_station(spark):
    nan = float("nan")
    rows = [(1, 5, 32.0, 34.0), (2, 5, 32.0, 34.0), (3, 5, 31.0, 34.0), (4, 5, None, 34.5), (5, 5, 0.0, 34.5), (6, 5, 31.5, nan),
            (7, 6, 33.0, 35.0), (8, 6, 30.0, 36.0), (9, 6, 30.0, 35.5), (10, 6, None, None), (11, 7, 0.0, 0.0), (12, None, nan, 1.0)]
    visits = spark.createDataFrame(rows, "id int, station_id long, latitude double, longitude double")
    found = {r.id: (r.latitude, r.longitude) for r in fill_positions(visits).collect()}
    assert found == {**{r[0]: r[2:] for r in rows}, **dict.fromkeys((4, 5, 6), (32.0, 34.0)), 10: (30.0, 35.5),
                     11: (None, None), 12: (None, None)}
    assert fill_positions(visits.limit(0)).count() == 0


def test_hours_run_evenly_between_the_stops_of_a_trip(spark):
    rows = [("a", 2, "23:00"), ("a", 2, "22:10:00"), ("a", 4, None), ("a", 6, "25:00:00"), ("a", 1, "soon"), ("a", 9, "48:00"),
            ("a", 2, "2024-02-30 10:00:00"), ("a", 5, "2024-02-29 10:00:00"), ("b", 1, "7:60"), ("c", 1, " 7:00"), ("c", 3, "7:59:59")]
    visits = spark.createDataFrame(rows, "trip string, station_index long, arrival_time string")
    found = {tuple(r)[:3]: r.arrival_hour for r in add_filled_hour(visits, ["trip"]).collect()}
    assert [found[r] for r in rows] == [23, 22, 0, 1, 23, 1, 23, 10, None, 7, 7]


def newest_by_hand(visits, exported, arrivals):
    """Visits by key, each column's newest value found row by row."""
    first = {}
    for r in arrivals:
        first[r.file_name] = min(r.arrived_at, first.get(r.file_name, r.arrived_at))
    rows = [((0,), r) for r in visits] + [((1, first[r.file_name], r.file_name, r.line_no), r) for r in exported if r.file_name in first]
    upper = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
    best = {}
    for place, r in rows:
        key = (r[KEY] or "").strip(" ").translate(upper)
        if not key:
            continue
        known = best.setdefault(key, {})
        for name in STOP_VISIT_COLUMNS:
            value = r[name]
            if name != KEY and value is not None and value == value:
                known[name] = max(known.get(name, (place, value)), (place, value))
    return {key: {name: value for name, (_, value) in known.items()} for key, known in best.items()}


def test_merging_needs_no_session_settings(spark, default_charsets, tmp_path):
    lines, arrivals = (spark.read.parquet(f"{data_dir('odd')}/{name}.parquet") for name in ("export_lines", "export_arrivals"))
    merging.merge_exports(lines, arrivals, str(tmp_path))
    assert merging.merged_visits(spark, str(tmp_path)).count() > 0

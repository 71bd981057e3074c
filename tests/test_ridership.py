"""Rider flows, trip loads and past means against brute force."""

import math
from collections import defaultdict

import pytest
from ridecount.operators.rider_flows import rider_flows
from table_checks import data_dir

SMALL_FOREST = {"kind": "forest", "trees": 3, "max_depth": 4}


def odd_table(spark, name):
    return spark.read.parquet(f"{data_dir('odd')}/{name}.parquet")


def known(value):
    return value is not None and not math.isnan(value) and value >= 0


def largest(rows, name):
    return max((r[name] for r in rows if known(r[name])), default=None)


def flows_by_hand(rows):
    """Every boarding group followed stop by stop."""
    trips = defaultdict(lambda: defaultdict(list))
    for r in rows:
        trips[r.line_id, r.trip_id_unique][r.station_index].append(r)
    served, riders = defaultdict(set), defaultdict(float)
    for (line, trip), stops in trips.items():
        factor = largest([r for copies in stops.values() for r in copies], "mekadem_nipuach_luz")
        groups, arriving = [], 0.0
        for index in sorted(stops):
            station = max(r.station_id for r in stops[index])
            continuing = largest(stops[index], "passengers_continue_menupach")
            staying = arriving if continuing is None or not factor else continuing / factor
            stays = min(1, staying / arriving) if arriving and index != max(stops) else 0
            for group in groups:
                served[line, group[0], station].add(trip)
                riders[line, group[0], station] += group[1] * (1 - stays)
                group[1] *= stays
            boarding = largest(stops[index], "passengers_up") or 0
            groups.append([station, boarding])
            arriving = staying + boarding
    return {pair: (len(found), pytest.approx(riders[pair], abs=1e-6)) for pair, found in served.items()}


def test_rider_flows_match_brute_force(spark):
    visits = odd_table(spark, "stop_visits")
    found = {(r.line_id, r.from_station_id, r.to_station_id): (r.trips, r.riders) for r in rider_flows(visits).collect()}
    assert found == flows_by_hand(visits.collect())
    assert rider_flows(visits.limit(0)).count() == 0


def test_rider_flows_of_a_loop(spark):
    nan = float("nan")
    rows = [(1, "a", 1, 10, 4, None, 2.0), (1, "a", 2, 20, 2, 4.0, nan), (1, "a", 3, 10, -5, None, 1.0), (1, "a", 4, 20, None, nan, None),
            (1, "a", 6, 10, 9, 50.0, None), (1, "b", 1, 10, 3, 1.0, 0.0), (1, "b", 2, 20, 3, 0.0, 0.0), (1, "c", 5, 10, 8, 1.0, 1.0)]
    visits = spark.createDataFrame(rows, "line_id long, trip_id_unique string, station_index long, station_id long, passengers_up long, "
                                         "passengers_continue_menupach double, mekadem_nipuach_luz double")
    found = {(r.from_station_id, r.to_station_id): (r.trips, r.riders) for r in rider_flows(visits).collect()}
    # Trip a: 2 of its first 4 riders get off at the second stop, everyone else at the last one; trip b carries 3.
    assert found == {(10, 20): (2, 5.0), (10, 10): (1, 2.0), (20, 10): (1, 2.0), (20, 20): (1, 0.0)}


def top(rows, name):
    return max((r[name] for r in rows if r[name] is not None and not math.isnan(r[name])), default=None)


def visits_of(stops, trip):
    return [r for (name, _), rows in stops.items() if name == trip for r in rows]

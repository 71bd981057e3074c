"""Riders between each two stops of a line, estimated from who boards and who stays on board."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecount.functions import nan_to_null

PAIR = ["line_id", "from_station_id", "to_station_id"]
FLOW_SCHEMA = "line_id long, from_station_id long, to_station_id long, trips long, riders double"
# Pairs of stops that a task holds before it adds them up.
HELD_PAIRS = 1_000_000


def known_figure(name: str) -> Column:
    """A count or factor as double; NULL if it is missing, NaN or negative."""
    value = nan_to_null(F.col(name).cast("double"))
    return F.when(value >= 0, value)


def trip_stops(visits: DataFrame) -> DataFrame:
    """One row per line and trip with its stops in order and the trip's factor; of differing values the largest counts."""
    stops = visits.groupBy("line_id", "trip_id_unique", "station_index").agg(
        F.max("station_id").alias("station_id"),
        F.coalesce(F.max(known_figure("passengers_up")), F.lit(0.0)).alias("boarding"),
        F.max(known_figure("passengers_continue_menupach")).alias("continuing"),
        F.max(known_figure("mekadem_nipuach_luz")).alias("factor"))
    stop = F.struct("station_index", "station_id", "boarding", "continuing")
    return stops.groupBy("line_id", "trip_id_unique").agg(
        F.sort_array(F.collect_list(stop)).alias("stops"), F.max("factor").alias("factor"))


def riders_getting_off(boarding: np.ndarray, continuing: np.ndarray, factor: float) -> Iterator[np.ndarray]:
    """For each stop of a trip, how many riders of every earlier stop get off there.

    ``continuing / factor`` riders stay on board at a stop, or all if either is unknown (NaN) or the factor is 0.
    Everyone who arrives is equally likely to stay, and nobody stays at the last stop.
    """
    riding = np.zeros(len(boarding))
    arriving = 0.0
    for at, last in enumerate(np.arange(len(boarding)) == len(boarding) - 1):
        measured = factor > 0 and not np.isnan(continuing[at])
        staying = continuing[at] / factor if measured else arriving
        share = 0.0 if last or not arriving else min(1.0, staying / arriving)
        yield riding[:at] * (1.0 - share)
        riding[:at] *= share
        riding[at] = boarding[at]
        arriving = staying + boarding[at]


def first_services(stations: np.ndarray) -> Iterator[np.ndarray]:
    """For each stop of a trip, which earlier stops form a pair of stations with it that the trip has not served yet."""
    seen: dict[int, int] = {}
    first = np.zeros(len(stations), dtype=bool)
    for at, station in enumerate(stations.tolist()):
        yield first[:at] & (np.arange(at) >= seen.get(station, -1))
        first[at] = station not in seen
        seen[station] = at


def add_up(parts: list[tuple]) -> pa.RecordBatch:
    columns = [np.concatenate(column) for column in zip(*parts)]
    table = pa.table(dict(zip([*PAIR, "trips", "riders"], columns)))
    sums = table.group_by(PAIR).aggregate([("trips", "sum"), ("riders", "sum")])
    sums = sums.select([*PAIR, "trips_sum", "riders_sum"]).rename_columns([*PAIR, "trips", "riders"])
    return sums.combine_chunks().to_batches()[0]


def flows_of_trips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trips and riders per line and pair of stations, added up within the task as far as its memory allows."""
    parts, held = [], 0
    for batch in batches:
        stops = batch.column("stops")
        values = stops.flatten()
        stations, boarding, continuing = (values.field(name).to_numpy(zero_copy_only=False)
                                          for name in ("station_id", "boarding", "continuing"))
        lines = batch.column("line_id").to_pylist()
        factors = batch.column("factor").to_pylist()
        end = 0
        for line, factor, length in zip(lines, factors, stops.value_lengths().to_pylist()):
            begin, end = end, end + length
            own = stations[begin:end]
            leaving = riders_getting_off(boarding[begin:end], continuing[begin:end], factor or 0.0)
            for at, (riders, new) in enumerate(zip(leaving, first_services(own))):
                if at:
                    parts.append((np.full(at, line), own[:at], np.full(at, own[at]), new.astype(np.int64), riders))
                    held += at
            if held >= HELD_PAIRS:
                yield add_up(parts)
                parts, held = [], 0
    if parts:
        yield add_up(parts)


def rider_flows(visits: DataFrame) -> DataFrame:
    """Trips and expected riders per line from one station to a later one.

    A trip is all rows with one ``line_id`` and ``trip_id_unique``, in the order of ``station_index``. ``trips`` counts
    the trips that serve the second station after the first, also those that carry nobody between them, and ``riders``
    adds up those who board at the first and get off at the second. A trip that passes a station twice counts once.
    Rows without a line, trip, stop number or station are left out. A task holds one trip's stops at a time, and pairs
    are added up before they are shuffled, so that a line with many trips sends few rows.
    """
    complete = visits.dropna(subset=["line_id", "trip_id_unique", "station_index", "station_id"])
    pairs = trip_stops(complete).select("line_id", "stops", "factor").mapInArrow(flows_of_trips, FLOW_SCHEMA)
    return pairs.groupBy(*PAIR).agg(F.sum("trips").alias("trips"), F.sum("riders").alias("riders"))

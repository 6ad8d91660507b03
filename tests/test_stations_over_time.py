"""Station versions and trip estimates against plain Python."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from stationlake.operators import station_history, stations
from stationlake.operators.trip_flows import fit_factors, nearby_pairs, trip_flow_matrix
from stationlake.plans import from_tables
from stationlake.schemas import STATION_LISTING
from stationlake.sources import lake as io
from tests.conftest import as_bag


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_versions_merge_in_any_order_and_cover_all_readings(spark, request, tmp_path, tables):
    folder = request.getfixturevalue(tables)
    export = from_tables.station_export(spark, folder)
    nothing = spark.createDataFrame([], STATION_LISTING)
    whole = station_history.merge_listings(nothing, export)
    zone = str(tmp_path / "history")
    late = "crc32(stationcode) % 3 = 0 OR updated_at > '2023-06-01'"
    for part in (export.where(late), export.where(f"NOT ({late}) OR updated_at IS NULL"), export.where(late)):
        io.replace_table(station_history.merge_listings(io.read_newest(spark, zone, STATION_LISTING), part), zone)
    # Rows that neither condition selects have no time of change, so they came with the second part.
    assert as_bag(io.read_newest(spark, zone, STATION_LISTING).collect()) == as_bag(whole.collect())

    listings = defaultdict(dict)
    for row in stations.located_listings(export, "capacity", "updated_at").collect():
        value = (row.lat, row.lon, row.capacity is None, row.capacity or 0)
        listings[row.station_id][row.updated_at] = min(value, listings[row.station_id].get(row.updated_at, value))
    readings = from_tables.curated_rows(spark, folder).select("station_id", "ts_utc", "capacity").collect()
    counts = defaultdict(lambda: [0, 0])
    ordered = {station: sorted(times, key=lambda time: (time is not None, time)) for station, times in listings.items()}
    for station, time, capacity in readings:
        version = max(place for place, start in enumerate(ordered[station]) if place == 0 or start <= time)
        _, _, unknown, valid = listings[station][ordered[station][version]]
        counts[station, version + 1][0] += 1
        counts[station, version + 1][1] += not unknown and valid == capacity
    found = station_history.compare_capacity(station_history.station_versions(whole), from_tables.curated_rows(spark, folder)).collect()
    assert {(row.station_id, row.version): (row.readings, row.same_capacity, row.valid_from) for row in found} == {
        (station, place + 1): (*counts[station, place + 1], start if place else None)
        for station, starts in ordered.items() for place, start in enumerate(starts)}
    assert sum(row.readings for row in found) == len(readings)


def test_trips_add_up_to_taken_and_returned_bikes(spark, sf001):
    flows = from_tables.station_flows(spark, sf001)
    given, received = defaultdict(float), defaultdict(float)
    for row in trip_flow_matrix(flows, from_tables.prepare_stations(spark, sf001)).collect():
        assert row.trips > 0 and row.from_station != row.to_station
        given[row.hour, row.from_station] += row.trips
        received[row.hour, row.to_station] += row.trips
    for row in flows.collect():
        assert given[row.hour, row.station_id] == pytest.approx(row.taken, rel=1e-6)
        assert received[row.hour, row.station_id] == pytest.approx(row.returned, rel=1e-6)


def test_fitting_a_long_chain_of_stations():
    """Bikes leave at one end and arrive at the other, where fitting in turn takes very long."""
    size = 60
    lat, lon = np.full(size, 48.5), 1.6 + np.arange(size) * 0.02
    origin, target = nearby_pairs(lat, lon, 1600.0)
    assert len(origin) == 2 * (size - 1) and set(abs(origin - target)) == {1}
    taken, returned = np.linspace(40, 1, size).round(), np.linspace(0, 45, size).round()
    a, b = fit_factors(taken, returned, origin, target)
    assert np.allclose(a * (0.1 + np.bincount(origin, b[target], size)), taken, rtol=1e-6)
    assert np.allclose(b * (0.1 + np.bincount(target, a[origin], size)), returned, rtol=1e-6)

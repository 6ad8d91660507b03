"""Hand-worked edge cases of the station dimension, both feeds and the reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from stationlake.operators import conform, profiles, stations, validate
from stationlake.plans import reports
from stationlake.schemas import CURATED, RAW_HISTORY, RAW_REALTIME, STATION_EXPORT

P1 = "010100000000000000000002400000000000604840"


def export(spark, rows):
    full = [(code, None, None, None if g is None else bytes.fromhex(g), None, None, None) for code, g in rows]
    return spark.createDataFrame(full, STATION_EXPORT)


def test_station_dimension_edges(spark):
    rows = [("1", P1), ("2", "0101000000000000000000f83f0000000000004840"),
            ("3", "010100000000000000000008400000000000804840"),
            ("4", "010100000000000000000002400000000000c04840"),
            ("5", "0101000000000000000000f43f0000000000604840"),
            ("6", "01010000000000000000000240"), ("7", None), ("x8", P1),
            ("9", P1), ("9", "010100000000000000000004400000000000404840"), (" 010", P1)]
    dim = stations.prepare_stations(export(spark, rows))
    got = {r.station_id: (r.lat, r.lon) for r in dim.collect()}
    assert got == {1: (48.75, 2.25), 2: (48.0, 1.5), 3: (49.0, 3.0), 4: (49.5, 2.25),
                   5: (48.75, 1.25), 9: (48.5, 2.5), 10: (48.75, 2.25)}
    outside = {r.station_id for r in stations.stations_outside_geofence(dim).collect()}
    assert outside == {4, 5}
    conflicts = stations.station_code_conflicts(export(spark, rows)).collect()
    assert [(r.station_id, r.listings, r.pairs, r.kept_lat, r.kept_lon) for r in conflicts] == \
        [(9, 2, 2, 48.5, 2.5)]


def _dim(spark):
    return spark.createDataFrame([(1, 48.75, 2.25), (4, 49.5, 2.25)], "station_id long, lat double, lon double")


def test_history_validation(spark):
    t = datetime(2024, 1, 1, 10, 0, 0)
    base = dict(status="OPEN", contract_name="c", download_date=t, bike_stands=20, station_id=1,
                last_update=t, available_bike_stands=15, available_bikes=5, archive_date="2024-02-01")
    cases = [({}, True), ({"status": " open "}, True), ({"status": "closed"}, True),
             ({"status": "OPERATIVE"}, False), ({"status": None}, False), ({"status": "OPEN\t"}, False),
             ({"available_bikes": 0}, True), ({"available_bikes": 20}, True),
             ({"available_bikes": -1}, False), ({"available_bikes": 21}, False),
             ({"available_bikes": None}, False), ({"bike_stands": 0}, False), ({"last_update": None}, False),
             ({"station_id": 0}, False), ({"station_id": 4}, False), ({"station_id": 999}, False),
             ({"available_bike_stands": -3}, True), ({"available_bike_stands": None}, True), ({}, True)]
    rows = [tuple({**base, **change}[f] for f in RAW_HISTORY.fieldNames()) for change, _ in cases]
    clean = validate.clean_history(conform.conform_history(spark.createDataFrame(rows, RAW_HISTORY)), _dim(spark))
    got = clean.collect()
    assert len(got) == sum(keep for _, keep in cases)
    assert {r.status for r in got} == {"OPEN", "CLOSED"}
    assert clean.columns == CURATED.fieldNames()


def test_realtime_validation(spark):
    base = dict(ts_utc="2024-01-01 10:09:59", tbin_utc="2024-01-01 10:05:00", station_id="1",
                bikes=5, capacity=20, mechanical=3, ebike=2)
    cases = [({}, True), ({"mechanical": 3, "ebike": 3}, False), ({"mechanical": 6, "ebike": -1}, False),
             ({"mechanical": 5, "ebike": None}, False), ({"tbin_utc": None}, True), ({"tbin_utc": "bad"}, True),
             ({"tbin_utc": "2024-01-01 10:09:59"}, True), ({"tbin_utc": "2024-01-01 10:10:00"}, False),
             ({"ts_utc": "bad"}, False), ({"station_id": "abc"}, False), ({"station_id": " 1 "}, True)]
    rows = [tuple({**base, **change}[f] for f in RAW_REALTIME.fieldNames()) for change, _ in cases]
    clean = validate.clean_realtime(conform.conform_realtime(spark.createDataFrame(rows, RAW_REALTIME)),
                                    _dim(spark)).collect()
    assert len(clean) == sum(keep for _, keep in cases)
    assert all(r.available_stands == 15 and r.status is None for r in clean)
    assert sum(r.tbin_utc is None for r in clean) == 2


def _view(spark, rows):
    """Report-view rows (station_id, bikes, capacity, ts_utc)."""
    full = [(s, c, b, None, None, None, 48.8, 2.3, ts, None, "OPEN") for s, b, c, ts in rows]
    return reports.report_view(spark.createDataFrame(full, CURATED))


def test_report_edges(spark):
    t1, t2 = datetime(2024, 1, 1, 10), datetime(2024, 1, 2, 11)
    assert reports.average_bike(_view(spark, [(1, 1, 10, t1), (1, 30, 30, t2)])).count() == 2
    assert reports.filling(_view(spark, [(1, 1, 10, t1), (1, 30, 30, t2)])).first().occupancy_rate == 77.5
    rows = [(1, 1, 40, t1)] * 29 + [(1, 0, 40, t1)] * 171
    assert reports.most_used_stations(_view(spark, rows)).first().avg_bikes == 0.15
    tied = [(s, 5, 10, t1) for s in range(21, 0, -1)]
    assert [r.station_id for r in reports.most_empty_stations(_view(spark, tied)).collect()] == list(range(1, 21))
    counts = [(1, 1, 2, t1)] * 100 + [(2, 1, 2, t1)] * 101
    empty = reports.almost_empty_stations(_view(spark, counts)).collect()
    full = reports.frequently_full_stations(_view(spark, counts)).collect()
    assert [(r.station_id, r.pct_nearly_empty) for r in empty] == [(2, 100.0)]
    assert [(r.station_id, r.pct_nearly_full) for r in full] == [(2, 100.0)]
    empty_view = _view(spark, []).where(F.lit(False))
    assert reports.count_stations(empty_view).first().nb_stations == 0
    assert reports.approx_count_stations(empty_view).first().nb_stations == 0


def test_profiles_count_each_station_once_over_both_feeds(spark):
    at = [datetime(2024, 1, day) for day in (1, 2, 3)]
    rows = [("history", 7, 1, 10, 48.5, 2.0, at[1]), ("history", 7, None, 10, 48.5, 2.0, at[0]),
            ("realtime", 7, 3, None, 48.5, None, at[2]), ("realtime", None, 3, 5, None, None, None)]
    labelled = spark.createDataFrame(rows, "feed string, station_id int, bikes int, capacity int, lat double, lon double, ts_utc timestamp")
    found = {r.feed: tuple(r)[1:] for r in profiles.quality_profiles(labelled).collect()}
    assert found == {"history": (2, 1, 1, 0, 0, 0, at[0], at[1]), "realtime": (2, 1, 0, 1, 1, 2, at[2], at[2]),
                     "curated": (4, 1, 1, 1, 1, 2, at[0], at[2])}
    nothing = {r.feed: tuple(r)[1:] for r in profiles.quality_profiles(labelled.limit(0)).collect()}
    assert set(nothing.values()) == {(0, 0) + (None,) * 6}

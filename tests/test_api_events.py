"""API pages, poll shaping and the topic round trip."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from stationlake.schemas import API_PAGE, EVENT_COLUMNS
from stationlake.streaming import api

# Made-up API records and pages.
REC = {"stationcode": "7", "name": "Rue A", "capacity": 20, "numbikesavailable": 5, "mechanical": 3,
       "ebike": 2, "is_renting": "OUI", "coordonnees_geo": {"lat": 48.8, "lon": 2.3}}
T0 = datetime(2024, 3, 8, 10, 4, 59, 600000)


def page(pid, at, offset, records, status=200, raw=None):
    body = raw if raw is not None else json.dumps({"total_count": 3, "results": records})
    return (pid, at, offset, status, body)


def test_flatten_pages(spark):
    odd = {"stationcode": "8", "capacity": "12", "numbikesavailable": "n/a", "mechanical": None,
           "is_renting": "NON", "coordonnees_geo": None}
    pages = spark.createDataFrame([
        page(1, T0, 0, [REC, odd]), page(2, T0, 100, []), page(3, T0, 200, None, raw='{"results": [{"sta'),
        page(4, T0, 300, None, raw='{"total_count": 0}'), page(5, T0, 400, None, raw="[1, 2]")], API_PAGE)
    got = api.flatten_api_pages(pages).orderBy("page_id", "pos").collect()
    assert [(r.page_id, r.pos, r.stationcode, r.capacity, r.numbikesavailable, r.mechanical, r.lat)
            for r in got] == [(1, 0, "7", 20, 5, 3, 48.8), (1, 1, "8", 12, None, None, None)]


def test_shape_polls_stop_at_first_bad_page(spark):
    t1 = T0 + timedelta(minutes=5)
    pages = spark.createDataFrame([
        page(1, T0, 0, [REC]), page(2, T0 + timedelta(seconds=1), 100, [{**REC, "stationcode": "8"}]),
        page(3, T0 + timedelta(seconds=2), 200, []),
        page(4, t1, 0, [{"stationcode": "9", "coordonnees_geo": {"lat": 0.0}}]),
        page(5, t1 + timedelta(seconds=1), 100, None, status=503, raw='{"error_code": "x"}'),
        page(6, t1 + timedelta(seconds=2), 200, [{**REC, "stationcode": "10"}]),
        page(7, T0 - timedelta(hours=2), 100, [{**REC, "stationcode": "11"}])], API_PAGE)
    got = api.shape_station_events(pages).orderBy("station_id").collect()
    assert [r.station_id for r in got] == [7, 8, 9]
    assert got[0].ts_utc == "2024-03-08 10:04:59" and got[0].tbin_utc == "2024-03-08 10:00:00"
    assert got[2].ts_utc == "2024-03-08 10:09:59" and got[2].tbin_utc == "2024-03-08 10:05:00"
    nine = got[2]
    assert (nine.bikes, nine.capacity, nine.status, nine.lat, nine.lon) == (0, 0, "CLOSED", None, None)
    assert list(got[0].asDict()) == EVENT_COLUMNS

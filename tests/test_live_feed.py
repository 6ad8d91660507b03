"""Live-feed jobs, forecast accuracy and station groups against plain-Python computations."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from stationlake.operators import live_feed
from stationlake.plans import from_tables
from stationlake.plans.station_groups import day_profiles, station_profile_groups
from stationlake.schemas import CURATED

HOUR = timedelta(hours=1)


def _curated(spark, rows):
    """Curated rows from ``(station, ts, bikes, capacity)``."""
    return spark.createDataFrame([(s, c, b, None, None, None, 48.8, 2.3, ts, None, None) for s, ts, b, c in rows],
                                 CURATED)


@pytest.fixture(scope="module")
def readings(spark, sf001):
    clean = from_tables.clean_live_polls(spark, sf001)
    return [tuple(r) for r in clean.select("station_id", "ts_utc", "bikes", "capacity").collect()]


def _polls(readings):
    polls = defaultdict(dict)
    for s, ts, bikes, _ in readings:
        polls[s][ts] = max(bikes, polls[s].get(ts, 0))
    return polls


def test_flows_follow_each_station_through_time(spark, sf001, readings):
    want = defaultdict(lambda: [0, 0])
    for s, polls in _polls(readings).items():
        times = sorted(polls)
        for before, after in zip(times, times[1:]):
            change = polls[after] - polls[before]
            flow = want[(s, after.replace(minute=0, second=0))]
            flow[0] += max(-change, 0)
            flow[1] += max(change, 0)
    got = {(r.station_id, r.hour): [r.taken, r.returned] for r in from_tables.station_flows(spark, sf001).collect()}
    assert got == dict(want)


def test_gaps_count_missed_polls(spark, sf001):
    t = datetime(2024, 4, 1, 10)
    minutes = {1: [0, 70, 72], 2: [0, 65, 130], 3: [4, 4], 0: [500]}
    rows = [(s, t + timedelta(minutes=m), 1, 10) for s, ms in minutes.items() for m in ms] + [(4, None, 1, 10)]
    got = {tuple(r) for r in live_feed.station_gaps(_curated(spark, rows)).collect()}
    assert got == {(1, t, t + timedelta(minutes=70), 13), (3, t + timedelta(minutes=4), None, 26)}
    assert {r[0] for r in live_feed.station_gaps(_curated(spark, rows), 11).collect()} == {1, 2, 3}
    assert live_feed.station_gaps(_curated(spark, [])).count() == 0


def test_shortages_are_covered_by_stations_in_walking_distance(spark, odd, sf001):
    def metres(a, b):
        (la, lo), (lb, lp) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
        return 2 * 6_371_000 * math.asin(math.sqrt(min(h, 1)))

    for folder in (odd, sf001):
        where = {r.station_id: (r.lat, r.lon) for r in from_tables.prepare_stations(spark, folder).collect()
                 if r.lat is not None and r.lon is not None}
        clean = from_tables.clean_realtime(spark, folder).select("station_id", "ts_utc", "bikes", "capacity")
        polls = _polls([tuple(r) for r in clean.collect()])
        want = set()
        for s, times in polls.items():
            near = [o for o in where if o != s and metres(where[s], where[o]) <= 500]
            empty = [ts for ts, bikes in times.items() if bikes == 0]
            stranded = [ts for ts in empty if not any(polls.get(o, {}).get(ts, 0) for o in near)]
            if empty:
                want.add((s, len(near), len(empty), len(stranded)))
        assert {tuple(r) for r in from_tables.uncovered_shortages(spark, folder).collect()} == want


def test_stations_are_in_the_group_with_the_nearest_centre(spark, sf001):
    view = from_tables.open_view(spark, sf001)
    profiles = {r.station_id: r.profile for r in day_profiles(view).collect()}
    groups = {r.station_id: r.group_id for r in station_profile_groups(view).collect()}
    assert set(groups) == set(profiles) and set(groups.values()) == {0, 1, 2, 3}
    centres = {}
    for g in range(4):
        members = [profiles[s] for s in groups if groups[s] == g]
        centres[g] = [sum(hour) / len(members) for hour in zip(*members)]
    strays = [s for s, g in groups.items()
              if min(centres, key=lambda c: math.dist(centres[c], profiles[s])) != g]
    assert len(strays) <= len(groups) / 100
    assert station_profile_groups(view.limit(0)).count() == 0

"""Plans for carrying bikes, against the best plan found by shortest paths."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from stationlake.operators.rebalancing import auction, linked_groups, rebalancing_moves
from stationlake.plans import from_tables


def best_worth(links, supply, places):
    """The greatest total worth of any plan: bikes are added along the most valuable chain of changes, one chain at a time."""
    moved, total = defaultdict(int), 0.0
    supply, places = dict(supply), dict(places)
    while True:
        reach = {("from", station): (0.0, None) for station, count in supply.items() if count}
        changed = True
        while changed:
            changed = False
            for (one, other), worth in links.items():
                steps = [(("from", one), ("to", other), worth)]
                if moved[one, other]:
                    steps.append((("to", other), ("from", one), -worth))
                for start, end, gain in steps:
                    if start in reach and reach[start][0] + gain > reach.get(end, (-math.inf,))[0] + 1e-7:
                        reach[end] = (reach[start][0] + gain, start)
                        changed = True
        ends = [(reach["to", station][0], station) for station, count in places.items() if count and ("to", station) in reach]
        gain, station = max(ends, default=(0.0, None))
        if gain <= 1e-7:
            return total
        chain = [("to", station)]
        while reach[chain[-1]][1]:
            chain.append(reach[chain[-1]][1])
        pairs = [(end[1], start[1], -1) if end[0] == "from" else (start[1], end[1], 1) for end, start in zip(chain, chain[1:])]
        count = min([places[station], supply[chain[-1][1]], *[moved[one, other] for one, other, way in pairs if way < 0]])
        for one, other, way in pairs:
            moved[one, other] += way * count
        places[station] -= count
        supply[chain[-1][1]] -= count
        total += gain * count


@pytest.mark.parametrize("seed", range(12))
def test_the_auction_comes_close_to_the_best_plan(seed):
    draw = np.random.default_rng(seed)
    origin, target = np.divmod(draw.choice(8 * 7, 30, replace=False), 7)
    worth = draw.choice([0.0, 3.0, 700.0, 1990.0, 2000.0], 30) if seed % 2 else draw.uniform(0, 2000, 30)
    supply, places = draw.integers(1, 20, 8), draw.integers(1, 20, 7)
    moved = auction(origin, target, worth, supply, places)
    assert (np.bincount(origin, moved, 8) <= supply).all() and (np.bincount(target, moved, 7) <= places).all()
    best = best_worth(dict(zip(zip(origin.tolist(), target.tolist()), worth.tolist())),
                      dict(enumerate(supply.tolist())), dict(enumerate(places.tolist())))
    assert 0.99 * best <= moved @ worth <= best + 1e-6


def test_groups_of_linked_stations(spark):
    chain = [(n, n + 1) if n % 3 else (n + 1, n) for n in range(10, 50)]
    links = spark.createDataFrame([*chain, (3, 90), (4, 90), (5, 60)], "from_station long, to_station long")
    found = {row.station_id: row.group for row in linked_groups(links).collect()}
    assert found == {n: 10 for n in range(10, 51)} | {3: 3, 4: 3, 90: 3, 5: 5, 60: 5}


def metres(one, other):
    lat1, lon1, lat2, lon2 = map(math.radians, (*one, *other))
    half = math.sin((lat2 - lat1) / 2)**2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2)**2
    return 2 * 6_371_000 * math.asin(min(math.sqrt(half), 1.0))


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_moves_between_the_stations_of_a_network(spark, request, tables):
    folder = request.getfixturevalue(tables)
    places = {row.station_id: (row.lat, row.lon) for row in from_tables.prepare_stations(spark, folder).collect()}
    last = {}
    for row in from_tables.clean_realtime(spark, folder).collect():
        last[row.station_id] = max(last.get(row.station_id, (datetime.min,)), (row.ts_utc, row.bikes, row.capacity))
    surplus = {station: bikes - capacity // 2 for station, (_, bikes, capacity) in last.items()}
    gives = {station: count for station, count in surplus.items() if count > 0}
    takes = {station: -count for station, count in surplus.items() if count < 0}
    worth = {(one, other): 2000 - apart for one in gives for other in takes if (apart := metres(places[one], places[other])) <= 2000}
    moves = from_tables.rebalancing_moves(spark, folder).collect()
    given, taken = defaultdict(int), defaultdict(int)
    for move in moves:
        assert move.bikes > 0 and move.distance_m == pytest.approx(2000 - worth[move.from_station, move.to_station], abs=1e-3)
        given[move.from_station] += move.bikes
        taken[move.to_station] += move.bikes
    assert len({move[:2] for move in moves}) == len(moves)
    assert all(count <= gives[station] for station, count in given.items())
    assert all(count <= takes[station] for station, count in taken.items())
    best = best_worth(worth, gives, takes)
    assert sum(move.bikes * (2000 - move.distance_m) for move in moves) >= 0.99 * best


def test_a_network_without_readings(spark, sf0001):
    clean, dimension = from_tables.clean_realtime(spark, sf0001), from_tables.prepare_stations(spark, sf0001)
    assert rebalancing_moves(clean.limit(0), dimension).count() == 0

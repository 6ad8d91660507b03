"""Lasting shifts and similar days against exhaustive search."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from stationlake.operators.changepoints import best_cuts, occupancy_changepoints
from stationlake.operators.similar_days import day_profiles, similar_station_days
from stationlake.plans import from_tables


def _cost(levels, cuts):
    return sum(((part - part.mean())**2).sum() for part in np.split(levels, cuts)) + 0.25 * len(cuts)


def test_no_other_cutting_is_cheaper():
    draw = np.random.default_rng(4)
    for _ in range(30):
        levels = np.repeat(draw.random(4), draw.integers(1, 5, 4))[:11] + draw.normal(0, 0.05, 1)
        options = [list(cuts) for count in range(len(levels)) for cuts in combinations(range(1, len(levels)), count)]
        assert _cost(levels, best_cuts(levels)) == pytest.approx(min(_cost(levels, cuts) for cuts in options))
    assert best_cuts(np.array([0.5])) == [] == best_cuts(np.array([]))


def test_shift_after_ten_days(spark):
    view = spark.sql("""SELECT 7L AS station_id, timestamp'2023-01-01 08:00:00' + make_interval(0, 0, 0, id % 20) AS ts_utc,
                        CAST(if(id % 20 < 10, 2, 8) AS INT) AS bikes, 10 AS capacity FROM range(40)""")
    (row,) = occupancy_changepoints(view).collect()
    assert (row.station_id, str(row.day)) == (7, "2023-01-11")
    assert (row.level_before, row.level_after) == (pytest.approx(0.2), pytest.approx(0.8))
    assert occupancy_changepoints(view.limit(0)).collect() == []


def test_similar_days_match_all_correlations(spark, sf001):
    readings = from_tables.clean_live_polls(spark, sf001)
    days = [(row.station_id, row.day, row.profile) for row in day_profiles(readings).orderBy("station_id", "day").collect()]
    profiles = np.array([profile for _, _, profile in days])
    varied = np.ptp(profiles, axis=1) > 0
    with np.errstate(invalid="ignore"):
        similar = np.triu(np.corrcoef(profiles), 1) >= 0.97
    want = {(*days[a][:2], *days[b][:2]) for a, b in zip(*np.nonzero(similar & varied & varied[:, None]))}
    found = similar_station_days(readings).collect()
    pairs = {tuple(row[:4]) for row in found}
    assert len(pairs) == len(found) and pairs <= want and len(pairs) >= 0.9 * len(want) > 0

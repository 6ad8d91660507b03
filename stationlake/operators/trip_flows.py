"""Trips between stations, estimated from the bikes taken and returned at each.

No trip is recorded, so each hour's trips are modelled as a product of how
much a station gives and how much another takes, for stations near each other.
Proportional fitting finds the two factors for which the trips add up to the
bikes taken and returned.  Hours don't depend on each other, so each is fitted
in a task of its own, whose size is that of the network, not of the history.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from stationlake.operators.joins import checked_broadcast_join
from stationlake.operators.live_feed import EARTH_RADIUS_METRES

MAX_TRIP_METRES = 5000.0
# Weight of trips to and from anywhere else, which station 0 stands for.
ELSEWHERE = 0.1
# Largest relative error of a station's sums.
PRECISION = 1e-9

TRIPS = "hour timestamp, from_station bigint, to_station bigint, trips double"


def nearby_pairs(lat: np.ndarray, lon: np.ndarray, metres: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of all ordered pairs of different points at most ``metres`` apart, in degrees.

    Points are sorted by latitude, and each is compared with those in its band only.
    """
    order = np.argsort(lat)
    lat, lon = np.radians(lat[order]), np.radians(lon[order])
    ends = np.searchsorted(lat, lat + metres / EARTH_RADIUS_METRES * 1.0001, side="right")
    found = []
    for place, end in enumerate(ends):
        others = slice(place + 1, end)
        half = np.sin((lat[others] - lat[place]) / 2)**2 + np.cos(lat[place]) * np.cos(lat[others]) * np.sin((lon[others] - lon[place]) / 2)**2
        near = np.flatnonzero(2 * EARTH_RADIUS_METRES * np.arcsin(np.sqrt(np.minimum(half, 1))) <= metres) + place + 1
        found.append(np.stack([np.full(len(near), place), near]))
    one, other = order[np.concatenate(found, axis=1)] if found else np.empty((2, 0), np.int64)
    return np.r_[one, other], np.r_[other, one]


def fit_factors(taken: np.ndarray, returned: np.ndarray, origin: np.ndarray, target: np.ndarray,
                elsewhere: float = ELSEWHERE) -> tuple[np.ndarray, np.ndarray]:
    """Factors ``a`` and ``b`` for which trips ``a[origin] * b[target]``, with those elsewhere, have the given sums.

    Fitting rows and columns in turn comes close at once but then creeps, as
    bikes reach distant stations over many links.  So the same conditions are
    then solved for both factors together, by Newton steps on their logarithms;
    each step is a sparse linear system, solved by conjugate gradients.
    """
    size = len(taken)
    out, back = taken > 0, returned > 0
    linked = out[origin] & back[target]
    origin, target = origin[linked], target[linked]
    a, b = out.astype(float), back.astype(float)
    for _ in range(20):
        a = taken / (elsewhere + np.bincount(origin, b[target], size))
        b = returned / (elsewhere + np.bincount(target, a[origin], size))
    wanted = np.r_[taken, returned].astype(float)
    active = wanted > 0

    def sums(factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        trips = factors[origin] * factors[size + target]
        return trips, np.r_[np.bincount(origin, trips, size), np.bincount(target, trips, size)] + elsewhere * factors

    def error(total: np.ndarray) -> float:
        return np.max(np.abs(total - wanted)[active] / wanted[active], initial=0.0)

    factors = np.r_[a, b]
    trips, total = sums(factors)
    for _ in range(100):
        if error(total) < PRECISION:
            break
        step = _solve(trips, total, wanted - total, origin, size + target, active)
        shorter = 1.0
        while True:
            moved = factors * np.exp(np.clip(shorter * step, -5, 5))
            new_trips, new_total = sums(moved)
            if error(new_total) < error(total) or shorter < 1e-3:
                break
            shorter /= 2
        factors, trips, total = moved, new_trips, new_total
    return factors[:size], factors[size:]


def _solve(trips: np.ndarray, diagonal: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray,
           active: np.ndarray) -> np.ndarray:
    """Solve the symmetric system with ``trips`` off the diagonal, by preconditioned conjugate gradients."""
    scale = np.where(active, 1 / np.sqrt(np.where(active, diagonal, 1)), 0)
    times = lambda x: x + scale * (np.bincount(rows, trips * (scale * x)[columns], len(x)) + np.bincount(columns, trips * (scale * x)[rows], len(x)))
    found, rest = np.zeros(len(right)), scale * right
    way, power = rest.copy(), rest @ rest
    goal = power * 1e-20
    for _ in range(2000):
        if power <= goal:
            break
        image = times(way)
        length = power / (way @ image)
        found += length * way
        rest -= length * image
        power, before = rest @ rest, power
        way = rest + power / before * way
    return scale * found


def _fit_hour(metres: float, elsewhere: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(flows: pd.DataFrame) -> pd.DataFrame:
        flows = flows.sort_values("station_id", ignore_index=True)
        station = flows["station_id"].to_numpy()
        taken, returned = flows["taken"].to_numpy(float), flows["returned"].to_numpy(float)
        origin, target = nearby_pairs(flows["lat"].to_numpy(), flows["lon"].to_numpy(), metres)
        a, b = fit_factors(taken, returned, origin, target, elsewhere)
        none = np.zeros(len(station), station.dtype)
        trips = pd.DataFrame({"from_station": np.r_[station[origin], station, none], "to_station": np.r_[station[target], none, station],
                              "trips": np.r_[a[origin] * b[target], elsewhere * a, elsewhere * b]})
        trips.insert(0, "hour", flows["hour"].iloc[0])
        return trips[trips["trips"] > 0]
    return run


def trip_flow_matrix(flows: DataFrame, dimension: DataFrame, metres: float = MAX_TRIP_METRES, elsewhere: float = ELSEWHERE) -> DataFrame:
    """Estimated ``trips`` per ``hour``, ``from_station`` and ``to_station``.

    ``flows`` has the bikes ``taken`` and ``returned`` per station and hour.
    Bikes move between different stations at most ``metres`` apart, or between
    a station and anywhere else, as station 0.  A station's trips add up to
    its bikes.  Hours and stations without a moved bike have no rows.
    """
    moved = flows.where("taken > 0 OR returned > 0")
    located = checked_broadcast_join(moved, dimension.select("station_id", "lat", "lon"), "station_id", "inner")
    return located.groupBy("hour").applyInPandas(_fit_hour(metres, elsewhere), TRIPS)

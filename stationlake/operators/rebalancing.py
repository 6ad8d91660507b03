"""Which bikes to carry between nearby stations, so that full ones fill those that lack bikes.

Only the latest reading of each station counts.  Stations that can't exchange
bikes, not even through others, don't affect each other, so the network falls
into groups, and each group is planned in a task of its own by an auction: the
bikes of full stations bid for the free places of others, whose prices rise
until no bike wants another place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from heapq import heapreplace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.operators.live_feed import neighbours
from stationlake.session import materialize

MAX_CARRY_METRES = 2000.0
# A plan's worth may be this share below the greatest possible.
SLACK = 0.005

MOVES = "from_station bigint, to_station bigint, bikes bigint, distance_m double"


def latest_surplus(clean: DataFrame) -> DataFrame:
    """``station_id, surplus``: bikes above half the capacity at the latest reading, negative if some are missing.

    Of several readings at that time the one with most bikes counts, then
    with the greatest capacity.
    """
    last = clean.groupBy("station_id").agg(F.max(F.struct("ts_utc", "bikes", "capacity")).alias("last"))
    return last.select("station_id", (F.col("last.bikes") - F.floor(F.col("last.capacity") / 2)).cast("long").alias("surplus"))


def linked_groups(links: DataFrame) -> DataFrame:
    """``station_id, group``: the smallest station that ``from_station, to_station`` links lead to.

    Each step takes over the smallest group among the linked stations, then
    the group of that group's station, so long chains close quickly.
    """
    both = links.select("from_station", "to_station").unionByName(
        links.select(F.col("to_station").alias("from_station"), F.col("from_station").alias("to_station")))
    groups = materialize(both.groupBy(F.col("from_station").alias("station_id"))
                         .agg(F.least("station_id", F.min("to_station")).alias("group")))
    while True:
        near = both.join(groups.withColumnRenamed("station_id", "to_station"), "to_station") \
            .groupBy(F.col("from_station").alias("station_id")).agg(F.min("group").alias("near"))
        hooked = groups.join(near, "station_id").select("station_id", F.col("group").alias("before"), F.least("group", "near").alias("via"))
        step = materialize(hooked.join(groups.toDF("via", "group"), "via").select("station_id", "before", "group"))
        groups = step.select("station_id", "group")
        if step.where("before <> group").isEmpty():
            return groups


def auction(origin: np.ndarray, target: np.ndarray, worth: np.ndarray, supply: np.ndarray, places: np.ndarray,
            slack: float = SLACK) -> np.ndarray:
    """How many bikes to move along each link, for a total worth within ``slack`` of the best.

    ``origin`` and ``target`` number the stations of each link, and ``supply``
    and ``places`` say what those can give and take.  A bike outbids another
    by the advantage over its next best choice plus a step.  The plan falls
    short of the best by one step for each moved bike at most, so a finer
    step is tried until that is little enough.
    """
    step = slack * worth.max(initial=0.0)
    while True:
        moved = _bid(origin, target, worth, supply, places, step)
        if step * moved.sum() <= slack * (moved @ worth):
            return moved
        step /= 2


def _bid(origin: np.ndarray, target: np.ndarray, worth: np.ndarray, supply: np.ndarray, places: np.ndarray, step: float) -> np.ndarray:
    # For each station the prices of its places, the cheapest first, with the link that holds each.
    held = [[(0.0, -1)] * int(count) for count in places]
    cheapest = np.where(places > 0, 0.0, np.inf)
    second = np.where(places > 1, 0.0, np.inf)
    links = [np.flatnonzero(origin == station) for station in range(len(supply))]
    waiting = [station for station, count in enumerate(supply) for _ in range(int(count)) if len(links[station])]
    while waiting:
        station = waiting.pop()
        own = links[station]
        at = target[own]
        gains = worth[own] - cheapest[at]
        best = int(gains.argmax())
        gain, place = gains[best], at[best]
        if gain <= 0:
            continue
        gains[best] = worth[own[best]] - second[place]
        price = cheapest[place] + gain - max(gains.max(), 0.0) + step
        _, loser = heapreplace(held[place], (price, int(own[best])))
        if loser >= 0:
            waiting.append(int(origin[loser]))
        cheapest[place] = held[place][0][0]
        second[place] = min((price for price, _ in held[place][1:3]), default=np.inf)
    counts = Counter(link for prices in held for _, link in prices if link >= 0)
    return np.array([counts[link] for link in range(len(origin))], np.int64)


def _plan(metres: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(links: pd.DataFrame) -> pd.DataFrame:
        links = links.sort_values(["from_station", "to_station"], ignore_index=True)
        givers, origin = np.unique(links["from_station"], return_inverse=True)
        takers, target = np.unique(links["to_station"], return_inverse=True)
        supply, places = np.zeros(len(givers), np.int64), np.zeros(len(takers), np.int64)
        supply[origin], places[target] = links["supply"], links["places"]
        links["bikes"] = auction(origin, target, metres - links["distance_m"].to_numpy(), supply, places)
        return links.loc[links["bikes"] > 0, ["from_station", "to_station", "bikes", "distance_m"]]
    return run


def rebalancing_moves(clean: DataFrame, dimension: DataFrame, metres: float = MAX_CARRY_METRES) -> DataFrame:
    """``from_station, to_station, bikes, distance_m``: bikes to carry so that stations come near half their capacity.

    A station gives at most the bikes above that, or takes those missing to
    it, over distances up to ``metres``.  A moved bike is worth the metres
    that it stays below the limit, and the plan's total worth is within
    ``SLACK`` of the greatest possible.  Repeated readings change nothing.
    """
    surplus = materialize(latest_surplus(clean))
    gives = surplus.where("surplus > 0").toDF("from_station", "supply")
    takes = surplus.where("surplus < 0").select(F.col("station_id").alias("to_station"), (-F.col("surplus")).alias("places"))
    near = neighbours(dimension, metres).toDF("from_station", "to_station", "distance_m")
    links = materialize(near.join(gives, "from_station").join(takes, "to_station"))
    groups = linked_groups(links).withColumnRenamed("station_id", "from_station")
    return links.join(groups, "from_station").groupBy("group").applyInPandas(_plan(metres), MOVES)

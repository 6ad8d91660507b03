"""Days on which the usual filling of a station shifts and stays at another level."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What a further cut costs, in squared differences from the level; higher values find fewer, larger shifts.
CUT_COST = 0.25

SHIFTS = "station_id bigint, day date, level_before double, level_after double"


def best_cuts(levels: np.ndarray, cut_cost: float = CUT_COST) -> list[int]:
    """Places at which to cut a series so that squared differences from the stretches' means, and cuts, cost least.

    The best cutting of each beginning of the series is the best one of a
    shorter beginning and one more stretch, whose cost comes from running sums.
    """
    count = len(levels)
    # Differences from the overall mean keep the running sums small, and so exact enough.
    centred = levels - levels.mean() if count else levels
    sums, squares = np.r_[0, np.cumsum(centred)], np.r_[0, np.cumsum(centred**2)]
    cost, last = np.full(count + 1, -cut_cost), np.zeros(count + 1, np.int64)
    for end in range(1, count + 1):
        starts = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end])**2 / (end - starts)
        whole = cost[:end] + spread + cut_cost
        last[end] = np.argmin(whole)
        cost[end] = whole[last[end]]
    cuts, end = [], count
    while end and last[end]:
        end = last[end]
        cuts.append(int(end))
    return cuts[::-1]


def _shifts(cut_cost: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        levels = days["level"].to_numpy()
        cuts = best_cuts(levels, cut_cost)
        means = [stretch.mean() for stretch in np.split(levels, cuts)]
        return pd.DataFrame({"station_id": days["station_id"].iloc[0], "day": days["day"].iloc[cuts].to_numpy(),
                             "level_before": means[:-1], "level_after": means[1:]})
    return run


def occupancy_changepoints(view: DataFrame, cut_cost: float = CUT_COST) -> DataFrame:
    """``station_id, day, level_before, level_after`` for every lasting shift of a station's filling.

    A day's level is its docked bikes as a share of its docks.  Readings are
    summed per day first, so a task holds one number for each day of a station.
    """
    days = view.groupBy("station_id", F.to_date("ts_utc").alias("day")).agg((F.sum("bikes") / F.sum("capacity")).alias("level"))
    return days.groupBy("station_id").applyInPandas(_shifts(cut_cost), SHIFTS)

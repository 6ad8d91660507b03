"""Pairs of station days that ran alike, found by locality-sensitive hashing.

A day's shape is a direction in 24 dimensions, and the correlation of two days
is the cosine between them.  Random planes cut the space; days on the same side
of all planes of a band are candidates, and each pair is then confirmed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SIMILARITY = 0.97
# Two days at similarity 0.97 share one of 12 bands of 14 planes 99 times in 100.
BANDS, PLANES = 12, 14

_SHAPES = "station_id bigint, day date, shape array<double>, bands array<bigint>"


def day_profiles(readings: DataFrame) -> DataFrame:
    """``station_id, day, profile``: how full a station was in each hour, for days with readings in all 24."""
    hours = readings.groupBy("station_id", F.to_date("ts_utc").alias("day"), F.hour("ts_utc").alias("hour")).agg(
        (F.sum("bikes") / F.sum("capacity")).alias("level"))
    days = hours.groupBy("station_id", "day").agg(F.sort_array(F.collect_list(F.struct("hour", "level"))).alias("hours"))
    return days.where(F.size("hours") == 24).select("station_id", "day", F.col("hours.level").alias("profile"))


def _shapes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Profiles without their mean and at length 1, with the side of all planes for each band; constant ones go."""
    planes = np.random.default_rng(24).standard_normal((24, BANDS * PLANES))
    for days in batches:
        profiles = np.stack(days["profile"]) if len(days) else np.empty((0, 24))
        varied = np.ptp(profiles, axis=1) > 0
        shapes = profiles[varied] - profiles[varied].mean(axis=1, keepdims=True)
        shapes /= np.linalg.norm(shapes, axis=1, keepdims=True)
        sides = (shapes @ planes > 0).reshape(len(shapes), BANDS, PLANES)
        yield days.loc[varied, ["station_id", "day"]].assign(shape=list(shapes), bands=list(sides @ (1 << np.arange(PLANES))))


def similar_station_days(readings: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``station_a, day_a, station_b, day_b, similarity`` for days with a correlation of at least ``min_similarity``.

    Every row is right and no pair comes twice: of the bands that two days
    share, only the first one gives the pair.  About one in a hundred pairs
    right at the limit is missed, fewer above it.
    """
    shapes = day_profiles(readings).mapInPandas(_shapes, _SHAPES)
    banded = shapes.select("*", F.posexplode("bands").alias("band", "side"))
    a, b = banded.alias("a"), banded.alias("b")
    ordered = F.struct("a.station_id", "a.day") < F.struct("b.station_id", "b.day")
    earlier = F.exists(F.slice(F.zip_with("a.bands", "b.bands", lambda one, other: one == other), F.lit(1), F.col("a.band")), lambda same: same)
    similarity = F.aggregate(F.zip_with("a.shape", "b.shape", lambda one, other: one * other), F.lit(0.0), lambda total, part: total + part)
    pairs = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.side") == F.col("b.side")) & ordered & ~earlier)
    return pairs.select(F.col("a.station_id").alias("station_a"), F.col("a.day").alias("day_a"), F.col("b.station_id").alias("station_b"),
                        F.col("b.day").alias("day_b"), similarity.alias("similarity")).where(F.col("similarity") >= min_similarity)

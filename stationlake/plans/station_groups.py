"""Groups of stations whose typical days look alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUPS = 4


def day_profiles(view: DataFrame) -> DataFrame:
    """``station_id, profile``: fill ratio per UTC hour of day, less the station's overall ratio.

    Hours without readings are 0, so a profile shows the shape of the day and
    not how full the station is.
    """
    hourly = view.groupBy("station_id", F.hour("ts_utc").alias("hour")).agg(
        F.sum("bikes").alias("bikes"), F.sum("capacity").alias("capacity"))
    stations = hourly.groupBy("station_id").agg(
        (F.sum("bikes") / F.sum("capacity")).alias("overall"),
        F.map_from_entries(F.collect_list(F.struct("hour", F.col("bikes") / F.col("capacity")))).alias("day"))
    shape = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.coalesce(
        F.try_element_at("day", h) - F.col("overall"), F.lit(0.0)))
    return stations.select("station_id", shape.alias("profile"))


def station_profile_groups(view: DataFrame, k: int = GROUPS, seed: int = 1) -> DataFrame:
    """``station_id, group_id``: k-means groups of the day profiles, run until the centres rest."""
    profiles = day_profiles(view).select("station_id", array_to_vector("profile").alias("features")).checkpoint()
    if profiles.isEmpty():
        return profiles.select("station_id", F.lit(0).alias("group_id"))
    model = KMeans(k=k, seed=seed, maxIter=300, tol=1e-9, predictionCol="group_id").fit(profiles)
    return model.transform(profiles).select("station_id", "group_id")

"""Every version of a station, with the time it was valid.

Exports list a station anew when its place or capacity changes.  The history
table keeps one listing per station and time of change.  A further export is
merged by the same rule that made the table, so exports may come late, overlap
or repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.operators.joins import checked_broadcast_join
from stationlake.operators.stations import located_listings

# A joined row holds all versions of a station.
MAX_BROADCAST_STATIONS = 500_000


def _one_per_change(listings: DataFrame) -> DataFrame:
    """Of several listings at one time, the smallest point counts, then the smallest capacity, null last."""
    best = F.min(F.struct("lat", "lon", F.col("capacity").isNull().alias("unknown"), "capacity")).alias("best")
    return listings.groupBy("station_id", "updated_at").agg(best).select("station_id", "updated_at", "best.lat", "best.lon", "best.capacity")


def merge_listings(history: DataFrame, export: DataFrame) -> DataFrame:
    """The history with the listings of one more export; the order of exports doesn't matter."""
    fresh = located_listings(export, "capacity", "updated_at").select(*history.columns)
    return _one_per_change(history.unionByName(fresh))


def station_versions(history: DataFrame) -> DataFrame:
    """``station_id, version, valid_from, valid_to, lat, lon, capacity`` of every version.

    The first version also covers all earlier time; the last one is valid until further notice.
    """
    order = Window.partitionBy("station_id").orderBy(F.asc_nulls_first("updated_at"))
    version = F.row_number().over(order)
    return history.select("station_id", version.alias("version"), F.when(version > 1, F.col("updated_at")).alias("valid_from"),
                          F.lead("updated_at").over(order).alias("valid_to"), "lat", "lon", "capacity")


def compare_capacity(versions: DataFrame, readings: DataFrame) -> DataFrame:
    """Add to each version its ``readings``, and how many of them have the ``same_capacity``.

    A reading meets the few versions of its station in one row and picks the
    one valid at its time, so readings are neither sorted nor multiplied.
    """
    listed = versions.groupBy("station_id").agg(F.sort_array(F.collect_list(F.struct("version", "valid_from", "capacity"))).alias("all"))
    met = checked_broadcast_join(readings.select("station_id", "ts_utc", F.col("capacity").alias("found")), listed, "station_id",
                                 "inner", max_rows=MAX_BROADCAST_STATIONS)
    valid = F.element_at(F.filter("all", lambda v: v["valid_from"].isNull() | (v["valid_from"] <= F.col("ts_utc"))), -1)
    counts = met.select("station_id", "found", valid.alias("valid")).groupBy("station_id", F.col("valid.version").alias("version")).agg(
        F.count("*").alias("readings"), F.count_if(F.col("found") == F.col("valid.capacity")).alias("same_capacity"))
    none = F.lit(0).cast("long")
    return versions.join(counts, ["station_id", "version"], "left").select(
        *versions.columns, F.coalesce("readings", none).alias("readings"), F.coalesce("same_capacity", none).alias("same_capacity"))

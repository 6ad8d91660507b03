"""What the live feed shows beyond stock levels: demand, silence and stranded riders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

POLL_SECONDS = 300
MAX_MISSED_POLLS = 12
WALKING_METRES = 500.0
EARTH_RADIUS_METRES = 6_371_000.0


def one_reading_per_poll(clean: DataFrame) -> DataFrame:
    """``station_id, ts_utc, bikes``: of several readings at one time, the greatest count."""
    return clean.groupBy("station_id", "ts_utc").agg(F.max("bikes").alias("bikes"))


def station_flows(clean: DataFrame) -> DataFrame:
    """Bikes ``taken`` from and ``returned`` to each station per ``hour``.

    A reading is compared with the station's reading before it, however long
    ago, and the change counts in the hour of the later one.  Readings are
    ordered within each day; only the first and last of a day meet those of
    other days, so no task holds a station's whole history.
    """
    polls = one_reading_per_poll(clean).withColumn("day", F.to_date("ts_utc"))
    in_day = Window.partitionBy("station_id", "day").orderBy("ts_utc")
    within = polls.select("station_id", "ts_utc", (F.col("bikes") - F.lag("bikes").over(in_day)).alias("change"))
    ends = polls.groupBy("station_id", "day").agg(
        F.min("ts_utc").alias("ts_utc"), F.min_by("bikes", "ts_utc").alias("opening"),
        F.max_by("bikes", "ts_utc").alias("closing"))
    by_day = Window.partitionBy("station_id").orderBy("day")
    between = ends.select("station_id", "ts_utc", (F.col("opening") - F.lag("closing").over(by_day)).alias("change"))
    changes = within.unionByName(between).where(F.col("change").isNotNull())
    return changes.groupBy("station_id", F.date_trunc("hour", "ts_utc").alias("hour")).agg(
        F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("taken"),
        F.sum(F.greatest(F.col("change"), F.lit(0))).alias("returned"))


def station_gaps(conformed: DataFrame, max_missed: int = MAX_MISSED_POLLS) -> DataFrame:
    """Stretches of more than ``max_missed`` polls without a reading of a station.

    ``last_seen`` and ``next_seen`` are the readings around the gap;
    ``next_seen`` is NULL while the station is still silent at the latest
    poll of any station.  Readings are reduced to one row per station and
    poll before they are ordered.
    """
    readings = conformed.where((F.col("station_id") > 0) & F.col("ts_utc").isNotNull())
    slot = F.floor(F.unix_seconds("ts_utc") / F.lit(POLL_SECONDS))
    polls = readings.groupBy("station_id", slot.alias("slot")).agg(
        F.min("ts_utc").alias("first_ts"), F.max("ts_utc").alias("last_ts"))
    latest = readings.select(F.max(slot)).scalar()
    order = Window.partitionBy("station_id").orderBy("slot")
    following = polls.select("station_id", "slot", F.col("last_ts").alias("last_seen"),
                             F.lead("slot").over(order).alias("next_slot"),
                             F.lead("first_ts").over(order).alias("next_seen"))
    missed = F.coalesce(F.col("next_slot") - 1, latest) - F.col("slot")
    return following.select("station_id", "last_seen", "next_seen", missed.alias("missed_polls")) \
        .where(F.col("missed_polls") > max_missed)


def _distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between points given in degrees."""
    a1, a2 = F.radians(lat1), F.radians(lat2)
    half = F.pow(F.sin((a2 - a1) / 2), 2) + F.cos(a1) * F.cos(a2) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_METRES * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def neighbours(dimension: DataFrame, metres: float = WALKING_METRES) -> DataFrame:
    """``station_id, neighbour_id, distance_m``: stations at most ``metres`` apart.

    Stations are placed in cubes of that size in space; two of them can only
    be neighbours in the same or adjoining cubes, so an equi-join on cubes
    finds all pairs, at any latitude.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    side = metres * 1.001
    cubes = dimension.where(~F.isnan("lat") & ~F.isnan("lon")).select("station_id", "lat", "lon", *[
        F.floor(c * EARTH_RADIUS_METRES / side).alias(name) for name, c in axes.items()])
    around = cubes.toDF("neighbour_id", "lat2", "lon2", *axes)
    for axis in axes:
        near = F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1))
        around = around.withColumn(axis, near)
    apart = _distance(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2"))
    return cubes.join(around, list(axes)).where(F.col("station_id") != F.col("neighbour_id")) \
        .select("station_id", "neighbour_id", apart.alias("distance_m")).where(F.col("distance_m") <= metres)


def uncovered_shortages(clean: DataFrame, dimension: DataFrame, metres: float = WALKING_METRES) -> DataFrame:
    """Readings without bikes per station, and how many no neighbour could cover.

    A shortage is covered when a station within ``metres`` has a reading with
    bikes at the same time.  Returns ``station_id, neighbours, shortages,
    uncovered`` for stations with a shortage.
    """
    polls = one_reading_per_poll(clean)
    near = neighbours(dimension, metres)
    empty = polls.where(F.col("bikes") == 0).select("station_id", "ts_utc")
    stocked = polls.where(F.col("bikes") > 0).select(F.col("station_id").alias("neighbour_id"), "ts_utc")
    covered = empty.join(near, "station_id").join(stocked, ["neighbour_id", "ts_utc"], "left_semi") \
        .select("station_id", "ts_utc").distinct().groupBy("station_id").agg(F.count("*").alias("covered"))
    counts = empty.groupBy("station_id").agg(F.count("*").alias("shortages"))
    degree = near.groupBy("station_id").agg(F.count("*").alias("neighbours"))
    return counts.join(degree, "station_id", "left").join(covered, "station_id", "left").select(
        "station_id", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), "shortages",
        (F.col("shortages") - F.coalesce("covered", F.lit(0))).alias("uncovered"))

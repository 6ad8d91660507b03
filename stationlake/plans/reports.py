"""Reports over the report view.

The report view is the curated readings of one status partition
(``OPEN`` by default) without the status column.  Every report is a
grouped aggregation that Spark combines map-side before the shuffle, so
a busy station or a busy hour never concentrates raw rows in one task;
top-k reports end in a bounded ``orderBy().limit()``.  Means and rates
are rounded half up to two decimals from exact integer sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.duck_sql import round_ratio, with_views
from stationlake.functions.rounding import mean_2dp, percent_2dp
from stationlake.operators.validate import CLEAN_HISTORY_SQL, CLEAN_REALTIME_SQL
from stationlake.schemas import CURATED_COLUMNS

VIEW_COLUMNS = [c for c in CURATED_COLUMNS if c != "status"]

# Station reports keep only stations with more readings than this.
MIN_OBSERVATIONS = 100


def report_view(curated: DataFrame, status: str | None = "OPEN") -> DataFrame:
    """Curated rows whose status equals ``status`` (``None``: the live feed), 10 columns."""
    cond = F.col("status").isNull() if status is None else (F.col("status") == status)
    return curated.where(cond).select(*VIEW_COLUMNS)


def test_query(view: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the view sorted on all columns (NULLs first)."""
    return view.orderBy(*[F.col(c).asc_nulls_first() for c in VIEW_COLUMNS]).limit(n)


def count_stations(view: DataFrame) -> DataFrame:
    """Exact number of distinct stations."""
    return view.agg(F.count_distinct("station_id").alias("nb_stations"))


def approx_count_stations(view: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct stations (relative error ``rsd``)."""
    return view.agg(F.approx_count_distinct("station_id", rsd).cast("long").alias("nb_stations"))


def top_stations(view: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with the most readings; ties by ascending id."""
    counts = view.groupBy("station_id").agg(F.count("*").alias("nb_records"))
    return counts.orderBy(F.desc("nb_records"), "station_id").limit(k)


def available_bikes_by_station(view: DataFrame) -> DataFrame:
    """Unrounded mean bikes of every station, highest first."""
    means = view.groupBy("station_id").agg(F.avg("bikes").alias("avg_bikes"))
    return means.orderBy(F.desc("avg_bikes"), "station_id")


def _means(*keys) -> list:
    return [mean_2dp(F.sum("bikes"), F.count("bikes")).alias("avg_bikes"),
            mean_2dp(F.sum("capacity"), F.count("capacity")).alias("avg_capacity")]


def average_bike(view: DataFrame, grain: str = "timestamp") -> DataFrame:
    """Rounded mean bikes and capacity per exact reading time, with its month.

    The ``year`` column holds the whole timestamp.  ``grain="month"``
    groups by calendar month instead (see :func:`average_bike_monthly`).
    """
    if grain == "month":
        return average_bike_monthly(view)
    grouped = view.groupBy(F.col("ts_utc").alias("year"), F.month("ts_utc").alias("month"))
    return grouped.agg(*_means()).orderBy("year", "month")


def average_bike_monthly(view: DataFrame) -> DataFrame:
    """Rounded mean bikes and capacity per calendar month."""
    grouped = view.groupBy(F.year("ts_utc").alias("year"), F.month("ts_utc").alias("month"))
    return grouped.agg(*_means()).orderBy("year", "month")


def filling(view: DataFrame) -> DataFrame:
    """Monthly occupancy: 100 * sum(bikes) / sum(capacity), a ratio of sums."""
    grouped = view.groupBy(F.year("ts_utc").alias("year"), F.month("ts_utc").alias("month"))
    rate = percent_2dp(F.sum("bikes"), F.sum("capacity")).alias("occupancy_rate")
    return grouped.agg(rate).orderBy("year", "month")


def _station_means(view: DataFrame) -> DataFrame:
    return view.groupBy("station_id").agg(
        mean_2dp(F.sum("bikes"), F.count("bikes")).alias("avg_bikes"),
        F.max("bikes").alias("max_bikes"),
        F.max("capacity").alias("capacity"))


def most_used_stations(view: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` stations with the highest rounded mean bikes, with peak bikes and capacity."""
    return _station_means(view).orderBy(F.desc("avg_bikes"), "station_id").limit(k) \
        .select("station_id", "avg_bikes", "max_bikes", "capacity")


def most_empty_stations(view: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` stations with the lowest rounded mean bikes, with capacity."""
    return _station_means(view).orderBy("avg_bikes", "station_id").limit(k) \
        .select("station_id", "avg_bikes", "capacity")


def _share_report(view: DataFrame, flag, name: str, k: int, min_obs: int) -> DataFrame:
    counts = view.groupBy("station_id").agg(
        F.count("*").alias("observations"), F.count_if(flag).alias(name))
    pct = percent_2dp(F.col(name), F.col("observations")).alias(f"pct_{name}")
    return (counts.where(F.col("observations") > min_obs)
            .select("station_id", "observations", name, pct)
            .orderBy(F.desc(f"pct_{name}"), "station_id").limit(k))


def almost_empty_stations(view: DataFrame, k: int = 20, min_obs: int = MIN_OBSERVATIONS) -> DataFrame:
    """Busy stations most often nearly empty (at most one bike)."""
    return _share_report(view, F.col("bikes") <= 1, "nearly_empty", k, min_obs)


def frequently_full_stations(view: DataFrame, k: int = 20, min_obs: int = MIN_OBSERVATIONS) -> DataFrame:
    """Busy stations most often nearly full (at most one free dock, per reading's capacity)."""
    return _share_report(view, F.col("bikes") >= F.col("capacity") - 1, "nearly_full", k, min_obs)


def daily_usage(view: DataFrame) -> DataFrame:
    """Typical day: rounded mean bikes, capacity and occupancy per UTC hour of day."""
    grouped = view.groupBy(F.hour("ts_utc").alias("hour"))
    rate = percent_2dp(F.sum("bikes"), F.sum("capacity")).alias("occupancy_rate")
    return grouped.agg(*_means(), rate).orderBy("hour")


def station_hourly_profile(view: DataFrame) -> DataFrame:
    """Per station and UTC hour of day: readings, mean bikes and occupancy, unrounded."""
    grouped = view.groupBy("station_id", F.hour("ts_utc").alias("hour"))
    return grouped.agg(
        F.count("*").alias("observations"),
        F.avg("bikes").alias("avg_bikes"),
        (F.lit(100.0) * F.sum("bikes").cast("double") / F.sum("capacity").cast("double"))
        .alias("occupancy_rate"))


def monthly_station_occupancy(view: DataFrame) -> DataFrame:
    """Per station and calendar month: readings and occupancy as a ratio of sums."""
    grouped = view.groupBy("station_id", F.year("ts_utc").alias("year"), F.month("ts_utc").alias("month"))
    return grouped.agg(F.count("*").alias("observations"),
                       percent_2dp(F.sum("bikes"), F.sum("capacity")).alias("occupancy_rate"))


def median_bikes_by_station(view: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median bikes per station (rank error at most ``1 / accuracy`` of its rows)."""
    return view.groupBy("station_id").agg(
        F.percentile_approx("bikes", 0.5, accuracy).cast("int").alias("median_bikes"))


# ---------------------------------------------------------------- DuckDB check SQL
# Each statement recomputes a report from the raw tables: the report view
# is clean history with status OPEN (or clean realtime for the live view).

_VIEW_SELECT = ", ".join(VIEW_COLUMNS)
_OPEN_VIEW = ("view", f"SELECT {_VIEW_SELECT} FROM ({CLEAN_HISTORY_SQL}) c WHERE status = 'OPEN'")
_LIVE_VIEW = ("view", f"SELECT {_VIEW_SELECT} FROM ({CLEAN_REALTIME_SQL}) c")


OPEN_VIEW_SQL = _OPEN_VIEW[1]


def _on_open(body: str) -> str:
    return with_views(body, _OPEN_VIEW)


_MEANS_SQL = (f"{round_ratio('sum(bikes)', 'count(bikes)')} AS avg_bikes, "
              f"{round_ratio('sum(capacity)', 'count(capacity)')} AS avg_capacity")
_RATE_SQL = f"{round_ratio('sum(bikes)', 'sum(capacity)', 100)} AS occupancy_rate"

TEST_QUERY_SQL = _on_open(
    "SELECT * FROM view ORDER BY " + ", ".join(f"{c} ASC NULLS FIRST" for c in VIEW_COLUMNS) + " LIMIT 5")

COUNT_STATIONS_SQL = _on_open("SELECT CAST(count(DISTINCT station_id) AS BIGINT) AS nb_stations FROM view")

TOP_STATIONS_SQL = _on_open("""SELECT station_id, CAST(count(*) AS BIGINT) AS nb_records FROM view
GROUP BY station_id ORDER BY nb_records DESC, station_id LIMIT 10""")

AVAILABLE_BIKES_BY_STATION_SQL = _on_open("""SELECT station_id, avg(bikes) AS avg_bikes FROM view
GROUP BY station_id ORDER BY avg_bikes DESC, station_id""")

AVERAGE_BIKE_SQL = _on_open(f"""SELECT ts_utc AS year, CAST(month(ts_utc) AS INTEGER) AS month, {_MEANS_SQL}
FROM view GROUP BY ts_utc ORDER BY year""")

AVERAGE_BIKE_MONTHLY_SQL = _on_open(f"""SELECT CAST(year(ts_utc) AS INTEGER) AS year,
  CAST(month(ts_utc) AS INTEGER) AS month, {_MEANS_SQL}
FROM view GROUP BY 1, 2 ORDER BY 1, 2""")

FILLING_SQL = _on_open(f"""SELECT CAST(year(ts_utc) AS INTEGER) AS year,
  CAST(month(ts_utc) AS INTEGER) AS month, {_RATE_SQL}
FROM view GROUP BY 1, 2 ORDER BY 1, 2""")

MOST_USED_STATIONS_SQL = _on_open(f"""SELECT station_id, {round_ratio('sum(bikes)', 'count(bikes)')} AS avg_bikes,
  max(bikes) AS max_bikes, max(capacity) AS capacity
FROM view GROUP BY station_id ORDER BY avg_bikes DESC, station_id LIMIT 20""")

MOST_EMPTY_STATIONS_SQL = _on_open(f"""SELECT station_id, {round_ratio('sum(bikes)', 'count(bikes)')} AS avg_bikes,
  max(capacity) AS capacity
FROM view GROUP BY station_id ORDER BY avg_bikes, station_id LIMIT 20""")


def _share_sql(flag: str, name: str) -> str:
    return _on_open(f"""SELECT station_id, observations, {name},
  {round_ratio(name, 'observations', 100)} AS pct_{name}
FROM (SELECT station_id, CAST(count(*) AS BIGINT) AS observations,
             CAST(count(*) FILTER (WHERE {flag}) AS BIGINT) AS {name}
      FROM view GROUP BY station_id) s
WHERE observations > 100
ORDER BY pct_{name} DESC, station_id LIMIT 20""")


ALMOST_EMPTY_STATIONS_SQL = _share_sql("bikes <= 1", "nearly_empty")
FREQUENTLY_FULL_STATIONS_SQL = _share_sql("bikes >= capacity - 1", "nearly_full")

_DAILY_USAGE_BODY = f"""SELECT CAST(hour(ts_utc) AS INTEGER) AS hour, {_MEANS_SQL}, {_RATE_SQL}
FROM view GROUP BY 1 ORDER BY 1"""
DAILY_USAGE_SQL = _on_open(_DAILY_USAGE_BODY)
DAILY_USAGE_REALTIME_SQL = with_views(_DAILY_USAGE_BODY, _LIVE_VIEW)

STATION_HOURLY_PROFILE_SQL = _on_open("""SELECT station_id, CAST(hour(ts_utc) AS INTEGER) AS hour,
  CAST(count(*) AS BIGINT) AS observations, avg(bikes) AS avg_bikes,
  100.0::DOUBLE * CAST(sum(bikes) AS DOUBLE) / CAST(sum(capacity) AS DOUBLE) AS occupancy_rate
FROM view GROUP BY 1, 2""")

MONTHLY_STATION_OCCUPANCY_SQL = _on_open(f"""SELECT station_id, CAST(year(ts_utc) AS INTEGER) AS year,
  CAST(month(ts_utc) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS observations, {_RATE_SQL}
FROM view GROUP BY 1, 2, 3""")

"""Data-quality profiles of the curated readings.

Each profile is one aggregation pass that always returns one row per
feed, even for a feed with no rows, so the profile can be compared from
run to run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.duck_sql import with_views
from stationlake.operators.validate import CLEAN_HISTORY_SQL, CLEAN_REALTIME_SQL, CURATED_ROWS_SQL

PROFILE_FEEDS = ("history", "realtime", "curated")


def feed_of_status() -> Column:
    """Feed label of a curated row: live readings carry a NULL status."""
    return F.when(F.col("status").isNull(), F.lit("realtime")).otherwise(F.lit("history"))


def _stack(wide: DataFrame, feeds, metrics) -> DataFrame:
    """Turn ``<feed>__<metric>`` columns of a one-row frame into one row per feed."""
    rows = ", ".join(
        f"'{feed}', " + ", ".join(f"`{feed}__{m}`" for m in metrics) for feed in feeds)
    return wide.selectExpr(f"stack({len(feeds)}, {rows}) as (feed, {', '.join(metrics)})")


def quality_profiles(labelled: DataFrame) -> DataFrame:
    """Profile rows labelled ``feed`` ('history' or 'realtime') and their union ('curated').

    rows, distinct non-NULL stations, NULL counts of bikes, capacity,
    lat and lon, and the time range.  A feed with no rows gives rows 0,
    stations 0 and NULL for the rest.  Rows are first combined per station,
    so that stations are counted without a copy of every row.
    """
    nulls = ["bikes", "capacity", "lat", "lon"]
    per_station, totals = [], []
    for feed in PROFILE_FEEDS:
        mine = F.lit(True) if feed == "curated" else (F.col("feed") == feed)

        def only(c: Column) -> Column:
            return F.when(mine, c)

        per_station += [
            F.count_if(mine).alias(f"{feed}__rows"),
            *[F.sum(only(F.col(c).isNull().cast("long"))).alias(f"{feed}__null_{c}") for c in nulls],
            F.min(only(F.col("ts_utc"))).alias(f"{feed}__min_ts"),
            F.max(only(F.col("ts_utc"))).alias(f"{feed}__max_ts"),
        ]
        seen = F.col("station_id").isNotNull() & (F.col(f"{feed}__rows") > 0)
        totals += [
            F.coalesce(F.sum(f"{feed}__rows"), F.lit(0)).alias(f"{feed}__rows"),
            F.count_if(seen).alias(f"{feed}__stations"),
            *[F.sum(f"{feed}__null_{c}").alias(f"{feed}__null_{c}") for c in nulls],
            F.min(f"{feed}__min_ts").alias(f"{feed}__min_ts"),
            F.max(f"{feed}__max_ts").alias(f"{feed}__max_ts"),
        ]
    metrics = ["rows", "stations", "null_bikes", "null_capacity", "null_lat", "null_lon",
               "min_ts", "max_ts"]
    return _stack(labelled.groupBy("station_id").agg(*per_station).agg(*totals), PROFILE_FEEDS, metrics)


def profile_clean_feeds(history: DataFrame, realtime: DataFrame) -> DataFrame:
    """Quality profiles of clean history, clean realtime and their union."""
    cols = ["station_id", "bikes", "capacity", "lat", "lon", "ts_utc"]
    labelled = history.select(F.lit("history").alias("feed"), *cols).unionByName(
        realtime.select(F.lit("realtime").alias("feed"), *cols))
    return quality_profiles(labelled)


def profile_curated(curated: DataFrame) -> DataFrame:
    """Quality profiles of a curated table, telling the feeds apart by status."""
    return quality_profiles(curated.withColumn("feed", feed_of_status()))


def duplicate_observations(curated: DataFrame) -> DataFrame:
    """Per feed: rows, distinct rows (all columns, NULLs equal), repeats, distinct readings.

    Three aggregation levels (whole row, then station and time, then
    feed); each level shuffles on a key that spreads a busy station over
    many tasks.  A feed with no rows gives zeros.
    """
    cols = curated.columns
    per_row = curated.withColumn("feed", feed_of_status()).groupBy("feed", *cols) \
        .agg(F.count("*").alias("n"))
    per_reading = per_row.groupBy("feed", "station_id", "ts_utc") \
        .agg(F.sum("n").alias("rows"), F.count("*").alias("distinct_rows"))
    aggs = []
    for feed in ("history", "realtime"):
        mine = F.col("feed") == feed
        aggs += [
            F.coalesce(F.sum(F.when(mine, F.col("rows"))), F.lit(0)).cast("long").alias(f"{feed}__rows"),
            F.coalesce(F.sum(F.when(mine, F.col("distinct_rows"))), F.lit(0)).cast("long")
            .alias(f"{feed}__distinct_rows"),
            F.count_if(mine).alias(f"{feed}__readings"),
        ]
    stacked = _stack(per_reading.agg(*aggs), ("history", "realtime"),
                     ["rows", "distinct_rows", "readings"])
    return stacked.select("feed", "rows", "distinct_rows",
                          (F.col("rows") - F.col("distinct_rows")).alias("repeated"), "readings")


def latest_station_state(curated: DataFrame) -> DataFrame:
    """The most recent reading of every station, from either feed.

    One pass: ``max`` of a struct led by ``ts_utc`` is a partial
    aggregate, so each task reduces its split to one row per station
    before the shuffle (a station holding a third of all rows still sends
    one row per task).  Spark evaluates it with a sort inside each task,
    which is bounded by the split size; a second scan to join back the
    latest time would cost more.  Ties on ``ts_utc`` resolve to the
    greatest remaining fields, which keeps reruns identical.
    """
    fields = ["ts_utc", "bikes", "capacity", "mechanical", "ebike", "status", "lat", "lon"]
    latest = curated.groupBy("station_id").agg(F.max(F.struct(*fields)).alias("r"))
    return latest.select("station_id", *[F.col(f"r.{f}").alias(f) for f in fields])


# ---------------------------------------------------------------- DuckDB check SQL

def _profile_sql(feed: str, source: str) -> str:
    return f"""SELECT '{feed}' AS feed, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT station_id) AS BIGINT) AS stations,
  CAST(sum(CASE WHEN bikes IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_bikes,
  CAST(sum(CASE WHEN capacity IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_capacity,
  CAST(sum(CASE WHEN lat IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_lat,
  CAST(sum(CASE WHEN lon IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_lon,
  min(ts_utc) AS min_ts, max(ts_utc) AS max_ts
FROM {source}"""


QUALITY_PROFILES_SQL = with_views(
    "\nUNION ALL\n".join([_profile_sql("history", "h"), _profile_sql("realtime", "r"),
                           _profile_sql("curated", "(SELECT * FROM h UNION ALL SELECT * FROM r)")]),
    ("h", CLEAN_HISTORY_SQL), ("r", CLEAN_REALTIME_SQL))

DUPLICATE_OBSERVATIONS_SQL = with_views(
    """SELECT f.feed,
  CAST(coalesce(a.rows, 0) AS BIGINT) AS rows,
  CAST(coalesce(b.distinct_rows, 0) AS BIGINT) AS distinct_rows,
  CAST(coalesce(a.rows, 0) - coalesce(b.distinct_rows, 0) AS BIGINT) AS repeated,
  CAST(coalesce(c.readings, 0) AS BIGINT) AS readings
FROM (VALUES ('history'), ('realtime')) f(feed)
LEFT JOIN (SELECT feed, count(*) AS rows FROM labelled GROUP BY feed) a USING (feed)
LEFT JOIN (SELECT feed, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM labelled) GROUP BY feed) b USING (feed)
LEFT JOIN (SELECT feed, count(*) AS readings FROM (SELECT DISTINCT feed, station_id, ts_utc FROM labelled)
           GROUP BY feed) c USING (feed)""",
    ("curated", CURATED_ROWS_SQL),
    ("labelled", "SELECT CASE WHEN status IS NULL THEN 'realtime' ELSE 'history' END AS feed, * FROM curated"))

LATEST_STATION_STATE_SQL = with_views(
    """SELECT station_id, ts_utc, bikes, capacity, mechanical, ebike, status, lat, lon FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts_utc DESC NULLS LAST,
    bikes DESC NULLS LAST, capacity DESC NULLS LAST, mechanical DESC NULLS LAST,
    ebike DESC NULLS LAST, status DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST) AS rk
  FROM curated) WHERE rk = 1""",
    ("curated", CURATED_ROWS_SQL))

"""Validation rules, the clean feeds and the quarantine audit.

A reading is kept only when every rule of its feed holds.  Rules use
three-valued logic: a NULL operand fails the rule.  The geofence rule
needs the station's coordinates, so validation joins the dimension; the
clean path joins only the stations inside the service area (an inner
join, which is the same as a left join followed by the box test), and
the audit path joins the whole dimension to say which rule failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.duck_sql import with_views
from stationlake.operators.conform import (CONFORMED_HISTORY_SQL, CONFORMED_REALTIME_SQL, history_columns,
                                           realtime_columns)
from stationlake.operators.joins import checked_broadcast_join
from stationlake.operators.stations import STATION_DIMENSION_SQL, in_service_area, located_dimension
from stationlake.session import materialize
from stationlake.schemas import CURATED_COLUMNS

HISTORY_STATUSES = ("OPEN", "CLOSED")


def identified() -> Column:
    return F.col("station_id").isNotNull() & (F.col("station_id") > 0) & F.col("ts_utc").isNotNull()


def geofenced() -> Column:
    return in_service_area(F.col("lat"), F.col("lon"))


def consistent_capacity() -> Column:
    return (F.col("capacity") > 0) & (F.col("bikes") >= 0) & (F.col("bikes") <= F.col("capacity"))


def known_status() -> Column:
    return F.col("status").isin(*HISTORY_STATUSES)


def consistent_bike_mix() -> Column:
    mech, ebike, cap = F.col("mechanical"), F.col("ebike"), F.col("capacity")
    return (mech.between(F.lit(0), cap) & ebike.between(F.lit(0), cap)
            & (F.try_add(mech, ebike) == F.col("bikes")))


def bin_not_after_poll() -> Column:
    return F.col("tbin_utc").isNull() | (F.col("tbin_utc") <= F.col("ts_utc"))


# Ordered rules of each feed: the audit reports the first one a row fails.
HISTORY_RULES = [("identified", identified), ("geofence", geofenced),
                 ("capacity", consistent_capacity), ("status", known_status)]
REALTIME_RULES = [("identified", identified), ("geofence", geofenced),
                  ("capacity", consistent_capacity), ("bike_mix", consistent_bike_mix),
                  ("time_bin", bin_not_after_poll)]


def _all_hold(rules) -> Column:
    cond = None
    for _, rule in rules:
        cond = rule() if cond is None else cond & rule()
    return cond


def _clean(conformed: DataFrame, dimension: DataFrame, rules) -> DataFrame:
    # Rules that need no coordinates run before the join, so they reach the scan.
    local = [r for r in rules if r[0] != "geofence"]
    prefiltered = conformed.where(_all_hold(local))
    joined = checked_broadcast_join(prefiltered, located_dimension(dimension), "station_id", "inner")
    return joined.select(*CURATED_COLUMNS)


def clean_history(conformed_history: DataFrame, dimension: DataFrame) -> DataFrame:
    """Identified, located, consistent OPEN or CLOSED history readings; repeats kept."""
    return _clean(conformed_history, dimension, HISTORY_RULES)


def clean_realtime(conformed_realtime: DataFrame, dimension: DataFrame) -> DataFrame:
    """Identified, located, consistent realtime readings with a valid bike mix and time bin."""
    return _clean(conformed_realtime, dimension, REALTIME_RULES)


def first_failed_rule(rules) -> Column:
    """Name of the first rule the row fails, or ``kept``."""
    expr = None
    for name, rule in rules:
        failed = ~F.coalesce(rule(), F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr.otherwise(F.lit("kept"))


def rejected_rows_by_rule(conformed_history: DataFrame, conformed_realtime: DataFrame,
                          dimension: DataFrame) -> DataFrame:
    """Rows of each feed counted by the first validation rule they fail (or ``kept``)."""
    dimension = materialize(dimension)
    dim_rows = dimension.count()

    def audit(conformed: DataFrame, feed: str, rules) -> DataFrame:
        joined = checked_broadcast_join(conformed, dimension, "station_id", "left", dim_rows=dim_rows)
        return joined.select(F.lit(feed).alias("feed"), first_failed_rule(rules).alias("rule"))

    both = audit(conformed_history, "history", HISTORY_RULES).unionByName(
        audit(conformed_realtime, "realtime", REALTIME_RULES))
    return both.groupBy("feed", "rule").agg(F.count("*").alias("rows"))


def rejected_rows(raw_history: DataFrame, raw_realtime: DataFrame, dimension: DataFrame) -> DataFrame:
    """Every raw row that validation drops, with its ``feed`` and the first ``rule`` it fails.

    Raw values are untouched, but for station ids, which are text in both
    feeds; columns that a feed lacks are NULL.
    """
    dimension = materialize(dimension)
    dim_rows = dimension.count()

    def failed(raw: DataFrame, feed: str, columns: list[Column], rules) -> DataFrame:
        conformed = raw.select(F.struct("*").alias("raw"), *columns)
        joined = checked_broadcast_join(conformed, dimension, "station_id", "left", dim_rows=dim_rows)
        rejected = joined.select(F.lit(feed).alias("feed"), first_failed_rule(rules).alias("rule"), "raw.*")
        return rejected.where(F.col("rule") != "kept").select(
            "feed", "rule", F.col("station_id").cast("string").alias("station_id"),
            *[c for c in raw.columns if c != "station_id"])

    return failed(raw_history, "history", history_columns(), HISTORY_RULES).unionByName(
        failed(raw_realtime, "realtime", realtime_columns(), REALTIME_RULES), allowMissingColumns=True)


def unknown_station_ids(conformed_history: DataFrame, conformed_realtime: DataFrame,
                        dimension: DataFrame) -> DataFrame:
    """Ids used by readings but absent from the dimension, with the readings each feed loses."""
    dim_ids = materialize(dimension.select("station_id"))
    dim_rows = dim_ids.count()

    def lost(conformed: DataFrame, feed: str) -> DataFrame:
        readings = conformed.where(F.col("station_id") > 0).groupBy("station_id").agg(F.count("*").alias("readings"))
        missing = checked_broadcast_join(readings, dim_ids, "station_id", "left_anti", dim_rows=dim_rows)
        return missing.select(F.lit(feed).alias("feed"), "station_id", "readings")

    return lost(conformed_history, "history").unionByName(lost(conformed_realtime, "realtime"))


# ---------------------------------------------------------------- DuckDB check SQL


_SQL_RULES = {
    "identified": "station_id IS NOT NULL AND station_id > 0 AND ts_utc IS NOT NULL",
    "geofence": "lat BETWEEN 48.0 AND 49.0 AND lon BETWEEN 1.5 AND 3.0 AND NOT isnan(lat) AND NOT isnan(lon)",
    "capacity": "capacity > 0 AND bikes >= 0 AND bikes <= capacity",
    "status": "status IN ('OPEN', 'CLOSED')",
    "bike_mix": ("mechanical BETWEEN 0 AND capacity AND ebike BETWEEN 0 AND capacity "
                 "AND CAST(mechanical AS BIGINT) + ebike = bikes"),
    "time_bin": "tbin_utc IS NULL OR tbin_utc <= ts_utc",
}
_SQL_HISTORY_RULES = ["identified", "geofence", "capacity", "status"]
_SQL_REALTIME_RULES = ["identified", "geofence", "capacity", "bike_mix", "time_bin"]

_CURATED_SELECT = ("station_id, capacity, bikes, mechanical, ebike, available_stands, "
                   "lat, lon, ts_utc, tbin_utc, status")


def _sql_joined(conformed_sql: str) -> str:
    return with_views("SELECT c.*, d.lat, d.lon FROM conformed c LEFT JOIN dim d USING (station_id)",
                      ("conformed", conformed_sql), ("dim", STATION_DIMENSION_SQL))


def _sql_clean(conformed_sql: str, rules) -> str:
    cond = " AND ".join(f"({_SQL_RULES[r]})" for r in rules)
    return f"SELECT {_CURATED_SELECT} FROM ({_sql_joined(conformed_sql)}) j WHERE {cond}"


def _sql_first_failed(rules) -> str:
    whens = " ".join(f"WHEN NOT coalesce(({_SQL_RULES[r]}), false) THEN '{r}'" for r in rules)
    return f"CASE {whens} ELSE 'kept' END"


CLEAN_HISTORY_SQL = _sql_clean(CONFORMED_HISTORY_SQL, _SQL_HISTORY_RULES)
CLEAN_REALTIME_SQL = _sql_clean(CONFORMED_REALTIME_SQL, _SQL_REALTIME_RULES)
CURATED_ROWS_SQL = f"({CLEAN_HISTORY_SQL})\nUNION ALL\n({CLEAN_REALTIME_SQL})"

REJECTED_ROWS_BY_RULE_SQL = f"""SELECT feed, rule, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT 'history' AS feed, {_sql_first_failed(_SQL_HISTORY_RULES)} AS rule
  FROM ({_sql_joined(CONFORMED_HISTORY_SQL)}) h
  UNION ALL
  SELECT 'realtime' AS feed, {_sql_first_failed(_SQL_REALTIME_RULES)} AS rule
  FROM ({_sql_joined(CONFORMED_REALTIME_SQL)}) r
) GROUP BY feed, rule"""

UNKNOWN_STATION_IDS_SQL = with_views(
    """SELECT feed, station_id, CAST(count(*) AS BIGINT) AS readings FROM (
  SELECT 'history' AS feed, station_id FROM ch UNION ALL SELECT 'realtime', station_id FROM cr) u
WHERE station_id > 0 AND station_id NOT IN (SELECT station_id FROM dim)
GROUP BY feed, station_id""",
    ("ch", CONFORMED_HISTORY_SQL), ("cr", CONFORMED_REALTIME_SQL), ("dim", STATION_DIMENSION_SQL))

"""Conform raw history and raw realtime rows to the curated columns.

Both steps are a single projection: types are narrowed safely (values
that do not fit or cannot be read become NULL, nothing raises), and the
columns the feed lacks are typed NULLs.  No row is dropped here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.duck_sql import int_text, narrow_int, utc
from stationlake.functions.parsing import long_to_int, parse_poll_time, text_to_long


def normalize_status(c):
    """Status text with surrounding spaces removed and upper-cased (tabs are kept)."""
    return F.upper(F.trim(c))


def history_columns() -> list[Column]:
    """Curated columns (without coordinates) of a raw history row, status normalised."""
    return [
        F.col("station_id").cast("bigint").alias("station_id"),
        long_to_int(F.col("bike_stands")).alias("capacity"),
        long_to_int(F.col("available_bikes")).alias("bikes"),
        F.lit(None).cast("int").alias("mechanical"),
        F.lit(None).cast("int").alias("ebike"),
        long_to_int(F.col("available_bike_stands")).alias("available_stands"),
        F.col("last_update").cast("timestamp").alias("ts_utc"),
        F.lit(None).cast("timestamp").alias("tbin_utc"),
        normalize_status(F.col("status")).alias("status"),
    ]


def realtime_columns() -> list[Column]:
    """Curated columns of a raw realtime row: ids, counts and times parsed, free docks derived."""
    capacity = long_to_int(F.col("capacity"))
    bikes = long_to_int(F.col("bikes"))
    return [
        text_to_long(F.col("station_id")).alias("station_id"),
        capacity.alias("capacity"),
        bikes.alias("bikes"),
        long_to_int(F.col("mechanical")).alias("mechanical"),
        long_to_int(F.col("ebike")).alias("ebike"),
        F.try_subtract(capacity, bikes).alias("available_stands"),
        parse_poll_time(F.col("ts_utc")).alias("ts_utc"),
        parse_poll_time(F.col("tbin_utc")).alias("tbin_utc"),
        F.lit(None).cast("string").alias("status"),
    ]


def conform_history(raw_history: DataFrame) -> DataFrame:
    """Raw history rows as curated columns (without coordinates)."""
    return raw_history.select(*history_columns())


def conform_realtime(raw_realtime: DataFrame) -> DataFrame:
    """Raw realtime rows as curated columns (without coordinates)."""
    return raw_realtime.select(*realtime_columns())


# ---------------------------------------------------------------- DuckDB check SQL


_POLL_FORMATS = "['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']"

CONFORMED_HISTORY_SQL = f"""SELECT CAST(station_id AS BIGINT) AS station_id,
  {narrow_int('bike_stands')} AS capacity,
  {narrow_int('available_bikes')} AS bikes,
  CAST(NULL AS INTEGER) AS mechanical,
  CAST(NULL AS INTEGER) AS ebike,
  {narrow_int('available_bike_stands')} AS available_stands,
  {utc('last_update')} AS ts_utc,
  CAST(NULL AS TIMESTAMP) AS tbin_utc,
  upper(trim(status, ' ')) AS status
FROM landed_history"""

CONFORMED_REALTIME_SQL = f"""SELECT {int_text('station_id')} AS station_id,
  {narrow_int('capacity')} AS capacity,
  {narrow_int('bikes')} AS bikes,
  {narrow_int('mechanical')} AS mechanical,
  {narrow_int('ebike')} AS ebike,
  {narrow_int(f"CAST({narrow_int('capacity')} AS BIGINT) - CAST({narrow_int('bikes')} AS BIGINT)")} AS available_stands,
  try_strptime(ts_utc, {_POLL_FORMATS}) AS ts_utc,
  try_strptime(tbin_utc, {_POLL_FORMATS}) AS tbin_utc,
  CAST(NULL AS VARCHAR) AS status
FROM realtime_landed"""

"""Declared schemas of every dataset the lake reads or writes.

Reads always pass a schema: a folder with no files then reads as an empty
table instead of failing schema inference, and a column that is NULL in
every file keeps its type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS, B = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                     T.TimestampType(), T.BinaryType())


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Station export as published, landed unchanged in the raw station zone.
STATION_EXPORT = struct(("stationcode", S), ("name", S), ("capacity", L), ("coordonnees_geo", B),
                        ("commune", S), ("is_installed", S), ("updated_at", TS))

# Name of the complete copy in a zone that lands a dataset once.
LANDED_COPY = struct(("copy", S))

# Versions of a table that is replaced as a whole, each with the copy that holds it.
TABLE_VERSION = struct(("version", L), ("copy", S))

# Listings of stations, one per time of change.
STATION_LISTING = struct(("station_id", L), ("updated_at", TS), ("lat", D), ("lon", D), ("capacity", L))

# One coordinate pair per station id.
STATION_DIMENSION = struct(("station_id", L), ("lat", D), ("lon", D))

# Raw history: archive objects flattened to typed rows, partitioned by archive_date.
RAW_HISTORY = struct(("status", S), ("contract_name", S), ("download_date", TS), ("bike_stands", L),
                     ("station_id", L), ("last_update", TS), ("available_bike_stands", L),
                     ("available_bikes", L), ("archive_date", S))

# Raw realtime: decoded topic events as the consumer lands them.
RAW_REALTIME = struct(("ts_utc", S), ("tbin_utc", S), ("station_id", S), ("bikes", L),
                      ("capacity", L), ("mechanical", L), ("ebike", L))

# Curated readings; status is the partition column (NULL for the live feed).
CURATED_COLUMNS = ["station_id", "capacity", "bikes", "mechanical", "ebike", "available_stands",
                   "lat", "lon", "ts_utc", "tbin_utc", "status"]
CURATED = struct(("station_id", L), ("capacity", I), ("bikes", I), ("mechanical", I), ("ebike", I),
                 ("available_stands", I), ("lat", D), ("lon", D), ("ts_utc", TS), ("tbin_utc", TS),
                 ("status", S))
CONFORMED_COLUMNS = [c for c in CURATED_COLUMNS if c not in ("lat", "lon")]

# Records of the station-status topic, laid out as Spark's Kafka source returns them.
TOPIC_RECORD = struct(("key", B), ("value", B), ("topic", S), ("partition", I), ("offset", L),
                      ("timestamp", TS), ("timestampType", I))

# A station event as the producer publishes it (14 keys).
EVENT_COLUMNS = ["ts_utc", "tbin_utc", "station_id", "bikes", "capacity", "mechanical", "ebike",
                 "status", "lat", "lon", "name", "temp_C", "precip_mm", "wind_mps"]
EVENT = struct(("ts_utc", S), ("tbin_utc", S), ("station_id", L), ("bikes", L), ("capacity", L),
               ("mechanical", L), ("ebike", L), ("status", S), ("lat", D), ("lon", D), ("name", S),
               ("temp_C", D), ("precip_mm", D), ("wind_mps", D))

# Landed pages of the station API.
API_PAGE = struct(("page_id", L), ("polled_at", TS), ("page_offset", L), ("http_status", I), ("body", S))

# List of history archives: label and file path relative to the archive root.
ARCHIVE_MANIFEST = struct(("archive_date", S), ("path", S))

# Text lines of archive files, numbered from 0 within each file.
ARCHIVE_LINE = struct(("path", S), ("line_no", L), ("line", S))

# Data-quality profile of one feed.
QUALITY_PROFILE = struct(("feed", S), ("rows", L), ("stations", L), ("null_bikes", L),
                         ("null_capacity", L), ("null_lat", L), ("null_lon", L),
                         ("min_ts", TS), ("max_ts", TS))

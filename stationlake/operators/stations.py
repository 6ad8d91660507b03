"""The station dimension: one coordinate pair per integer station id.

The station export lists each station with its code as text and its
position as a WKB point.  Codes may carry spaces, leading zeros or
suffixes, and a few stations are listed more than once with slightly
moved points.  The dimension keeps, per integer id, the smallest
(lat, lon) pair so that the choice is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.duck_sql import int_text, le_double, with_views
from stationlake.functions.parsing import text_to_long
from stationlake.functions.wkb import LAT_OFFSET, LON_OFFSET, bits_to_double, le_bits_at

# Service area: readings of stations outside it are rejected.
LAT_RANGE = (48.0, 49.0)
LON_RANGE = (1.5, 3.0)


def in_service_area(lat: Column, lon: Column, lat_range=LAT_RANGE, lon_range=LON_RANGE) -> Column:
    """Bounds-inclusive box test; NULL gives NULL, NaN and infinities fail."""
    return lat.between(*lat_range) & lon.between(*lon_range)


def decode_station_coordinates(export: DataFrame, *carried: str) -> DataFrame:
    """``stationcode, lon, lat`` for every export row, decoded from the WKB point, and any ``carried`` columns."""
    geo = F.col("coordonnees_geo")
    # Two projections: the byte-swapped bit patterns first, then the doubles,
    # so each pattern is computed once per row and not once per use.
    bits = export.select("stationcode", le_bits_at(geo, LON_OFFSET).alias("lon_bits"),
                         le_bits_at(geo, LAT_OFFSET).alias("lat_bits"), *carried)
    return bits.select("stationcode", bits_to_double(F.col("lon_bits")).alias("lon"),
                       bits_to_double(F.col("lat_bits")).alias("lat"), *carried)


def located_listings(export: DataFrame, *carried: str) -> DataFrame:
    """Export rows with an integer id and both coordinates present: ``station_id, lat, lon`` and ``carried`` columns."""
    decoded = decode_station_coordinates(export, *carried)
    # Only spaces may surround a code; other white space makes it another text.
    code = F.when(~F.col("stationcode").rlike(r"[\t-\r]"), F.col("stationcode"))
    return (decoded
            .select(text_to_long(code).alias("station_id"), "lat", "lon", *carried)
            .where(F.col("station_id").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()))


def prepare_stations(export: DataFrame) -> DataFrame:
    """The dimension ``station_id, lat, lon``: smallest (lat, lon) per id, NaN above numbers.

    No geofence is applied here; validation does that.
    """
    kept = (located_listings(export)
            .groupBy("station_id")
            .agg(F.min(F.struct("lat", "lon")).alias("p")))
    return kept.select("station_id", F.col("p.lat").alias("lat"), F.col("p.lon").alias("lon"))


def station_code_conflicts(export: DataFrame) -> DataFrame:
    """Ids listed with at least two distinct points, and the pair the dimension keeps.

    Two-level aggregation: first per (id, point), then per id, so no id's
    listings are ever gathered into one list.
    """
    per_point = located_listings(export).groupBy("station_id", "lat", "lon").agg(F.count("*").alias("n"))
    return (per_point.groupBy("station_id")
            .agg(F.sum("n").alias("listings"), F.count("*").alias("pairs"),
                 F.min(F.struct("lat", "lon")).alias("p"))
            .where(F.col("pairs") >= 2)
            .select("station_id", "listings", "pairs",
                    F.col("p.lat").alias("kept_lat"), F.col("p.lon").alias("kept_lon")))


def stations_outside_geofence(dimension: DataFrame) -> DataFrame:
    """Dimension rows whose kept point falls outside the service area."""
    inside = F.coalesce(in_service_area(F.col("lat"), F.col("lon")), F.lit(False))
    return dimension.where(~inside).select("station_id", "lat", "lon")


def located_dimension(dimension: DataFrame) -> DataFrame:
    """Dimension rows inside the service area: the only ones a reading can join."""
    return dimension.where(in_service_area(F.col("lat"), F.col("lon")))


# ---------------------------------------------------------------- DuckDB check SQL
# The same results computed by DuckDB over the raw tables; tests compare the two.


STATION_COORDINATES_SQL = f"""SELECT stationcode,
  {le_double('coordonnees_geo', 6)} AS lon,
  {le_double('coordonnees_geo', 14)} AS lat
FROM station_sites"""

LOCATED_STATION_CODES_SQL = with_views(
    f"""SELECT {int_text('stationcode')} AS station_id, lat, lon FROM coords
WHERE {int_text('stationcode')} IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL""",
    ("coords", STATION_COORDINATES_SQL))

STATION_DIMENSION_SQL = with_views(
    """SELECT station_id, lat, lon FROM (
  SELECT station_id, lat, lon,
         row_number() OVER (PARTITION BY station_id ORDER BY lat, lon) AS rk
  FROM located) WHERE rk = 1""",
    ("located", LOCATED_STATION_CODES_SQL))

STATION_CODE_CONFLICTS_SQL = with_views(
    """SELECT g.station_id, g.listings, g.pairs, d.lat AS kept_lat, d.lon AS kept_lon
FROM (SELECT station_id, CAST(count(*) AS BIGINT) AS listings,
             CAST(count(DISTINCT (lat, lon)) AS BIGINT) AS pairs
      FROM located GROUP BY station_id) g
JOIN dim d USING (station_id)
WHERE g.pairs >= 2""",
    ("located", LOCATED_STATION_CODES_SQL), ("dim", STATION_DIMENSION_SQL))

STATIONS_OUTSIDE_GEOFENCE_SQL = with_views(
    """SELECT station_id, lat, lon FROM dim
WHERE NOT coalesce(lat BETWEEN 48.0 AND 49.0 AND lon BETWEEN 1.5 AND 3.0
                   AND NOT isnan(lat) AND NOT isnan(lon), false)""",
    ("dim", STATION_DIMENSION_SQL))

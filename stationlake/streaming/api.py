"""Station API pages: flatten landed pages, group them into polls, shape events.

A poll pages through every station, 100 records per page, starting at
offset 0 and ending with a page whose ``results`` is empty or absent.
Pages are landed as rows (``page_id, polled_at, page_offset,
http_status, body``).  Each page belongs to the latest offset-0 page at or
before it; a poll uses its pages in offset order up to, not including,
the first failed, unparsable or empty page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from stationlake.functions.parsing import five_minute_floor, format_poll_time, is_one_json_value, text_to_long
from stationlake.operators.joins import checked_broadcast_join
from stationlake.schemas import EVENT_COLUMNS
from stationlake.session import materialize

# Fields of one API record; counts are read as text so quoted numbers survive.
API_RECORD = T.StructType([
    T.StructField("stationcode", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("capacity", T.StringType()), T.StructField("numbikesavailable", T.StringType()),
    T.StructField("mechanical", T.StringType()), T.StructField("ebike", T.StringType()),
    T.StructField("is_renting", T.StringType()),
    T.StructField("coordonnees_geo", T.StructType([T.StructField("lat", T.DoubleType()),
                                                   T.StructField("lon", T.DoubleType())])),
])
API_BODY = T.StructType([T.StructField("results", T.ArrayType(API_RECORD))])

COUNT_FIELDS = ["capacity", "numbikesavailable", "mechanical", "ebike"]


def page_results(body: Column) -> Column:
    """The records of a page body; NULL when the body is not a JSON object."""
    is_object = is_one_json_value(body) & F.json_object_keys(body).isNotNull()
    return F.when(is_object, F.from_json(body, API_BODY)["results"])


def page_records(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record of every parsable page: ``page_id, pos, r`` plus ``keep`` columns."""
    keep = keep or []
    return pages.select("page_id", *keep, F.posexplode(page_results(F.col("body"))).alias("pos", "r")) \
        .withColumn("pos", F.col("pos").cast("int"))


def flatten_api_pages(pages: DataFrame) -> DataFrame:
    """Typed station records of landed pages (counts as BIGINT, NULL when unreadable)."""
    recs = page_records(pages)
    return recs.select(
        "page_id", "pos", F.col("r.stationcode").alias("stationcode"), F.col("r.name").alias("name"),
        *[text_to_long(F.col(f"r.{c}")).alias(c) for c in COUNT_FIELDS],
        F.col("r.is_renting").alias("is_renting"),
        F.col("r.coordonnees_geo.lat").alias("lat"), F.col("r.coordonnees_geo.lon").alias("lon"))


def assign_polls(pages: DataFrame, bucket: str = "hour") -> DataFrame:
    """Add ``poll_start``: the polled_at of the latest offset-0 page at or before each page.

    Pages are windowed per time bucket (so no single task sees the whole
    history); a page that precedes the first poll start of its bucket
    takes the latest start of an earlier bucket from a one-row-per-bucket
    table.  Pages before any poll start get NULL.
    """
    start = F.when(F.col("page_offset") == 0, F.col("polled_at"))
    marked = pages.withColumn("_bucket", F.date_trunc(bucket, "polled_at")).withColumn("_start", start)
    w = Window.partitionBy("_bucket").orderBy("polled_at", "page_offset") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_bucket = marked.withColumn("_in_bucket", F.last("_start", ignorenulls=True).over(w))
    per_bucket = marked.groupBy("_bucket").agg(F.max("_start").alias("_last"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_bucket", F.max("_last").over(before).alias("_carry"))
    joined = checked_broadcast_join(in_bucket, carry, "_bucket", "left")
    return joined.withColumn("poll_start", F.coalesce("_in_bucket", "_carry")) \
        .drop("_bucket", "_start", "_in_bucket", "_carry")


def usable_pages(pages: DataFrame) -> DataFrame:
    """Pages of each poll before its first failed, unparsable or empty page.

    Polls are worked out on narrow rows; page bodies only meet the result by
    ``page_id``.
    """
    results = page_results(F.col("body"))
    unusable = (F.col("http_status") != 200) | results.isNull() | (F.size(results) == 0)
    narrow = materialize(pages.select("page_id", "polled_at", "page_offset", unusable.alias("_bad")))
    polled = assign_polls(narrow).where(F.col("poll_start").isNotNull())
    bad = F.col("_bad")
    w = Window.partitionBy("poll_start")
    first_bad = F.min(F.when(bad, F.col("page_offset"))).over(w)
    kept = polled.withColumn("_first_bad", first_bad) \
        .where(F.col("_first_bad").isNull() | (F.col("page_offset") < F.col("_first_bad"))) \
        .select("page_id", "poll_start")
    return checked_broadcast_join(pages, kept, "page_id", "inner")


def _count_or_zero(text: Column) -> Column:
    """Absent or null gives 0; integer text gives its value; other text gives NULL."""
    return F.when(text.isNull(), F.lit(0).cast("bigint")).otherwise(text_to_long(text))


def shape_station_events(pages: DataFrame) -> DataFrame:
    """14-field station events, every record of a poll stamped with the poll time and its bin."""
    recs = page_records(usable_pages(pages), keep=["poll_start"])
    stamp = F.date_trunc("second", F.col("poll_start"))
    lat, lon = F.col("r.coordonnees_geo.lat"), F.col("r.coordonnees_geo.lon")
    return recs.select(
        format_poll_time(stamp).alias("ts_utc"),
        format_poll_time(five_minute_floor(stamp)).alias("tbin_utc"),
        _count_or_zero(F.col("r.stationcode")).alias("station_id"),
        _count_or_zero(F.col("r.numbikesavailable")).alias("bikes"),
        _count_or_zero(F.col("r.capacity")).alias("capacity"),
        _count_or_zero(F.col("r.mechanical")).alias("mechanical"),
        _count_or_zero(F.col("r.ebike")).alias("ebike"),
        F.when(F.col("r.is_renting") == "OUI", F.lit("OPERATIVE")).otherwise(F.lit("CLOSED")).alias("status"),
        F.when(lat != 0, lat).alias("lat"),
        F.when(lon != 0, lon).alias("lon"),
        F.col("r.name").alias("name"),
        *[F.lit(None).cast("double").alias(c) for c in ("temp_C", "precip_mm", "wind_mps")],
    ).select(*EVENT_COLUMNS)

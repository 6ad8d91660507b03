"""History archives: text lines holding JSON arrays of station objects.

Each line of an archive file is one download: a JSON array of station
objects.  Numbers are sometimes quoted, keys sometimes absent, and some
lines are cut off.  Elements are parsed with every field as text (a
quoted number and a bare number read the same), then cast safely, so a
bad value gives NULL without losing the row.  A line counts as parsed
only when the whole line is a JSON array whose elements are all objects;
an empty array is a parsed line with no objects.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from stationlake.functions.parsing import is_one_json_value, text_to_long
from stationlake.operators.joins import checked_broadcast_join

# Keys of a station object in an archive line.
ARCHIVE_OBJECT_KEYS = ["number", "contract_name", "status", "bike_stands", "available_bike_stands",
                       "available_bikes", "last_update", "download_date"]
STATION_OBJECTS = T.ArrayType(T.StructType([T.StructField(k, T.StringType()) for k in ARCHIVE_OBJECT_KEYS]))

# Largest epochs that a microsecond timestamp can hold; beyond them a value is unreadable.
_MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000
_MAX_EPOCH_MILLIS = (2**63 - 1) // 1000


def parse_line(line: Column) -> tuple[Column, Column]:
    """``(parsed, objects)`` for a line: whether it is an array of objects, and the objects."""
    objects = F.from_json(line, STATION_OBJECTS)
    is_array = is_one_json_value(line) & F.json_array_length(line).isNotNull()
    parsed = is_array & objects.isNotNull() & ~F.exists(objects, lambda o: o.isNull())
    return F.coalesce(parsed, F.lit(False)), F.when(parsed, objects)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, parsed, objects`` for lines ``path, line_no, line``."""
    parsed, objects = parse_line(F.col("line"))
    return lines.select("path", "line_no", parsed.alias("parsed"), objects.alias("objects"))


def line_summary(lines: DataFrame) -> DataFrame:
    """``path, line_no, parsed, n_objects`` (NULL when the line did not parse)."""
    return parsed_lines(lines).select("path", "line_no", "parsed",
                                      F.size("objects").cast("int").alias("n_objects")) \
        .withColumn("n_objects", F.when(F.col("parsed"), F.col("n_objects")))


def explode_snapshots(lines: DataFrame) -> DataFrame:
    """One row per object of every parsed line: ``path, line_no, pos, number_text``."""
    return parsed_lines(lines).select("path", "line_no", F.posexplode("objects").alias("pos", "o")) \
        .select("path", "line_no", F.col("pos").cast("int").alias("pos"),
                F.col("o.number").alias("number_text"))


def _epoch(c: Column, bound: int, to_ts) -> Column:
    v = text_to_long(c)
    return F.when(v.between(-bound, bound), to_ts(v))


def normalize_objects(objects: DataFrame) -> DataFrame:
    """Station objects (column ``o``) as typed raw history columns (without archive_date)."""
    return objects.select(
        F.col("o.status").alias("status"),
        F.col("o.contract_name").alias("contract_name"),
        _epoch(F.col("o.download_date"), _MAX_EPOCH_SECONDS, F.timestamp_seconds).alias("download_date"),
        text_to_long(F.col("o.bike_stands")).alias("bike_stands"),
        text_to_long(F.col("o.number")).alias("station_id"),
        _epoch(F.col("o.last_update"), _MAX_EPOCH_MILLIS, F.timestamp_millis).alias("last_update"),
        text_to_long(F.col("o.available_bike_stands")).alias("available_bike_stands"),
        text_to_long(F.col("o.available_bikes")).alias("available_bikes"),
        *[c for c in objects.columns if c != "o"],
    )


def archive_dates(manifest: DataFrame) -> DataFrame:
    """One archive date per manifest path (the smallest, should a path be listed twice)."""
    return manifest.groupBy("path").agg(F.min("archive_date").alias("archive_date"))


def normalize_archive(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Typed raw history rows from every parsed line, labelled with the path's archive date."""
    objects = parsed_lines(lines).select("path", F.explode("objects").alias("o"))
    labelled = checked_broadcast_join(objects, archive_dates(manifest), "path", "left")
    return normalize_objects(labelled).drop("path")


def pending_archives(manifest: DataFrame, landed_dates: DataFrame) -> DataFrame:
    """Distinct manifest entries whose archive date has no landed raw history (text compare)."""
    entries = manifest.select("archive_date", "path").distinct()
    return checked_broadcast_join(entries, landed_dates.select("archive_date").distinct(),
                                  "archive_date", "left_anti")


_STORE = r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?"


def relative_path(file_uri: Column, root: str) -> Column:
    """``file_uri`` relative to ``root``, comparing paths without their scheme and host.

    Spark lists ``/data/x`` as ``hdfs://host:port/data/x``, so a root may be
    given either way.
    """
    below = re.sub(_STORE, "", root).rstrip("/") + "/"
    path = F.regexp_replace(file_uri, _STORE, "")
    return F.when(path.startswith(below), F.substring(path, len(below) + 1, 1 << 30))


def decoded(uri: Column) -> Column:
    """A percent-encoded URI as plain text; a plus sign stays one."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def scan_archive_files(spark: SparkSession, root: str, paths: list[str] | None = None,
                       whole: bool = False) -> DataFrame:
    """Text lines ``path, line`` of gzip archive files under ``root`` in one parallel scan.

    ``paths`` (relative to ``root``) restricts the scan; by default every
    ``*json.gz`` file under ``root`` is read.  Gzip files do not split,
    so each file is read whole by one task, in line order.  With ``whole``
    a file is one row.
    """
    reader = spark.read.format("text").option("wholetext", whole)
    if paths is None:
        df = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*json.gz").load(root)
    elif not paths:
        return spark.createDataFrame([], "path string, line string")
    else:
        df = reader.load([f"{root.rstrip('/')}/{p}" for p in paths])
    return df.select(relative_path(decoded(F.col("_metadata.file_path")), root).alias("path"),
                     F.col("value").alias("line"))


def read_archives(spark: SparkSession, root: str, paths: list[str] | None = None) -> DataFrame:
    """Every line of the archive files: ``path, line_no, parsed, n_objects``.

    One task reads a file in order, so an id taken right after the scan
    orders its lines.  Lines are parsed before they are numbered: the window
    moves a few numbers for each line, never its text.
    """
    scanned = scan_archive_files(spark, root, paths).withColumn("line_no", F.monotonically_increasing_id())
    order = Window.partitionBy("path").orderBy("line_no")
    return line_summary(scanned).withColumn("line_no", (F.row_number().over(order) - 1).cast("long"))


def document_paths(lines: DataFrame) -> list[str]:
    """Paths of the files that hold one JSON document over several lines.

    An array line starts with a bracket and an object.  A document opens an
    array of arrays: its first line that isn't blank is a bracket alone, or
    is followed by another.  Each task reduces a file to one small row.
    """
    opens = F.col("line").rlike(r"^\s*\[\s*(\[|\z)")
    openings = lines.select("path", opens.alias("document"), F.col("line").rlike(r"\S").alias("filled"),
                            F.monotonically_increasing_id().alias("id"))
    first = openings.where("filled").groupBy("path").agg(F.min_by("document", "id").alias("document"))
    return [r.path for r in first.where("document").select("path").collect()]


def document_objects(text: Column) -> Column:
    """Station objects of a text that is one JSON array of arrays of objects; NULL for any other."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("\n,0]"))) == 2
    arrays = F.from_json(text, T.ArrayType(STATION_OBJECTS), {"allowSingleQuotes": "false"})
    broken = F.exists(arrays, lambda a: a.isNull() | F.exists(a, lambda o: o.isNull()))
    return F.when(alone & F.json_array_length(text).isNotNull() & ~broken, F.flatten(arrays))


def read_mixed_archives(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings ``path, ...`` of archives in either layout, told apart by their content.

    A file holds one array for each line, or one document over several
    lines.  A bad line gives no rows; a document that isn't well-formed as a
    whole gives none at all.  Lines are read one at a time; a document is
    parsed as one value, so it has to fit into a task (2 GB of text at most).
    """
    lines = scan_archive_files(spark, root)
    documents = document_paths(lines)
    found = parsed_lines(lines.where(~F.col("path").isin(documents)).withColumn("line_no", F.lit(0)))
    found = found.select("path", F.explode("objects").alias("o"))
    if documents:
        texts = scan_archive_files(spark, root, documents, whole=True)
        found = found.unionByName(texts.select("path", F.explode(document_objects(F.col("line"))).alias("o")))
    readings = normalize_objects(found)
    return readings.select("path", *[c for c in readings.columns if c != "path"])


def list_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Relative paths of the files under ``root`` matching ``pattern`` (contents are not read)."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .option("pathGlobFilter", pattern).load(root).select("path"))
    return listing.select(relative_path(F.col("path"), root).alias("path"))


# ---------------------------------------------------------------- DuckDB check SQL

PENDING_ARCHIVES_SQL = """SELECT DISTINCT archive_date, path FROM archive_manifest
WHERE archive_date NOT IN (SELECT DISTINCT archive_date FROM landed_history WHERE archive_date IS NOT NULL)"""

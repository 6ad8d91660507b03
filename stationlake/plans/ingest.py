"""Incremental backfill of history archives into the raw history zone.

One run handles every pending archive of the manifest:

1. Archives whose archive date already has raw history rows are skipped
   (an anti-join of the manifest with the landed dates).
2. The pending files that exist are read in one parallel scan; each line
   is parsed once and the parsed lines are written to shared storage as
   compressed Parquet, so the two uses below do not decompress and parse again.
3. A file with any unparsable line fails as a whole; a missing file
   fails too.  Failures never stop the other archives.
4. Objects of the good files are flattened and written as ZSTD Parquet,
   replacing only the archive_date partitions being written.
5. The written partitions are read back and counted per archive, whose path
   is kept beside each row; the counts must equal what was parsed.

If the scan meets a corrupt file, its files are read again in halves until
the corrupt ones stand alone; those are reported as failed.  Any other
error ends the run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.operators import archives
from stationlake.operators.joins import checked_broadcast_join
from stationlake.schemas import ARCHIVE_LINE
from stationlake.session import apply_defaults, materialize
from stationlake.sources import lake as io

REPORT_SCHEMA = "archive_date string, path string, state string, bad_lines bigint, rows bigint"


def _parse_files(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """``path, parsed, objects`` of every line of ``paths``, written once to shared storage."""
    scanned = archives.scan_archive_files(spark, root, paths)
    parsed, objects = archives.parse_line(F.col("line"))
    return materialize(scanned.select("path", parsed.alias("parsed"), objects.alias("objects")))


def _parse_readable(spark: SparkSession, root: str, paths: list[str]) -> tuple[DataFrame | None, list[str]]:
    """Parse the files that can be read; return their lines and the paths of the others.

    A scan fails as a whole when one of its files is corrupt, so its files
    are then read in halves until the corrupt ones stand alone.
    """
    try:
        return _parse_files(spark, root, paths), []
    except Exception as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
    if len(paths) == 1:
        return None, paths
    halves = [_parse_readable(spark, root, part) for part in (paths[:len(paths) // 2], paths[len(paths) // 2:])]
    good = [lines for lines, _ in halves if lines is not None]
    return reduce(DataFrame.unionByName, good) if good else None, halves[0][1] + halves[1][1]


def ingest_archives(spark: SparkSession, manifest: DataFrame, archive_root: str,
                    raw_history_path: str) -> DataFrame:
    """Land every pending archive and return one status row per distinct manifest path.

    ``state`` is ``skipped`` (its date already had rows), ``failed``
    (missing file, unparsable line or unreadable file) or ``landed``.
    ``bad_lines`` counts unparsable lines of an existing unskipped file;
    ``rows`` is the number of rows landed for a landed archive.  A path that
    the manifest lists under several dates belongs to the first of them, and
    a date that has rows is never written again.
    """
    apply_defaults(spark)
    entries = archives.archive_dates(manifest).select("archive_date", "path")
    landed_before = materialize(io.landed_archive_dates(spark, raw_history_path))
    pending = archives.pending_archives(entries, landed_before)

    # The work list is a list of file names, like any file-source listing.
    existing = archives.list_files(spark, archive_root).select("path").distinct()
    found = [r.path for r in checked_broadcast_join(pending.select("path").distinct(), existing,
                                                    "path", "inner").collect()]
    parsed, unreadable = _parse_readable(spark, archive_root, sorted(found))
    if parsed is None:
        parsed = spark.createDataFrame([], "path string, parsed boolean, objects " +
                                       archives.STATION_OBJECTS.simpleString())

    per_file = parsed.groupBy("path").agg(
        F.count_if(~F.col("parsed")).alias("bad_lines"),
        F.coalesce(F.sum(F.size("objects")), F.lit(0)).cast("long").alias("objects"))
    found_df = spark.createDataFrame([(p, p in unreadable) for p in found], "path string, unreadable boolean")
    files = checked_broadcast_join(found_df, per_file, "path", "left").select(
        "path", "unreadable",
        F.when(~F.col("unreadable"), F.coalesce("bad_lines", F.lit(0))).cast("long").alias("bad_lines"),
        F.when(~F.col("unreadable"), F.coalesce("objects", F.lit(0))).alias("objects"))
    files = materialize(files)
    good = files.where((F.col("bad_lines") == 0) & ~F.col("unreadable")).select("path")

    objects = checked_broadcast_join(parsed.where("parsed"), good, "path", "inner") \
        .select("path", F.explode("objects").alias("o"))
    labelled = checked_broadcast_join(objects, archives.archive_dates(manifest), "path", "left")
    landed = spark.createDataFrame([], "path string, rows bigint")
    if good.limit(1).count():
        io.write_raw_history(archives.normalize_objects(labelled).withColumnRenamed("path", io.ARCHIVE_PATH), raw_history_path)
        dates = checked_broadcast_join(good, archives.archive_dates(manifest), "path", "inner")
        landed = _read_back(spark, raw_history_path, files.join(F.broadcast(good), "path"), dates)

    found_flag = F.col("unreadable").isNotNull()
    state = (F.when(F.col("skipped"), F.lit("skipped"))
             .when(~found_flag | F.col("unreadable") | (F.col("bad_lines") > 0), F.lit("failed"))
             .otherwise(F.lit("landed")))
    report = (entries
              .join(F.broadcast(landed_before.withColumn("skipped", F.lit(True))), "archive_date", "left")
              .join(F.broadcast(files), "path", "left").join(F.broadcast(landed), "path", "left")
              .withColumn("skipped", F.coalesce("skipped", F.lit(False))))
    return report.select(
        "archive_date", "path", state.alias("state"),
        F.when(~F.col("skipped"), F.col("bad_lines")).alias("bad_lines"),
        F.when(state == "landed", F.col("rows")).alias("rows"))


def _read_back(spark: SparkSession, raw_history_path: str, expected: DataFrame, dates: DataFrame) -> DataFrame:
    """Rows that the written partitions hold of each archive: ``path, rows``.

    Raises when an archive has other than its ``expected`` number of ``objects``.
    """
    written = io.read_raw_history_with_archives(spark, raw_history_path).join(
        F.broadcast(dates.select("archive_date").distinct()), "archive_date")
    counts = written.groupBy(F.col(io.ARCHIVE_PATH).alias("path")).agg(F.count("*").alias("rows"))
    landed = materialize(expected.join(counts, "path", "full_outer").select(
        "path", "objects", F.coalesce("rows", F.lit(0)).alias("rows")))
    if landed.where("NOT rows <=> objects").limit(1).count():
        raise RuntimeError("raw history read back does not match the landed archives")
    return landed.select("path", "rows")


def landed_row_counts(spark: SparkSession, raw_history_path: str) -> DataFrame:
    """Rows per archive date in the raw history zone."""
    return io.read_raw_history(spark, raw_history_path).groupBy("archive_date") \
        .agg(F.count("*").alias("rows"))


def salvage_archives(spark: SparkSession, report: DataFrame, archive_root: str, raw_history_path: str,
                     quarantine_path: str) -> DataFrame:
    """Land the readable lines of archives that failed as a whole, and quarantine the others.

    ``report`` is that of :func:`ingest_archives`.  Readings are added to their
    archive date, whose other rows stay; bad lines keep their text, ``path`` and
    ``line_no``.  Returns ``path, archive_date, good_lines, bad_lines, rows``
    for each failed archive that can be read.  A further run adds nothing: raw
    history and the quarantine both tell which archives they hold.
    """
    failed = materialize(report.where("state = 'failed' AND bad_lines IS NOT NULL").select("path", "archive_date"))
    paths = [row.path for row in failed.select("path").collect()]
    scanned = archives.scan_archive_files(spark, archive_root, paths).withColumn("id", F.monotonically_increasing_id())
    parsed, objects = archives.parse_line(F.col("line"))
    read = scanned.select("path", "id", parsed.alias("parsed"), objects.alias("objects"), F.when(~parsed, F.col("line")).alias("line"))
    lines = materialize(read)

    landed = io.read_raw_history_with_archives(spark, raw_history_path).select(F.col(io.ARCHIVE_PATH).alias("path")).distinct()
    missing = checked_broadcast_join(failed, landed, "path", "left_anti")
    found = checked_broadcast_join(lines.where("parsed"), missing, "path", "inner").select(
        "path", "archive_date", F.explode("objects").alias("o"))
    io.add_raw_history(archives.normalize_objects(found).withColumnRenamed("path", io.ARCHIVE_PATH), raw_history_path)

    # Only bad lines move with their text; the others are just counted before them.
    order = Window.partitionBy("path").orderBy("id")
    numbered = lines.select("path", "id", "parsed", "line").withColumn("line_no", (F.row_number().over(order) - 1).cast("long"))
    known = io.read_or_empty(spark, quarantine_path, ARCHIVE_LINE).select("path").distinct()
    bad = checked_broadcast_join(numbered.where("NOT parsed").select("path", "line_no", "line"), known, "path", "left_anti")
    bad.write.mode("append").parquet(quarantine_path)

    counts = lines.groupBy("path").agg(F.count_if("parsed").alias("good_lines"), F.count_if(~F.col("parsed")).alias("bad_lines"))
    rows = io.read_raw_history_with_archives(spark, raw_history_path).groupBy(F.col(io.ARCHIVE_PATH).alias("path")).agg(
        F.count("*").alias("rows"))
    return failed.join(counts, "path").join(rows, "path", "left").select(
        "path", "archive_date", "good_lines", "bad_lines", F.coalesce("rows", F.lit(0)).alias("rows"))

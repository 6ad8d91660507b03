"""Merging the small files of a zone into few larger ones.

A consumer that lands a file every few seconds leaves a zone with millions of
them.  Compaction copies small files into larger ones in a hidden folder of
the zone and then publishes a new version: a list that says which landed files
are merged and which merged files hold their rows.  One small file, written in
one step, makes the version count.  So readers see either the old files or the
new ones, a run that breaks off changes nothing, and files that land meanwhile
are on no list and are read as they are.

Landed files are never deleted here; a retention rule of the storage may
remove those that the current version calls merged.  Streams over the zone
skip hidden folders and never see merged rows.

::

    <zone>/...                            files as landed
    <zone>/_compaction/runs/<run>/pass-N  merged files of a run
    <zone>/_compaction/runs/<run>/files   the version's list
    <zone>/_compaction/versions           one row for each published version
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlake.session import apply_defaults

# Merged files grow up to this size; files under half of it are small.
TARGET_BYTES = 256 * 1024 * 1024
# Files that a task merges, about; opening them takes longer than copying their rows.
FILES_PER_TASK = 2000

VERSIONS = "version long, run string"
FILES = "path string, length long, merged boolean"


def _files_below(spark: SparkSession, folder: str) -> DataFrame:
    """``path, length`` of the data files below a folder; their contents aren't read.

    Of a folder that a stream writes, only the files it has committed count.
    """
    try:
        found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", "*.parquet").load(folder))
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return spark.createDataFrame([], "path string, length long")
        raise
    return found.select("path", "length")


def current_version(spark: SparkSession, zone: str) -> tuple[int, str | None]:
    """Number and run of the version that readers use; ``(0, None)`` before the first.

    If two runs published the same number, the smaller name counts.  Either
    holds all rows, and the files that the other one merged are still there.
    """
    folder = f"{zone.rstrip('/')}/_compaction/versions"
    if not _files_below(spark, folder).take(1):
        return 0, None
    published = spark.read.schema(VERSIONS).parquet(folder)
    return tuple(published.orderBy(F.desc("version"), "run").first())


def live_files(spark: SparkSession, zone: str, run: str | None) -> DataFrame:
    """``path, length, merged`` of the files that hold the zone's rows in a version."""
    landed = _files_below(spark, zone).withColumn("merged", F.lit(False))
    if run is None:
        return landed
    listed = spark.read.schema(FILES).parquet(f"{zone.rstrip('/')}/_compaction/runs/{run}/files")
    return landed.join(listed.where("NOT merged").select("path"), "path", "left_anti").unionByName(listed.where("merged"))


def read_compacted(spark: SparkSession, zone: str, schema: T.StructType) -> DataFrame:
    """All rows of a zone, from merged files where there are some."""
    _, run = current_version(spark, zone)
    paths = [row.path for row in live_files(spark, zone, run).select("path").collect()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _merge(spark: SparkSession, paths: list[str], schema: T.StructType, target: str, target_bytes: int) -> list[tuple[str, int]]:
    """Copy files into larger ones.  A scan packs small files into tasks up to a size, and each task writes one file.

    Very many files are shared out among more tasks than that size asks for; the next pass merges what those write.
    """
    packing = apply_defaults(spark.newSession())
    tasks = -(-len(paths) // FILES_PER_TASK)
    for name, value in (("maxPartitionBytes", target_bytes), ("openCostInBytes", 0), ("minPartitionNum", tasks)):
        packing.conf.set(f"spark.sql.files.{name}", str(value))
    packing.read.schema(schema).parquet(*paths).write.parquet(target, compression="zstd")
    return [(row.path, row.length) for row in _files_below(spark, target).collect()]


def compact(spark: SparkSession, zone: str, schema: T.StructType, target_bytes: int = TARGET_BYTES) -> int:
    """Merge the small files of a zone and return the number of the version that now counts.

    Does nothing unless two files are small.  Merged files often come out
    much smaller than what went into them, so merging goes on until fewer than
    two are small; a second run then finds nothing to do.  Only names and sizes
    of files reach the driver, as in any listing.
    """
    version, before = current_version(spark, zone)
    files = [tuple(row) for row in live_files(spark, zone, before).collect()]
    is_small = lambda length: length < target_bytes / 2
    small = [path for path, length, _ in files if is_small(length)]
    if len(small) < 2:
        return version
    run = uuid.uuid4().hex
    folder = f"{zone.rstrip('/')}/_compaction/runs/{run}"
    kept = [(path, length) for path, length, merged in files if merged and not is_small(length)]
    gone = [path for path, length, merged in files if is_small(length) and not merged]
    passes = 0
    while len(small) > 1:
        passes += 1
        merged = _merge(spark, small, schema, f"{folder}/pass-{passes}", target_bytes)
        small = [path for path, length in merged if is_small(length)]
        kept += [(path, length) for path, length in merged if not is_small(length) or len(small) == 1]

    # Landed files that an earlier version merged stay on the list for as long as they exist.
    listed = spark.createDataFrame([*((path, length, True) for path, length in kept), *((path, 0, False) for path in gone)], FILES)
    if before:
        earlier = spark.read.schema(FILES).parquet(f"{zone.rstrip('/')}/_compaction/runs/{before}/files").where("NOT merged")
        listed = listed.unionByName(earlier.join(_files_below(spark, zone).select("path"), "path", "left_semi"))
    listed.write.parquet(f"{folder}/files")
    spark.createDataFrame([(version + 1, run)], VERSIONS).coalesce(1).write.mode("append").parquet(
        f"{zone.rstrip('/')}/_compaction/versions")
    return version + 1

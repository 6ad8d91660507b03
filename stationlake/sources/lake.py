"""Lake zones and the reads and writes between them.

A lake is one root URI (any Hadoop-compatible file system) with these
zones::

    raw/stations      station export, landed unchanged (ZSTD Parquet)
    raw/snapshot      bulk history snapshot, landed unchanged and only kept
    raw/history       archive readings, partitioned by archive_date
    raw/realtime      live readings landed by the stream consumer (see compaction)
    curated/readings  validated readings of both feeds, partitioned by status
    curated/stations  every version of a station (see station_history)
    curated/profiles  quality profiles of the last curate run
    quarantine/<run>  raw rows that validation dropped, with the rule they fail
    reports/<name>    one CSV folder per report
    report_sums       partial sums of the reports, partitioned by archive_date
    alerts            log of station alerts given and withdrawn
    deliveries        topic messages with the time they landed, null for lost ones
    topics/<name>     file stand-in for a topic when no broker is used
    _checkpoints/...  streaming positions

Reads always pass the dataset's schema; a zone that does not exist yet
reads as an empty table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlake.schemas import CURATED, LANDED_COPY, RAW_HISTORY, RAW_REALTIME, STATION_EXPORT, TABLE_VERSION
from stationlake.sources import compaction


@dataclass(frozen=True)
class Lake:
    root: str

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def raw_stations(self) -> str:
        return self._p("raw", "stations")

    @property
    def raw_snapshot(self) -> str:
        return self._p("raw", "snapshot")

    @property
    def raw_history(self) -> str:
        return self._p("raw", "history")

    @property
    def raw_realtime(self) -> str:
        return self._p("raw", "realtime")

    @property
    def curated(self) -> str:
        return self._p("curated", "readings")

    @property
    def station_history(self) -> str:
        return self._p("curated", "stations")

    @property
    def profiles(self) -> str:
        return self._p("curated", "profiles")

    def quarantine(self, run: str) -> str:
        return self._p("quarantine", run)

    def report(self, name: str) -> str:
        return self._p("reports", name)

    @property
    def alerts(self) -> str:
        return self._p("alerts")

    @property
    def deliveries(self) -> str:
        return self._p("deliveries")

    @property
    def report_sums(self) -> str:
        return self._p("report_sums")

    def topic(self, name: str) -> str:
        return self._p("topics", name)

    def checkpoint(self, name: str) -> str:
        return self._p("_checkpoints", name)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                  **options: str) -> DataFrame:
    """Read ``path`` with ``schema``; a path that does not exist reads as no rows."""
    try:
        return spark.read.schema(schema).options(**options).format(fmt).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


# ---------------------------------------------------------------- raw zone

def landed_copy(spark: SparkSession, zone: str) -> str | None:
    """Folder of the complete copy that a raw zone holds, if any."""
    name = read_or_empty(spark, f"{zone}/landed", LANDED_COPY).agg(F.min("copy")).first()[0]
    return name and f"{zone}/copies/{name}"


def land_parquet(df: DataFrame, zone: str) -> bool:
    """Copy a dataset into a raw zone as ZSTD Parquet unless it holds one; return whether it did.

    The copy's name is written once the copy is complete, so one that broke
    off is never read and the next run lands the dataset anew.
    """
    spark = df.sparkSession
    if landed_copy(spark, zone):
        return False
    name = uuid.uuid4().hex
    df.write.option("compression", "zstd").parquet(f"{zone}/copies/{name}")
    spark.createDataFrame([(name,)], LANDED_COPY).coalesce(1).write.mode("append").parquet(f"{zone}/landed")
    return True


def replace_table(df: DataFrame, zone: str) -> None:
    """Write ``df`` as the next version of a small table; readers switch to it in one step.

    ``df`` may read the version before, whose files stay.
    """
    spark, name = df.sparkSession, uuid.uuid4().hex
    version, _ = table_version(spark, zone)
    df.write.option("compression", "zstd").parquet(f"{zone}/copies/{name}")
    spark.createDataFrame([(version + 1, name)], TABLE_VERSION).coalesce(1).write.mode("append").parquet(f"{zone}/versions")


def table_version(spark: SparkSession, zone: str) -> tuple[int, str | None]:
    """Number and copy of the newest version of a table, or ``(0, None)``."""
    newest = read_or_empty(spark, f"{zone}/versions", TABLE_VERSION).orderBy(F.desc("version"), "copy").first()
    return tuple(newest) if newest else (0, None)


def read_newest(spark: SparkSession, zone: str, schema: T.StructType) -> DataFrame:
    """The newest version of a table; no rows before the first."""
    _, name = table_version(spark, zone)
    return spark.read.schema(schema).parquet(f"{zone}/copies/{name}") if name else spark.createDataFrame([], schema)


def read_stations(spark: SparkSession, zone: str) -> DataFrame:
    """The landed station export."""
    copy = landed_copy(spark, zone)
    return read_or_empty(spark, copy, STATION_EXPORT) if copy else spark.createDataFrame([], STATION_EXPORT)


def read_snapshot(spark: SparkSession, zone: str) -> DataFrame:
    """The landed bulk snapshot, with whatever columns it came with."""
    return spark.read.parquet(landed_copy(spark, zone))


# Column of raw history files that names the archive of a row; the declared schema leaves it out.
ARCHIVE_PATH = "archive_path"


def write_raw_history(rows: DataFrame, path: str) -> None:
    """Write raw history rows, replacing only the archive_date partitions present in ``rows``."""
    (rows.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd")
     .partitionBy("archive_date")
     .parquet(path))


def add_raw_history(rows: DataFrame, path: str) -> None:
    """Add raw history rows to their archive_date partitions, whose other rows stay."""
    rows.write.mode("append").option("compression", "zstd").partitionBy("archive_date").parquet(path)


def read_raw(spark: SparkSession, path: str, schema: T.StructType,
             file_pattern: str | None = None) -> DataFrame:
    """Raw files under ``path`` whose names match ``file_pattern`` (e.g. ``part-*``)."""
    options = {"pathGlobFilter": file_pattern} if file_pattern else {}
    return read_or_empty(spark, path, schema, **options)


def read_raw_history(spark: SparkSession, path: str) -> DataFrame:
    return read_raw(spark, path, RAW_HISTORY)


def read_raw_history_with_archives(spark: SparkSession, path: str) -> DataFrame:
    """Raw history rows with the path of the archive they came from (null if they weren't ingested from one)."""
    return read_raw(spark, path, T.StructType([*RAW_HISTORY.fields, T.StructField(ARCHIVE_PATH, T.StringType())]))


def read_raw_realtime(spark: SparkSession, path: str) -> DataFrame:
    """Raw realtime rows, from merged files once the zone has been compacted."""
    if compaction.current_version(spark, path)[0]:
        return compaction.read_compacted(spark, path, RAW_REALTIME)
    return read_raw(spark, path, RAW_REALTIME).select(*RAW_REALTIME.fieldNames())


def landed_archive_dates(spark: SparkSession, raw_history_path: str) -> DataFrame:
    """Distinct archive dates present in raw history (a partition-column scan)."""
    return read_raw_history(spark, raw_history_path).select("archive_date").distinct()


# ---------------------------------------------------------------- curated zone

# Folder of the live feed inside the curated table: its rows have no status.
LIVE_PARTITION = "status=__HIVE_DEFAULT_PARTITION__"


def write_curated(rows: DataFrame, path: str, keep_live: bool = False) -> None:
    """Replace the whole curated table, partitioned by status (NULL in its own partition).

    With ``keep_live`` only the partitions present in ``rows`` are replaced.
    """
    mode = "dynamic" if keep_live else "static"
    rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("status").parquet(path)


def live_feed_is_streamed(spark: SparkSession, path: str) -> bool:
    """Whether a stream writes the live partition of the curated table (it keeps a log there)."""
    try:
        spark.read.format("binaryFile").load(f"{path.rstrip('/')}/{LIVE_PARTITION}/_spark_metadata")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise
    return True


def read_curated_table(spark: SparkSession, path: str) -> DataFrame:
    """All curated rows, 11 columns."""
    return read_or_empty(spark, path, CURATED)


def read_curated(spark: SparkSession, path: str, status: str | None = "OPEN") -> DataFrame:
    """One status partition of the curated table (``None``: the live feed), without status.

    The status test is a partition filter, so only that partition's files
    are listed and read.
    """
    table = read_curated_table(spark, path)
    cond = F.col("status").isNull() if status is None else (F.col("status") == status)
    return table.where(cond).drop("status")


# ---------------------------------------------------------------- reports

# A report with more rows than this is written as several files.
ROWS_PER_REPORT_FILE = 5_000_000


def write_report_csv(report: DataFrame, path: str, one_file: bool = True) -> int:
    """Overwrite one report as CSV with a header and return its rows, counted while they are written."""
    written = Observation()
    counted = report.observe(written, F.count(F.lit(1)).alias("rows"))
    (counted.coalesce(1) if one_file else counted).write.mode("overwrite").option("header", True).csv(path)
    return written.get["rows"]

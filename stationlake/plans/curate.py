"""Curate both feeds into one table, and run the scheduled reports from it.

``curate`` cleans raw history and raw realtime against the station
dimension, writes their bag union as the curated table (replacing it,
partitioned by status) and profiles the written table.  ``run_reports``
registers the OPEN partition as a view, sums it in one scan and writes each
scheduled report as CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators import conform, profiles, stations, validate
from stationlake.plans import report_sums
from stationlake.session import apply_defaults, materialize
from stationlake.sources import lake as io

REPORT_VIEW = "station_readings"


def clean_feeds(raw_history: DataFrame, raw_realtime: DataFrame,
                export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean history and clean realtime rows (11 curated columns each)."""
    dim = stations.prepare_stations(export)
    history = validate.clean_history(conform.conform_history(raw_history), dim)
    realtime = validate.clean_realtime(conform.conform_realtime(raw_realtime), dim)
    return history, realtime


def curate(spark: SparkSession, raw_history: DataFrame, raw_realtime: DataFrame, export: DataFrame,
           curated_path: str, profiles_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the curated table and return it read back, with its quality profiles.

    Once a stream appends the live feed to the table, that partition is the
    stream's alone and only history is replaced.

    The profiles are computed from the written files, which is one scan
    of the new table instead of three passes over the raw feeds; the
    live feed is told apart by its NULL status.  When ``profiles_path``
    is given they are written there too.
    """
    apply_defaults(spark)
    history, realtime = clean_feeds(raw_history, raw_realtime, export)
    streamed = io.live_feed_is_streamed(spark, curated_path)
    io.write_curated(history if streamed else history.unionByName(realtime), curated_path, keep_live=streamed)
    table = io.read_curated_table(spark, curated_path)
    quality = profiles.profile_curated(table)
    if profiles_path:
        quality.write.mode("overwrite").parquet(profiles_path)
        quality = spark.read.parquet(profiles_path)
    return table, quality


def curate_lake(spark: SparkSession, lake: io.Lake) -> tuple[DataFrame, DataFrame]:
    """Curate from the lake's raw zones into its curated zone."""
    return curate(spark, io.read_raw_history(spark, lake.raw_history),
                  io.read_raw_realtime(spark, lake.raw_realtime),
                  io.read_stations(spark, lake.raw_stations), lake.curated, lake.profiles)


def run_reports(spark: SparkSession, curated_path: str, report_folder, status: str = "OPEN",
                view_name: str = REPORT_VIEW) -> DataFrame:
    """Write the scheduled reports as CSV and return ``report, rows`` per report, in order.

    ``report_folder(name)`` gives each report's output folder.  The view is
    registered as ``view_name``, for any other SQL, and scanned once: all
    reports are put together from its sums per reading time and per station.
    """
    apply_defaults(spark)
    io.read_curated(spark, curated_path, status).createOrReplaceTempView(view_name)
    return report_sums.write_reports(materialize(report_sums.sum_view(spark.table(view_name))), report_folder)

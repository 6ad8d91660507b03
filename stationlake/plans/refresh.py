"""The scheduled batch run: land stations, ingest archives, curate, report.

One call runs the whole batch side of the lake in order and returns a
summary row per item it touched, so a scheduler can log one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.plans import curate as curation
from stationlake.plans import ingest
from stationlake.session import apply_defaults
from stationlake.sources import lake as io

SUMMARY = "step string, item string, state string, rows bigint"


def refresh_lake(spark: SparkSession, lake: io.Lake, station_export: DataFrame, manifest: DataFrame,
                 archive_root: str, snapshot: DataFrame | None = None) -> DataFrame:
    """Run land → ingest → curate → report and return ``step, item, state, rows`` rows.

    A bulk ``snapshot`` is landed too when one is given; cleaning never reads it.
    """
    apply_defaults(spark)

    def counted(step: str, item: str, written: bool, rows: DataFrame) -> DataFrame:
        return rows.agg(F.count("*").alias("rows")).select(
            F.lit(step).alias("step"), F.lit(item).alias("item"),
            F.lit("landed" if written else "skipped").alias("state"), "rows").checkpoint(eager=True)

    written = io.land_parquet(station_export, lake.raw_stations)
    landed = counted("land_stations", "raw/stations", written, io.read_stations(spark, lake.raw_stations))
    if snapshot is not None:
        written = io.land_parquet(snapshot, lake.raw_snapshot)
        landed = landed.unionByName(
            counted("land_snapshot", "raw/snapshot", written, io.read_snapshot(spark, lake.raw_snapshot)))

    archives = ingest.ingest_archives(spark, manifest, archive_root, lake.raw_history).select(
        F.lit("ingest_archives").alias("step"), F.col("path").alias("item"), "state", "rows"
    ).checkpoint(eager=True)

    _, quality = curation.curate_lake(spark, lake)
    curated = quality.select(F.lit("curate").alias("step"), F.col("feed").alias("item"),
                             F.lit("written").alias("state"), "rows")

    reports = curation.run_reports(spark, lake.curated, lake.report).select(
        F.lit("report").alias("step"), F.col("report").alias("item"), F.lit("written").alias("state"), "rows")
    return landed.unionByName(archives).unionByName(curated).unionByName(reports)

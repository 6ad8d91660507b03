"""Jobs that land data in a lake and return what they wrote, read back.

Each takes ``(spark, folder)`` like :mod:`stationlake.plans.from_tables`,
reads the raw inputs from ``folder`` and uses a fresh lake under the
session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators import station_history, validate
from stationlake.plans import curate as curation
from stationlake.plans import from_tables
from stationlake.schemas import STATION_LISTING
from stationlake.session import apply_defaults, run_folder
from stationlake.sources import lake as io
from stationlake.streaming import api, consumer, events, live


def new_lake(spark: SparkSession, label: str) -> io.Lake:
    return io.Lake(run_folder(apply_defaults(spark), label))


def _curate_into(spark: SparkSession, folder: str, lake: io.Lake) -> tuple[DataFrame, DataFrame]:
    return curation.curate(spark, from_tables.raw_history(spark, folder),
                           from_tables.raw_realtime(spark, folder),
                           from_tables.station_export(spark, folder), lake.curated, lake.profiles)


def curate_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Clean both feeds, replace the curated table and return it read back."""
    table, _ = _curate_into(spark, folder, new_lake(spark, "curate"))
    return table


def curated_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quality profiles of a freshly written curated table."""
    _, quality = _curate_into(spark, folder, new_lake(spark, "curate"))
    return quality


def read_curated(spark: SparkSession, folder: str, status: str | None = "OPEN") -> DataFrame:
    """Curate, then read one status partition of the table (the report view)."""
    lake = new_lake(spark, "curate")
    _curate_into(spark, folder, lake)
    return io.read_curated(spark, lake.curated, status)


def land_station_export(spark: SparkSession, folder: str) -> DataFrame:
    """Land the station export in the raw station zone (skipped if present) and read it back."""
    lake = new_lake(spark, "stations")
    io.land_parquet(from_tables.station_export(spark, folder), lake.raw_stations)
    return io.read_stations(spark, lake.raw_stations)


def land_bulk_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Land the bulk history snapshot in its raw zone (skipped if present) and read it back."""
    lake = new_lake(spark, "snapshot")
    io.land_parquet(from_tables.raw_history(spark, folder), lake.raw_snapshot)
    return io.read_snapshot(spark, lake.raw_snapshot)


def station_history_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the station export into the history of stations and compare readings with the capacity of their time."""
    lake = new_lake(spark, "station-history")
    known = io.read_newest(spark, lake.station_history, STATION_LISTING)
    io.replace_table(station_history.merge_listings(known, from_tables.station_export(spark, folder)), lake.station_history)
    versions = station_history.station_versions(io.read_newest(spark, lake.station_history, STATION_LISTING))
    return station_history.compare_capacity(versions, from_tables.curated_rows(spark, folder))


def quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write every raw row that validation drops to a quarantine dataset and read it back."""
    target = new_lake(spark, "rejected").quarantine("rejected_rows")
    rejected = validate.rejected_rows(from_tables.raw_history(spark, folder), from_tables.raw_realtime(spark, folder),
                                      from_tables.prepare_stations(spark, folder))
    rejected.write.parquet(target)
    return spark.read.schema(rejected.schema).parquet(target)


def run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Curate, then write the seven scheduled reports as CSV; one row per report."""
    lake = new_lake(spark, "reports")
    _curate_into(spark, folder, lake)
    return curation.run_reports(spark, lake.curated, lake.report)


# ---------------------------------------------------------------- topic and streams

def _topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The station_events table as a file-backed topic stream."""
    return events.read_event_stream(spark, fmt="parquet", path=folder,
                                    options={"pathGlobFilter": "station_events.parquet"})


def publish_station_events(spark: SparkSession, folder: str) -> DataFrame:
    """Shape every usable API record into an event and publish it; return the topic read back."""
    lake = new_lake(spark, "publish")
    shaped = api.shape_station_events(from_tables.api_pages(spark, folder))
    events.publish_events(shaped, fmt="parquet", path=lake.topic(events.TOPIC))
    return events.read_published(spark, lake.topic(events.TOPIC))


def consume_events_to_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the topic into raw realtime Parquet and return the landed rows."""
    lake = new_lake(spark, "consume")
    run = consumer.drain(consumer.land_event_stream(_topic_stream(spark, folder), lake.raw_realtime,
                                                    lake.checkpoint("consumer")))
    return consumer.read_landed(spark, run.landing_path)


def live_occupancy_by_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Run the live occupancy stream over the topic and return its final result."""
    lake = new_lake(spark, "live")
    out = lake._p("live", "occupancy_by_bin")
    query = live.run_live_occupancy(_topic_stream(spark, folder), out, lake.checkpoint("live"))
    query.awaitTermination()
    return live.read_live_occupancy(spark, out)

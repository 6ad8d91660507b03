"""Jobs that read the raw tables of one folder and return a result DataFrame.

Each function takes ``(spark, folder)`` where ``folder`` holds the raw
inputs as ``<name>.parquet`` datasets: ``station_sites``,
``landed_history``, ``realtime_landed``, ``archive_manifest``,
``archive_lines``, ``station_events``, ``api_pages`` and ``live_polls``.  They build the
same plans the lake jobs run, without landing intermediate tables, which
makes them the fastest way to inspect one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators import (archives, changepoints, conform, live_feed, profiles, rebalancing, similar_days, stations,
                                   trip_flows, validate)
from stationlake.plans import forecast, reports, station_groups
from stationlake.session import apply_defaults
from stationlake.streaming import api, events
from stationlake.sources.tables import read_table


# ---------------------------------------------------------------- inputs

def station_export(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(apply_defaults(spark), folder, "station_sites")


def raw_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(apply_defaults(spark), folder, "landed_history")


def raw_realtime(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(apply_defaults(spark), folder, "realtime_landed")


def api_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(apply_defaults(spark), folder, "api_pages")


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(apply_defaults(spark), folder, "station_events")


# ---------------------------------------------------------------- stations

def decode_station_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return stations.decode_station_coordinates(station_export(spark, folder))


def prepare_stations(spark: SparkSession, folder: str) -> DataFrame:
    return stations.prepare_stations(station_export(spark, folder))


def station_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return stations.station_code_conflicts(station_export(spark, folder))


def stations_outside_geofence(spark: SparkSession, folder: str) -> DataFrame:
    return stations.stations_outside_geofence(prepare_stations(spark, folder))


# ---------------------------------------------------------------- cleaning

def conform_history(spark: SparkSession, folder: str) -> DataFrame:
    return conform.conform_history(raw_history(spark, folder))


def conform_realtime(spark: SparkSession, folder: str) -> DataFrame:
    return conform.conform_realtime(raw_realtime(spark, folder))


def clean_history(spark: SparkSession, folder: str) -> DataFrame:
    return validate.clean_history(conform_history(spark, folder), prepare_stations(spark, folder))


def clean_realtime(spark: SparkSession, folder: str) -> DataFrame:
    return validate.clean_realtime(conform_realtime(spark, folder), prepare_stations(spark, folder))


def conform_live_polls(spark: SparkSession, folder: str) -> DataFrame:
    return conform.conform_realtime(read_table(apply_defaults(spark), folder, "live_polls"))


def clean_live_polls(spark: SparkSession, folder: str) -> DataFrame:
    return validate.clean_realtime(conform_live_polls(spark, folder), prepare_stations(spark, folder))


def curated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bag union of both clean feeds: the rows the curated table holds."""
    return clean_history(spark, folder).unionByName(clean_realtime(spark, folder))


def rejected_rows_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    return validate.rejected_rows_by_rule(conform_history(spark, folder), conform_realtime(spark, folder),
                                          prepare_stations(spark, folder))


def unknown_station_ids(spark: SparkSession, folder: str) -> DataFrame:
    return validate.unknown_station_ids(conform_history(spark, folder), conform_realtime(spark, folder),
                                        prepare_stations(spark, folder))


def quality_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.profile_clean_feeds(clean_history(spark, folder), clean_realtime(spark, folder))


def duplicate_observations(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.duplicate_observations(curated_rows(spark, folder))


def latest_station_state(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.latest_station_state(curated_rows(spark, folder))


# ---------------------------------------------------------------- live feed

def station_flows(spark: SparkSession, folder: str) -> DataFrame:
    return live_feed.station_flows(clean_live_polls(spark, folder))


def trip_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return trip_flows.trip_flow_matrix(station_flows(spark, folder), prepare_stations(spark, folder))


def station_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return live_feed.station_gaps(conform_live_polls(spark, folder))


def similar_station_days(spark: SparkSession, folder: str) -> DataFrame:
    return similar_days.similar_station_days(clean_live_polls(spark, folder))


def uncovered_shortages(spark: SparkSession, folder: str) -> DataFrame:
    return live_feed.uncovered_shortages(clean_realtime(spark, folder), prepare_stations(spark, folder))


def rebalancing_moves(spark: SparkSession, folder: str) -> DataFrame:
    return rebalancing.rebalancing_moves(clean_realtime(spark, folder), prepare_stations(spark, folder))


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_accuracy(clean_live_polls(spark, folder))


# ---------------------------------------------------------------- reports

def open_view(spark: SparkSession, folder: str) -> DataFrame:
    """The default report view (OPEN readings).  Live readings have a NULL
    status, so only clean history can match; the filter runs before the
    station join."""
    return reports.report_view(clean_history(spark, folder), "OPEN")


def live_view(spark: SparkSession, folder: str) -> DataFrame:
    """The report view of the live feed (NULL status)."""
    return reports.report_view(clean_realtime(spark, folder), None)


def occupancy_changepoints(spark: SparkSession, folder: str) -> DataFrame:
    return changepoints.occupancy_changepoints(open_view(spark, folder))


def station_profile_groups(spark: SparkSession, folder: str) -> DataFrame:
    return station_groups.station_profile_groups(open_view(spark, folder))


def test_query(spark, folder):
    return reports.test_query(open_view(spark, folder))


def count_stations(spark, folder):
    return reports.count_stations(open_view(spark, folder))


def approx_count_stations(spark, folder):
    return reports.approx_count_stations(open_view(spark, folder))


def top_stations(spark, folder):
    return reports.top_stations(open_view(spark, folder))


def available_bikes_by_station(spark, folder):
    return reports.available_bikes_by_station(open_view(spark, folder))


def average_bike(spark, folder):
    return reports.average_bike(open_view(spark, folder))


def average_bike_monthly(spark, folder):
    return reports.average_bike_monthly(open_view(spark, folder))


def filling(spark, folder):
    return reports.filling(open_view(spark, folder))


def most_used_stations(spark, folder):
    return reports.most_used_stations(open_view(spark, folder))


def most_empty_stations(spark, folder):
    return reports.most_empty_stations(open_view(spark, folder))


def almost_empty_stations(spark, folder):
    return reports.almost_empty_stations(open_view(spark, folder))


def frequently_full_stations(spark, folder):
    return reports.frequently_full_stations(open_view(spark, folder))


def daily_usage(spark, folder):
    return reports.daily_usage(open_view(spark, folder))


def daily_usage_realtime(spark, folder):
    return reports.daily_usage(live_view(spark, folder))


def station_hourly_profile(spark, folder):
    return reports.station_hourly_profile(open_view(spark, folder))


def monthly_station_occupancy(spark, folder):
    return reports.monthly_station_occupancy(open_view(spark, folder))


def median_bikes_by_station(spark, folder):
    return reports.median_bikes_by_station(open_view(spark, folder))


# ---------------------------------------------------------------- archives

def explode_snapshots(spark, folder):
    return archives.explode_snapshots(read_table(apply_defaults(spark), folder, "archive_lines"))


def normalize_archive(spark, folder):
    spark = apply_defaults(spark)
    return archives.normalize_archive(read_table(spark, folder, "archive_lines"),
                                      read_table(spark, folder, "archive_manifest"))


def pending_archives(spark, folder):
    spark = apply_defaults(spark)
    return archives.pending_archives(read_table(spark, folder, "archive_manifest"),
                                     raw_history(spark, folder).select("archive_date"))


# ---------------------------------------------------------------- API pages and topic

def flatten_api_pages(spark, folder):
    return api.flatten_api_pages(api_pages(spark, folder))


def shape_station_events(spark, folder):
    return api.shape_station_events(api_pages(spark, folder))


def decode_events(spark, folder):
    return events.decode_events(topic_records(spark, folder))


def malformed_messages(spark, folder):
    return events.malformed_messages(topic_records(spark, folder))


def forecast_station_bikes(spark, folder):
    return forecast.forecast_station_bikes(curated_rows(spark, folder))

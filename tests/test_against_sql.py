"""Each job with an exact answer equals its DuckDB statement on real and odd tables."""

from __future__ import annotations

import pytest

from stationlake.operators import conform, profiles, stations, validate
from stationlake.plans import from_tables as jobs
from stationlake.plans import reports
from tests.conftest import assert_same_rows, duck_for

CASES = {
    "decode_station_coordinates": (jobs.decode_station_coordinates, stations.STATION_COORDINATES_SQL),
    "prepare_stations": (jobs.prepare_stations, stations.STATION_DIMENSION_SQL),
    "station_code_conflicts": (jobs.station_code_conflicts, stations.STATION_CODE_CONFLICTS_SQL),
    "stations_outside_geofence": (jobs.stations_outside_geofence, stations.STATIONS_OUTSIDE_GEOFENCE_SQL),
    "conform_history": (jobs.conform_history, conform.CONFORMED_HISTORY_SQL),
    "conform_realtime": (jobs.conform_realtime, conform.CONFORMED_REALTIME_SQL),
    "clean_history": (jobs.clean_history, validate.CLEAN_HISTORY_SQL),
    "clean_realtime": (jobs.clean_realtime, validate.CLEAN_REALTIME_SQL),
    "rejected_rows_by_rule": (jobs.rejected_rows_by_rule, validate.REJECTED_ROWS_BY_RULE_SQL),
    "unknown_station_ids": (jobs.unknown_station_ids, validate.UNKNOWN_STATION_IDS_SQL),
    "quality_profiles": (jobs.quality_profiles, profiles.QUALITY_PROFILES_SQL),
    "duplicate_observations": (jobs.duplicate_observations, profiles.DUPLICATE_OBSERVATIONS_SQL),
    "latest_station_state": (jobs.latest_station_state, profiles.LATEST_STATION_STATE_SQL),
    "test_query": (jobs.test_query, reports.TEST_QUERY_SQL),
    "count_stations": (jobs.count_stations, reports.COUNT_STATIONS_SQL),
    "top_stations": (jobs.top_stations, reports.TOP_STATIONS_SQL),
    "available_bikes_by_station": (jobs.available_bikes_by_station, reports.AVAILABLE_BIKES_BY_STATION_SQL),
    "average_bike": (jobs.average_bike, reports.AVERAGE_BIKE_SQL),
    "average_bike_monthly": (jobs.average_bike_monthly, reports.AVERAGE_BIKE_MONTHLY_SQL),
    "filling": (jobs.filling, reports.FILLING_SQL),
    "most_used_stations": (jobs.most_used_stations, reports.MOST_USED_STATIONS_SQL),
    "most_empty_stations": (jobs.most_empty_stations, reports.MOST_EMPTY_STATIONS_SQL),
    "almost_empty_stations": (jobs.almost_empty_stations, reports.ALMOST_EMPTY_STATIONS_SQL),
    "frequently_full_stations": (jobs.frequently_full_stations, reports.FREQUENTLY_FULL_STATIONS_SQL),
    "daily_usage": (jobs.daily_usage, reports.DAILY_USAGE_SQL),
    "daily_usage_realtime": (jobs.daily_usage_realtime, reports.DAILY_USAGE_REALTIME_SQL),
    "station_hourly_profile": (jobs.station_hourly_profile, reports.STATION_HOURLY_PROFILE_SQL),
    "monthly_station_occupancy": (jobs.monthly_station_occupancy, reports.MONTHLY_STATION_OCCUPANCY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_duckdb_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), duck_for(folder), sql)

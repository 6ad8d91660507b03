"""The physical plans the jobs are meant to have."""

from __future__ import annotations

import pytest

from stationlake.plans import from_tables
from stationlake.sources import lake as io


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["clean_history", "clean_realtime", "filling", "daily_usage",
                                 "quality_profiles", "latest_station_state", "normalize_archive",
                                 "decode_events", "shape_station_events"])
def test_no_python_in_the_plan(spark, sf0001, job):
    plan = plan_of(getattr(from_tables, job)(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_dimension_is_broadcast_and_filters_reach_the_scan(spark, sf0001):
    df = from_tables.filling(spark, sf0001)
    df.collect()
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(station_id), GreaterThan(station_id,0), IsNotNull(last_update)" in plan


def test_read_curated_prunes_partitions(spark, sf0001, tmp_path):
    path = str(tmp_path / "curated")
    io.write_curated(from_tables.curated_rows(spark, sf0001), path)
    plan = plan_of(io.read_curated(spark, path, "OPEN"))
    assert "PartitionFilters: [isnotnull(status" in plan and "(status" in plan

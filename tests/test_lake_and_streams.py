"""Lake writes and reads, report files, and stream restarts."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq

from stationlake.operators import stations
from stationlake.plans import curate as curation
from stationlake.plans import from_tables, lake_jobs
from stationlake.sources import lake as io
from tests.conftest import as_bag


def _rows(df):
    return as_bag(df.collect())


def test_curate_rerun_and_views(spark, sf0001, tmp_path):
    lake = io.Lake(str(tmp_path / "lake"))
    args = (from_tables.raw_history(spark, sf0001), from_tables.raw_realtime(spark, sf0001),
            from_tables.station_export(spark, sf0001), lake.curated, lake.profiles)
    table, quality = curation.curate(spark, *args)
    first = _rows(table)
    table, quality = curation.curate(spark, *args)
    assert _rows(table) == first
    assert os.path.isdir(os.path.join(lake.curated, "status=__HIVE_DEFAULT_PARTITION__"))
    assert _rows(io.read_curated(spark, lake.curated, "OPEN")) == _rows(from_tables.open_view(spark, sf0001))
    assert io.read_curated(spark, lake.curated, None).count() == from_tables.clean_realtime(spark, sf0001).count()
    feeds = {r.feed: r.rows for r in quality.collect()}
    assert feeds["curated"] == feeds["history"] + feeds["realtime"] == sum(first.values())
    missing = io.read_raw_realtime(spark, str(tmp_path / "nothing-here"))
    assert missing.count() == 0


def test_land_station_export_skips_existing(spark, sf0001, odd, tmp_path):
    target = str(tmp_path / "stations")
    io.land_parquet(from_tables.station_export(spark, sf0001), target)
    io.land_parquet(from_tables.station_export(spark, odd), target)
    assert _rows(io.read_stations(spark, target)) == _rows(from_tables.station_export(spark, sf0001))


def test_run_reports_writes_one_csv_each(spark, sf0001, tmp_path):
    lake = io.Lake(str(tmp_path / "lake"))
    curation.curate(spark, from_tables.raw_history(spark, sf0001), from_tables.raw_realtime(spark, sf0001),
                    from_tables.station_export(spark, sf0001), lake.curated)
    result = {r.report: r.rows for r in curation.run_reports(spark, lake.curated, lake.report).collect()}
    assert result["filling"] == from_tables.filling(spark, sf0001).count()
    assert result["daily_usage"] == from_tables.daily_usage(spark, sf0001).count()
    for name in result:
        files = glob.glob(os.path.join(lake.report(name), "part-*.csv"))
        assert len(files) == 1
        with open(files[0]) as fh:
            assert fh.readline().startswith(("year", "station_id", "hour"))


def test_snapshot_lands_once_and_a_broken_copy_does_not_count(spark, sf0001, odd, tmp_path):
    zone = str(tmp_path / "snapshot")
    snapshot = from_tables.raw_history(spark, sf0001)
    snapshot.limit(3).write.parquet(f"{zone}/copies/broken")
    assert io.land_parquet(snapshot, zone)
    assert not io.land_parquet(from_tables.raw_history(spark, odd), zone)
    landed = io.read_snapshot(spark, zone)
    assert landed.dtypes == snapshot.dtypes and _rows(landed) == _rows(snapshot)


def test_quarantine_holds_every_dropped_row_unchanged(spark, odd):
    rejected = lake_jobs.quarantine_rejected_rows(spark, odd)
    counts = {(r.feed, r.rule): r.rows for r in from_tables.rejected_rows_by_rule(spark, odd).collect()
              if r.rule != "kept"}
    assert {(r.feed, r.rule): r["count"] for r in rejected.groupBy("feed", "rule").count().collect()} == counts
    raw = from_tables.raw_realtime(spark, odd)
    mine = rejected.where("feed = 'realtime'").select(raw.columns)
    assert mine.exceptAll(raw).count() == 0

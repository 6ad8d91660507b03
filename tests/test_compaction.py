"""Merging small files: the same rows in fewer files, whatever happens meanwhile."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from stationlake.schemas import RAW_REALTIME
from stationlake.sources import compaction
from stationlake.sources import lake as io
from stationlake.sources.tables import read_table
from tests.conftest import as_bag


def _rows(df):
    return as_bag(df.collect())


def _files(spark, zone):
    _, run = compaction.current_version(spark, zone)
    return {tuple(row) for row in compaction.live_files(spark, zone, run).collect()}


@pytest.fixture
def landed(spark, odd):
    raw = read_table(spark, odd, "realtime_landed").select(RAW_REALTIME.fieldNames())
    return raw.withColumn("part", F.pmod(F.hash(*raw.columns), F.lit(24))).cache()


def _land(rows, zone):
    rows.repartition("part").write.mode("append").partitionBy("part").parquet(zone)


def test_rows_stay_and_a_second_run_changes_nothing(spark, landed, tmp_path):
    zone = str(tmp_path / "zone")
    _land(landed, zone)
    small = _files(spark, zone)
    assert compaction.compact(spark, zone, RAW_REALTIME) == 1
    merged = _files(spark, zone)
    assert len(merged) == 1 < len(small)
    back = io.read_raw_realtime(spark, zone)
    assert back.dtypes == landed.drop("part").dtypes and _rows(back) == _rows(landed.drop("part"))
    assert compaction.compact(spark, zone, RAW_REALTIME) == 1 and _files(spark, zone) == merged


def test_merged_files_keep_to_the_target_size(spark, landed, tmp_path):
    zone = str(tmp_path / "zone")
    _land(landed, zone)
    before = _files(spark, zone)
    target = 4 * max(length for _, length, _ in before)
    compaction.compact(spark, zone, RAW_REALTIME, target)
    after = _files(spark, zone)
    assert 1 < len(after) < len(before) and max(length for _, length, _ in after) <= target
    assert sum(length < target / 2 for _, length, _ in after) < 2
    assert _rows(io.read_raw_realtime(spark, zone)) == _rows(landed.drop("part"))


def test_many_files_are_merged_by_several_tasks(spark, landed, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "FILES_PER_TASK", 6, raising=False)
    zone = str(tmp_path / "zone")
    _land(landed, zone)
    compaction.compact(spark, zone, RAW_REALTIME)
    assert len(list((tmp_path / "zone").glob("_compaction/runs/*/pass-1/*.parquet"))) > 1
    assert len(_files(spark, zone)) == 1 and _rows(io.read_raw_realtime(spark, zone)) == _rows(landed.drop("part"))


def test_broken_run_and_files_that_land_meanwhile(spark, landed, tmp_path, monkeypatch):
    zone = str(tmp_path / "zone")
    first, second, third = (landed.where(F.col("part") % 3 == place) for place in range(3))
    _land(first, zone)
    merge = compaction._merge

    def broken(*args):
        merge(*args)
        raise RuntimeError("lost the driver")

    monkeypatch.setattr(compaction, "_merge", broken)
    with pytest.raises(RuntimeError):
        compaction.compact(spark, zone, RAW_REALTIME)
    assert _rows(io.read_raw_realtime(spark, zone)) == _rows(first.drop("part"))

    def while_files_land(*args):
        _land(second, zone)
        return merge(*args)

    monkeypatch.setattr(compaction, "_merge", while_files_land)
    before = io.read_raw_realtime(spark, zone)
    compaction.compact(spark, zone, RAW_REALTIME)
    assert _rows(before) == _rows(first.drop("part"))
    assert _rows(io.read_raw_realtime(spark, zone)) == _rows(first.unionByName(second).drop("part"))
    monkeypatch.setattr(compaction, "_merge", merge)
    _land(third, zone)
    assert compaction.compact(spark, zone, RAW_REALTIME) == 2
    assert len(_files(spark, zone)) == 1 and _rows(io.read_raw_realtime(spark, zone)) == _rows(landed.drop("part"))


def test_two_runs_at_once_count_once(spark, landed, tmp_path, monkeypatch):
    zone = str(tmp_path / "zone")
    _land(landed, zone)
    merge, inner = compaction._merge, []

    def with_a_rival(*args):
        if not inner:
            inner.append(1)
            compaction.compact(spark, zone, RAW_REALTIME)
        return merge(*args)

    monkeypatch.setattr(compaction, "_merge", with_a_rival)
    compaction.compact(spark, zone, RAW_REALTIME)
    assert _rows(io.read_raw_realtime(spark, zone)) == _rows(landed.drop("part"))

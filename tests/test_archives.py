"""Archive lines: parsing against Python's json module, ingest runs over gzip files."""

from __future__ import annotations

import gzip
import json
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stationlake.operators import archives
from stationlake.plans import ingest
from stationlake.schemas import ARCHIVE_LINE, RAW_HISTORY
from stationlake.sources import lake as io

# Made-up archive lines, including dirty ones: quoted numbers, nulls, absent keys,
# a cut-off line, a non-array, non-object elements and an empty array.
OBJ = {"number": 42017, "contract_name": "Lutetia", "status": "OPEN", "bike_stands": 30,
       "available_bike_stands": 10, "available_bikes": 20, "banking": False,
       "last_update": 1485926761123, "download_date": 1485926800}
LINES = [
    json.dumps([OBJ, {**OBJ, "number": "0042", "available_bikes": None}]),
    json.dumps([{k: v for k, v in OBJ.items() if k != "bike_stands"}]),
    "[]",
    json.dumps([OBJ])[:-7],
    json.dumps(OBJ),
    json.dumps([OBJ, 5]),
    json.dumps([OBJ, OBJ]),
    json.dumps([{**OBJ, "available_bikes": "n/a", "bike_stands": 12.5}]),
]


def _brute_parse(line):
    try:
        value = json.loads(line)
    except ValueError:
        return None
    if isinstance(value, list) and all(isinstance(o, dict) for o in value):
        return value
    return None


def _lines_df(spark, path="archives/2017-03-01/a.json.gz"):
    return spark.createDataFrame([(path, i, line) for i, line in enumerate(LINES)], ARCHIVE_LINE)


def test_parse_matches_json_module(spark):
    got = {r.line_no: (r.parsed, r.n_objects) for r in archives.line_summary(_lines_df(spark)).collect()}
    for i, line in enumerate(LINES):
        want = _brute_parse(line)
        assert got[i] == ((want is not None), None if want is None else len(want))


def test_explode_and_normalize(spark):
    exploded = archives.explode_snapshots(_lines_df(spark)).orderBy("line_no", "pos").collect()
    want = [(i, p, None if o.get("number") is None else str(o["number"]))
            for i, line in enumerate(LINES) for p, o in enumerate(_brute_parse(line) or [])]
    assert [(r.line_no, r.pos, r.number_text) for r in exploded] == want
    manifest = spark.createDataFrame([("2017-03-01", "archives/2017-03-01/a.json.gz")] * 2,
                                     "archive_date string, path string")
    rows = archives.normalize_archive(_lines_df(spark), manifest)
    assert rows.columns == RAW_HISTORY.fieldNames()
    got = rows.collect()
    assert len(got) == len(want)
    first = got[0]
    assert first.last_update == datetime(2017, 2, 1, 5, 26, 1, 123000)
    assert first.station_id == 42017 and first.archive_date == "2017-03-01"
    assert {r.station_id for r in got} == {42017, 42}
    # Absent bike_stands (bikes kept), and 12.5 / "n/a" (both unreadable).
    no_stands = sorted((r.available_bikes is None) for r in got if r.bike_stands is None)
    assert no_stands == [False, True]


def _write_gz(root, rel, lines):
    full = os.path.join(root, rel)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with gzip.open(full, "wt") as out:
        out.write("".join(line + "\n" for line in lines))


def test_ingest_lands_skips_and_fails(spark):
    work = tempfile.mkdtemp(prefix="stationlake-ingest-")
    root, raw = os.path.join(work, "src"), os.path.join(work, "raw")
    good = [json.dumps([OBJ, OBJ]), "[]", json.dumps([OBJ])]
    _write_gz(root, "archives/2017-02-01/old.json.gz", good)
    _write_gz(root, "archives/2017-03-01/new.json.gz", good)
    _write_gz(root, "archives/2017-04-01/bad.json.gz", good + [json.dumps([OBJ])[:-5]])
    landed = spark.createDataFrame(
        [(None, None, datetime(2017, 1, 1), 1, 1, None, 1, 1, "2017-02-01")], RAW_HISTORY)
    io.write_raw_history(landed, raw)
    manifest = spark.createDataFrame(
        [("2017-02-01", "archives/2017-02-01/old.json.gz"), ("2017-03-01", "archives/2017-03-01/new.json.gz"),
         ("2017-03-01", "archives/2017-03-01/new.json.gz"), ("2017-04-01", "archives/2017-04-01/bad.json.gz"),
         ("2017-05-01", "archives/2017-05-01/missing.json.gz")], "archive_date string, path string")
    report = {r.path.split("/")[-1]: (r.state, r.bad_lines, r.rows)
              for r in ingest.ingest_archives(spark, manifest, root, raw).collect()}
    assert report == {"old.json.gz": ("skipped", None, None), "new.json.gz": ("landed", 0, 3),
                      "bad.json.gz": ("failed", 1, None), "missing.json.gz": ("failed", None, None)}
    counts = {r.archive_date: r.rows for r in ingest.landed_row_counts(spark, raw).collect()}
    assert counts == {"2017-02-01": 1, "2017-03-01": 3}
    rerun = {r.path.split("/")[-1]: r.state for r in ingest.ingest_archives(spark, manifest, root, raw).collect()}
    assert rerun["new.json.gz"] == "skipped" and rerun["old.json.gz"] == "skipped"
    assert {r.archive_date: r.rows for r in ingest.landed_row_counts(spark, raw).collect()} == counts
    lines = archives.read_archives(spark, root).where(F.col("path").endswith("bad.json.gz")) \
        .orderBy("line_no").collect()
    assert [(r.line_no, r.parsed, r.n_objects) for r in lines] == \
        [(0, True, 2), (1, True, 0), (2, True, 1), (3, False, None)]


def _raw_dates(spark, raw):
    return {r.archive_date: r.rows for r in ingest.landed_row_counts(spark, raw).collect()}


def test_path_under_two_dates_lands_once_and_a_rerun_keeps_every_row(spark, tmp_path):
    root, raw = str(tmp_path / "src"), str(tmp_path / "raw")
    _write_gz(root, "a/one.json.gz", [json.dumps([OBJ, OBJ, OBJ])])
    _write_gz(root, "a/two.json.gz", [json.dumps([OBJ] * 5)])
    manifest = spark.createDataFrame([("2017-03-01", "a/one.json.gz"), ("2017-03-01", "a/two.json.gz"),
                                      ("2017-04-01", "a/one.json.gz")], "archive_date string, path string")
    first = ingest.ingest_archives(spark, manifest, root, raw).collect()
    assert sorted((r.archive_date, r.path, r.state, r.rows) for r in first) == \
        [("2017-03-01", "a/one.json.gz", "landed", 3), ("2017-03-01", "a/two.json.gz", "landed", 5)]
    again = ingest.ingest_archives(spark, manifest, root, raw).collect()
    assert {r.state for r in again} == {"skipped"}
    assert _raw_dates(spark, raw) == {"2017-03-01": 8}


def test_odd_names_empty_dates_and_a_corrupt_file_do_not_stop_the_others(spark, tmp_path):
    root, raw = str(tmp_path / "src"), str(tmp_path / "raw")
    _write_gz(root, "b/with space+plus.json.gz", [json.dumps([OBJ])])
    _write_gz(root, "b/other.jjson.gz", [json.dumps([OBJ]) + "\t"])
    _write_gz(root, "b/empty.json.gz", ["[]", "[]"])
    _write_gz(root, "b/twice.json.gz", [json.dumps([OBJ]) + json.dumps([OBJ])])
    (tmp_path / "src" / "b" / "corrupt.json.gz").write_bytes(b"\x1f\x8b\x08\x00broken for the test")
    names = {"with space+plus.json.gz": "2017-03-01", "other.jjson.gz": "2017-04-01", "empty.json.gz": "2017-05-01",
             "twice.json.gz": "2017-06-01", "corrupt.json.gz": "2017-07-01"}
    manifest = spark.createDataFrame([(date, f"b/{name}") for name, date in names.items()], "archive_date string, path string")
    report = {r.path[2:]: (r.state, r.bad_lines, r.rows) for r in ingest.ingest_archives(spark, manifest, root, raw).collect()}
    assert report == {"with space+plus.json.gz": ("landed", 0, 1), "other.jjson.gz": ("landed", 0, 1),
                      "empty.json.gz": ("landed", 0, 0), "twice.json.gz": ("failed", 1, None),
                      "corrupt.json.gz": ("failed", None, None)}
    assert _raw_dates(spark, raw) == {"2017-03-01": 1, "2017-04-01": 1}


@pytest.mark.parametrize("root, listed", [
    ("/data/x", "hdfs://host:8020/data/x/a/b.gz"), ("hdfs:///data/x/", "hdfs://host:8020/data/x/a/b.gz"),
    ("s3a://bucket/x", "s3a://bucket/x/a/b.gz"), ("/data/x", "file:///data/x/a/b.gz"), ("file:/data/x", "file:/data/x/a/b.gz")])
def test_paths_are_relative_to_any_form_of_the_root(spark, root, listed):
    row = spark.range(1).select(archives.relative_path(F.lit(listed), root).alias("path")).first()
    assert row.path == "a/b.gz"


def test_both_archive_layouts_give_the_same_rows(spark, tmp_path):
    # Made-up archive lines, some of them deliberately broken.
    good = ['[{"number": "7", "available_bikes": 3}, {"number": 8}]', "[]", '[{"number": 7, "available_bikes": 3}]']
    broken = [good[0], '[{"number": 9}, {"num', good[2]]
    files = {"a.json.gz": "\n".join(good), "b.json.gz": "[\n" + ",\n".join(good) + "\n]\n",
             "c.json.gz": "\n".join(broken), "d.json.gz": "[\n" + ",\n".join(broken) + "\n]",
             "e.json.gz": json.dumps([json.loads(line) for line in good], indent=2),
             "f.json.gz": "[\n" + good[0] + "\n]\n[]", "g.json.gz": "[\n" + good[0] + ",\n{}\n]",
             "h.json.gz": "[[{'number': 7}]]", "i.json.gz": ""}
    for name, text in files.items():
        with gzip.open(tmp_path / name, "wt") as out:
            out.write(text)
    rows = archives.read_mixed_archives(spark, str(tmp_path)).select("path", "station_id", "available_bikes").collect()
    found = {name: sorted((r.station_id, r.available_bikes or 0) for r in rows if r.path == name) for name in files}
    every = [(7, 3), (7, 3), (8, 0)]
    assert found == {n: every if n[0] in "abce" else [] for n in files}


def test_salvage_lands_readable_lines_once(spark, tmp_path):
    root, raw, quarantine = (str(tmp_path / name) for name in ("src", "raw", "quarantine"))
    broken = json.dumps([OBJ])[:-5]
    _write_gz(root, "a/good.json.gz", [json.dumps([OBJ] * 4)])
    _write_gz(root, "a/cut.json.gz", [json.dumps([OBJ, OBJ]), broken, "[]", json.dumps([OBJ, OBJ]), "", json.dumps([OBJ])])
    _write_gz(root, "b/bad.json.gz", ["nothing", "{}"])
    manifest = spark.createDataFrame([("2017-03-01", "a/good.json.gz"), ("2017-03-01", "a/cut.json.gz"), ("2017-04-01", "b/bad.json.gz"),
                                      ("2017-05-01", "b/missing.json.gz")], "archive_date string, path string")
    report = ingest.ingest_archives(spark, manifest, root, raw)
    want = [("a/cut.json.gz", "2017-03-01", 4, 2, 5), ("b/bad.json.gz", "2017-04-01", 0, 2, 0)]
    for _ in range(2):
        assert sorted(tuple(row) for row in ingest.salvage_archives(spark, report, root, raw, quarantine).collect()) == want
        assert _raw_dates(spark, raw) == {"2017-03-01": 9}
        kept = spark.read.parquet(quarantine).select("path", "line_no", "line").collect()
        assert sorted(map(tuple, kept)) == [("a/cut.json.gz", 1, broken), ("a/cut.json.gz", 4, ""), ("b/bad.json.gz", 0, "nothing"),
                                            ("b/bad.json.gz", 1, "{}")]

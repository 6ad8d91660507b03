"""Shared fixtures: one local Spark session, table folders, DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile
import time
from collections import Counter
from datetime import datetime

import duckdb
import pytest

from stationlake.session import build_session

TABLES = ["station_sites", "archive_manifest", "archive_lines", "landed_history",
          "realtime_landed", "station_events", "api_pages"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # Collected timestamps are converted with the process time zone; the lake is UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session("stationlake-tests", master="local[4]",
                            extra={"spark.sql.shuffle.partitions": "8",
                                   "spark.default.parallelism": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stationlake-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.10g}")
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, duck_con, sql: str, ordered: bool = False):
    """Spark result equals the DuckDB result as a bag (or a list when ``ordered``)."""
    got = [tuple(r) for r in spark_df.collect()]
    rel = duck_con.sql(sql)
    want = rel.fetchall()
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in rel.columns]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in want]
    else:
        g, w = as_bag(got), as_bag(want)
        assert g == w, f"only in spark: {list((g - w).items())[:5]} only in duckdb: {list((w - g).items())[:5]}"

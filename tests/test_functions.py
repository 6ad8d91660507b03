"""Native expressions against plain-Python computations."""

from __future__ import annotations

import math
import random
import struct
from fractions import Fraction

from pyspark.sql import functions as F

from stationlake.functions.parsing import is_one_json_value, parse_poll_time, text_to_long
from stationlake.functions.rounding import round_ratio
from stationlake.functions.wkb import LAT_OFFSET, LON_OFFSET, le_double_at


def _specials():
    return [0.0, -0.0, 1.0, -1.0, 2.25, 48.75, 5e-324, -5e-324, 2.2250738585072014e-308,
            1.7976931348623157e308, math.inf, -math.inf, math.nan, 0.1, 1 / 3]


def test_le_double_matches_struct_bit_for_bit(spark):
    rng = random.Random(7)
    values = _specials() + [struct.unpack("<d", rng.getrandbits(64).to_bytes(8, "little"))[0]
                            for _ in range(2000)]
    rows = [(i, bytes(5) + struct.pack("<d", v) + struct.pack("<d", -v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "i int, b binary")
    got = df.select("i", le_double_at(F.col("b"), LON_OFFSET).alias("x"),
                    le_double_at(F.col("b"), LAT_OFFSET).alias("y")).orderBy("i").collect()
    for r in got:
        v = values[r.i]
        if math.isnan(v):
            assert math.isnan(r.x) and math.isnan(r.y)
        else:
            assert struct.pack("<d", r.x) == struct.pack("<d", v)
            assert struct.pack("<d", r.y) == struct.pack("<d", -v)


def test_le_double_short_and_null_blobs(spark):
    full = bytes.fromhex("010100000000000000000002400000000000604840")
    df = spark.createDataFrame([(full,), (full[:13],), (full[:12],), (None,)], "b binary")
    got = df.select(le_double_at(F.col("b"), LON_OFFSET).alias("lon"),
                    le_double_at(F.col("b"), LAT_OFFSET).alias("lat")).collect()
    assert [(r.lon, r.lat) for r in got] == [(2.25, 48.75), (2.25, None), (None, None), (None, None)]


def _half_up(n: int, d: int, factor: int) -> float:
    q = Fraction(factor * n, d) * 100
    r = math.floor(abs(q) + Fraction(1, 2))
    return (r if q >= 0 else -r) / 100


def test_round_ratio_is_exact_half_up(spark):
    rng = random.Random(3)
    pairs = [(29, 200, 1), (1, 8, 1), (31, 40, 100), (0, 5, 100), (5, 0, 1), (-29, 200, 1)]
    pairs += [(rng.randint(0, 10_000), rng.randint(1, 4000), rng.choice([1, 100])) for _ in range(3000)]
    df = spark.createDataFrame(pairs, "n long, d long, f int")
    got = df.select("n", "d", "f",
                    F.when(F.col("f") == 1, round_ratio(F.col("n"), F.col("d")))
                    .otherwise(round_ratio(F.col("n"), F.col("d"), factor=100)).alias("r")).collect()
    for r in got:
        want = None if r.d == 0 else _half_up(r.n, r.d, r.f)
        assert r.r == want, (r.n, r.d, r.f, r.r, want)
    assert _half_up(29, 200, 1) == 0.15


def test_text_to_long_and_poll_time(spark):
    texts = [" 0123", "12_B", "", "abc", "-7", "\t42 ", "12.7", "9223372036854775808", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(text_to_long(F.col("t"))).collect()] == \
        [123, None, None, None, -7, 42, None, None, None]
    times = ["2024-01-01 10:09:59", "2024-01-01T10:09:59", "bad", None]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    got = [r[0] for r in df.select(F.date_format(parse_poll_time(F.col("t")), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == ["2024-01-01 10:09:59", "2024-01-01 10:09:59", None, None]


def test_only_one_whole_json_value_counts(spark):
    texts = ['{"a":1}', ' [1, 2]\t', '{"a":1} x', '{"a":1}{"a":2}', "{'a':1}", "[1] ]", "[1][2]", "", None, "[1", '{"a":1},{"a":2}']
    rows = spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "n int, text string")
    found = rows.select("n", is_one_json_value(F.col("text")).alias("whole")).orderBy("n").collect()
    assert [r.whole for r in found] == [True, True] + [False] * 9

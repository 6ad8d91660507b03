"""Joining readings to the station dimension without letting either side hurt.

The dimension grows with the network (tens of thousands of stations), the
readings with time (billions of rows, and one busy station may hold a
large share of them).  The dimension is broadcast only after its row
count has been checked against a bound; above the bound the join is a
shuffle join in which the readings are salted, so a hot station is spread
over many tasks instead of one, and the dimension is replicated once per
salt value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.session import materialize

# Largest dimension (rows) that is broadcast.  Three 8-byte columns per row:
# 2M rows is under 100 MB on the wire, comfortably inside executor memory.
MAX_BROADCAST_ROWS = 2_000_000

# Number of salt values for the shuffle fallback.
SALT_BUCKETS = 32


def checked_broadcast_join(facts: DataFrame, dim: DataFrame, key, how: str = "left",
                           max_rows: int = MAX_BROADCAST_ROWS,
                           salt_buckets: int = SALT_BUCKETS,
                           dim_rows: int | None = None) -> DataFrame:
    """Join ``facts`` to a dimension that is unique on ``key`` (a column name or a list).

    ``how`` is ``left``, ``inner`` or ``left_anti``.  Unless its row count
    is given, the dimension is materialized once (see
    :func:`stationlake.session.materialize`) and counted; the count decides
    between a broadcast hash join and a salted shuffle join, which return
    the same rows.
    """
    if dim_rows is None:
        dim = materialize(dim)
        dim_rows = dim.count()
    if dim_rows <= max_rows:
        return facts.join(F.broadcast(dim), key, how)
    return salted_join(facts, dim, key, how, salt_buckets)


def _row_salt(df: DataFrame, buckets: int) -> Column:
    """A deterministic salt in [0, buckets) from the whole row, stable across retries."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))


def salted_join(facts: DataFrame, dim: DataFrame, key: str, how: str, buckets: int) -> DataFrame:
    """Shuffle join where each dimension row is copied to every salt value."""
    salted_facts = facts.withColumn("_salt", _row_salt(facts, buckets))
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    keys = [key] if isinstance(key, str) else list(key)
    joined = salted_facts.join(salted_dim, [*keys, "_salt"], how)
    return joined.drop("_salt")

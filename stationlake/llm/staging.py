"""Tables written between the steps of a job, and joins that check a size before they broadcast.

Steps that several later steps read are written as Parquet under the shared
folder that the cluster names in ``spark.checkpoint.dir``.  That cuts the
lineage, survives a lost executor and keeps the data columnar on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.session import run_folder

# Rows of up to about 32 bytes that a join may broadcast: 64 MB at most.
BROADCAST_ROWS = 2_000_000


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and read it from there."""
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def narrow_join(left: DataFrame, staged: DataFrame, keys: str | list[str], how: str = "inner",
                max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``left`` to a staged table of narrow rows.

    The table is broadcast when its row count is within ``max_rows``;
    beyond that it is an ordinary shuffle join with the same result.
    """
    if staged.count() <= max_rows:
        staged = F.broadcast(staged)
    return left.join(staged, keys, how)

"""Readers for tables stored as one Parquet dataset per name under a folder.

``read_table(spark, folder, "landed_history")`` reads
``<folder>/landed_history.parquet``.  The raw zones of a deployed lake
use the same layout, so jobs can run from either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read the Parquet dataset ``name`` under ``folder``, optionally with a schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))

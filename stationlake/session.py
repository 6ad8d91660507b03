"""Session defaults and shared-storage helpers.

All time arithmetic in the lake is UTC, so every entry point pins the
session time zone.  Jobs that must cut lineage or land intermediate
tables put them under the folder the cluster names in
``spark.checkpoint.dir``; that folder must be shared storage that every
executor can reach (HDFS, an object store, a network mount).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar functions and adaptive
# execution (partition coalescing, skew-join splitting, runtime
# broadcast conversion).  Many small files are listed by a few hundred tasks,
# not by one task for each file.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Pin the runtime SQL settings the jobs depend on and return the session."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "stationlake", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the lake's defaults and no web UI."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return apply_defaults(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` on this session.

    Raises when none is set: intermediate tables must never land on a
    machine-local folder of one node.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/stationlake-{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder, as compressed Parquet, and read it from there.

    Used for results that several later steps reuse (the station dimension,
    parsed archive lines): they are computed once, survive executor loss,
    and cut the lineage.  Without a checkpoint folder the DataFrame is
    returned as is.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        return df
    path = run_folder(spark, "step")
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)

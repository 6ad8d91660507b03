"""Live network occupancy per 5-minute bin, updated as events arrive.

The state is one row per bin ever seen (288 a day), so it stays small
without a watermark, and no late event is dropped: a record published
hours late still updates its bin.  Each micro-batch writes the complete
result, replacing the previous one, so a rerun batch is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake.functions.parsing import parse_poll_time
from stationlake.sources.lake import read_or_empty
from stationlake.streaming.events import decode_events

LIVE_OCCUPANCY = "tbin_utc timestamp, readings bigint, bikes bigint, capacity bigint, occupancy_rate double"


def occupancy_by_bin(records: DataFrame) -> DataFrame:
    """Readings, bikes, docks and occupancy per 5-minute bin (batch or stream input)."""
    decoded = decode_events(records).withColumn("tbin", parse_poll_time(F.col("tbin_utc")))
    usable = decoded.where(F.col("tbin").isNotNull() & F.col("bikes").isNotNull()
                           & F.col("capacity").isNotNull() & (F.col("capacity") > 0))
    agg = usable.groupBy(F.col("tbin").alias("tbin_utc")).agg(
        F.count("*").alias("readings"), F.sum("bikes").alias("bikes"), F.sum("capacity").alias("capacity"))
    return agg.withColumn("occupancy_rate",
                          F.lit(100.0) * F.col("bikes").cast("double") / F.col("capacity").cast("double"))


def run_live_occupancy(records: DataFrame, output_path: str, checkpoint_path: str,
                       available_now: bool = True, interval: str = "30 seconds") -> StreamingQuery:
    """Keep ``output_path`` holding the current occupancy per bin of a record stream."""
    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    writer = (occupancy_by_bin(records).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_path).foreachBatch(replace))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_live_occupancy(spark: SparkSession, output_path: str) -> DataFrame:
    return read_or_empty(spark, output_path, spark.createDataFrame([], LIVE_OCCUPANCY).schema)

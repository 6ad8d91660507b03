"""How late readings reach the raw zone after the topic received them, and which never do.

Both the topic and the raw zone are read as streams and joined.  A message is
settled when its row lands, or when the time for that has passed in both
streams; then its state is dropped.  So nothing waits for the end of a stream.
When streams do end, an end mark in each lets the time of the last messages pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake.sources.lake import read_or_empty

MAX_DELAY_HOURS = 2

MESSAGES = "station_id bigint, ts_utc timestamp"
LANDINGS = "station_id bigint, ts_utc timestamp, landed_at timestamp"
# Station of the end mark; real ones are positive.
END_MARK = -1


def end_mark(spark: SparkSession, last: DataFrame, max_delay_hours: int = MAX_DELAY_HOURS) -> DataFrame:
    """The row to send after the ``last`` times (one column) of both streams, in the form of a landing."""
    after = F.max(last.columns[0]) + F.make_interval(hours=F.lit(2 * max_delay_hours + 1))
    return last.agg(after.alias("ts_utc")).select(F.lit(END_MARK).cast("long").alias("station_id"), "ts_utc",
                                                  F.col("ts_utc").alias("landed_at"))


def settle_messages(messages: DataFrame, landings: DataFrame, max_delay_hours: int = MAX_DELAY_HOURS) -> DataFrame:
    """``station_id, ts_utc, landed_at`` per message and landing, null for a message that is lost.

    ``messages`` come in order of ``ts_utc``, when they were published, and
    ``landings`` in order of ``landed_at``.
    """
    sent = messages.withWatermark("ts_utc", "0 seconds").alias("sent")
    arrived = landings.withWatermark("landed_at", "0 seconds").alias("arrived")
    same = (F.col("sent.station_id") == F.col("arrived.station_id")) & (F.col("sent.ts_utc") == F.col("arrived.ts_utc"))
    in_time = (F.col("landed_at") >= F.col("sent.ts_utc")) & (
        F.col("landed_at") <= F.col("sent.ts_utc") + F.expr(f"INTERVAL {max_delay_hours} HOURS"))
    return sent.join(arrived, same & in_time, "left_outer").select("sent.station_id", "sent.ts_utc", "landed_at")


def run_delivery(messages: DataFrame, landings: DataFrame, settled_path: str, checkpoint_path: str, available_now: bool = True,
                 interval: str = "1 minute", max_delay_hours: int = MAX_DELAY_HOURS) -> StreamingQuery:
    """Start appending settled messages to a table."""
    writer = (settle_messages(messages, landings, max_delay_hours).writeStream.format("parquet").outputMode("append")
              .option("path", settled_path).option("checkpointLocation", checkpoint_path))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def delivery_delays(settled: DataFrame) -> DataFrame:
    """Messages ``published``, ``landed`` and ``lost`` per hour, and the mean and greatest delay of those that landed.

    A message delivered or landed several times counts once, with its earliest landing.
    """
    messages = settled.where(F.col("station_id") != END_MARK).groupBy("station_id", "ts_utc").agg(F.min("landed_at").alias("landed_at"))
    delay = (F.unix_micros("landed_at") - F.unix_micros("ts_utc")) / 1e6
    return messages.groupBy(F.date_trunc("hour", "ts_utc").alias("hour")).agg(
        F.count("*").alias("published"), F.count("landed_at").alias("landed"), F.count_if(F.col("landed_at").isNull()).alias("lost"),
        F.avg(delay).alias("mean_delay_s"), F.max(delay).alias("max_delay_s"))


def read_settled(spark: SparkSession, settled_path: str) -> DataFrame:
    return read_or_empty(spark, settled_path, spark.createDataFrame([], LANDINGS).schema)

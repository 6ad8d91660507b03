"""The consumer: land decoded topic records as raw realtime Parquet.

Structured Streaming gives the consumer its guarantees: positions are
kept in the checkpoint and committed only after a micro-batch's files
are committed, so a restart resumes where the last committed batch ended
and the file sink's log keeps a rerun batch from landing twice.  An
empty batch writes nothing.  ``availableNow`` drains what is there and
stops; a processing-time trigger keeps polling until ``stop()``.
"""

from __future__ import annotations

import threading
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from stationlake.sources.lake import read_raw_realtime
from stationlake.streaming.events import decode_events

METRICS_NAME = "decode_events"


class MalformedCounter(StreamingQueryListener):
    """Adds up the malformed messages of one run, batch by batch."""

    def __init__(self, metrics_name: str):
        self.metrics_name = metrics_name
        self.malformed = 0
        self.run_id: str | None = None
        self.ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        row = (event.progress.observedMetrics or {}).get(self.metrics_name)
        if row is not None:
            self.run_id = str(event.progress.runId)
            self.malformed += row["malformed"] or 0

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if self.run_id in (None, str(event.runId)):
            self.ended.set()


@dataclass
class ConsumerRun:
    query: StreamingQuery
    landing_path: str
    counter: MalformedCounter

    def malformed(self, patience: float = 30.0) -> int:
        """Malformed messages of all micro-batches that this run has finished.

        Progress is reported with a short delay; once the run has stopped,
        this waits up to ``patience`` seconds for the last report.
        """
        if not self.query.isActive:
            self.counter.ended.wait(patience)
        return self.counter.malformed


def land_event_stream(records: DataFrame, landing_path: str, checkpoint_path: str,
                      available_now: bool = True, interval: str = "0 seconds") -> ConsumerRun:
    """Start landing decoded ``records`` (a stream) as ZSTD Parquet under ``landing_path``.

    A run that keeps polling starts a batch as soon as the source offers
    one, so the source's own record count and delay decide when to flush.
    """
    counter = MalformedCounter(f"{METRICS_NAME}_{uuid.uuid4().hex[:12]}")
    records.sparkSession.streams.addListener(counter)
    decoded = decode_events(records, observation=counter.metrics_name)
    writer = (decoded.writeStream.format("parquet").outputMode("append")
              .option("path", landing_path).option("compression", "zstd")
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return ConsumerRun(writer.start(), landing_path, counter)


def drain(run: ConsumerRun) -> ConsumerRun:
    """Wait until a draining run has landed everything and stopped."""
    run.query.awaitTermination()
    if run.query.exception() is not None:
        raise run.query.exception()
    return run


def read_landed(spark: SparkSession, landing_path: str) -> DataFrame:
    """Landed raw realtime rows (committed files only)."""
    return read_raw_realtime(spark, landing_path)

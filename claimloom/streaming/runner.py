"""Helpers to start streaming queries and identify micro-batches so that replays can be detected.

Every job takes ``every``, its trigger interval. If omitted, the job processes all available data
(``availableNow``) and stops, and can be resumed later from its checkpoint.
"""

import logging
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from claimloom.functions.time import HOUR, interval
from claimloom.sources.files import Folder

logger = logging.getLogger(__name__)

# How long a running stream keeps the state of its earlier batches, for jobs that still read it.
STATE_RETENTION = 6 * HOUR

_BATCH_BYTES_PER_CORE = 256 * 2**20
_LISTENER_TIMEOUT_SECONDS = 60
_COMPRESS_CACHE_KEY = "spark.sql.inMemoryColumnarStorage.compressed"
_SNAPSHOT_SETTINGS = {
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.stateStore.minDeltasForSnapshot": "1",
}


@dataclass(frozen=True)
class Batch:
    """A micro-batch identifier. Includes the stream ID, as each checkpoint numbers batches from 0."""

    stream: str
    number: int

    @property
    def name(self) -> str:
        """A unique name that sorts in batch order within the stream."""
        return f"{self.stream}-{self.number:09d}"

    @property
    def previous(self) -> "Batch | None":
        """The previous batch, or ``None`` for the first batch."""
        return Batch(self.stream, self.number - 1) if self.number else None


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch, scaled to the cluster's parallelism."""
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE


@contextmanager
def snapshotting_state(spark: SparkSession, every: timedelta | None) -> Iterator[None]:
    """Snapshot the state store on commit for ``availableNow`` queries started in this context.

    Spark takes snapshots on a background timer that does not fire during a short run, so each
    restart would replay all state changes from earlier runs. Existing session settings are preserved.
    """
    settings = _SNAPSHOT_SETTINGS if every is None else {}
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class _BatchCountsListener(StreamingQueryListener):
    """Logs and stores a query's observed counts and watermark drop count for each batch."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self.query_name = f"claimloom-{uuid.uuid4().hex}"
        self.totals = Counter()
        self.ended = threading.Event()
        self._run = None

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.query_name:
            self._run = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress, counts = event.progress, Counter()
        if progress.runId != self._run or not progress.numInputRows:
            return
        for metrics in progress.observedMetrics.values():
            counts.update(metrics if isinstance(metrics, dict) else metrics.asDict())
        dropped_counts = (
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        counts["dropped_by_watermark"] = sum(dropped_counts)
        self.totals.update(counts)
        logger.info(
            "Stream %s, batch %s: %s", progress.id, progress.batchId, dict(counts)
        )
        filename = f"{Batch(str(progress.id), progress.batchId).name}.json"
        if not (self.folder / filename).exists():
            self.folder.write_json(filename, counts)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run:
            self.ended.set()


_QUERY_LISTENERS: dict[str, _BatchCountsListener] = {}


def write_parquet_stream(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    every: timedelta | None,
    counts: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder exactly once.

    If ``counts`` is given, each batch's counts are written to that folder as a JSON file.
    """
    writer = stream.writeStream.format("parquet").option("path", path)
    if counts:
        listener = _BatchCountsListener(Folder(stream.sparkSession, counts))
        stream.sparkSession.streams.addListener(listener)
        _QUERY_LISTENERS[listener.query_name] = listener
        writer = writer.queryName(listener.query_name)
    return _start_query(writer, checkpoint, every)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, Batch], None],
    checkpoint: str,
    every: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch. The same batch is replayed after a failure."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Per-batch caches are too short-lived to be worth compressing. Affects only the query's session.
        conf = batch_df.sparkSession.conf
        conf.set(_COMPRESS_CACHE_KEY, conf.get(_COMPRESS_CACHE_KEY, "false"))
        stream_id = Folder(stream.sparkSession, checkpoint).read_json("metadata")["id"]
        handler(batch_df, Batch(stream_id, batch_id))

    return _start_query(
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint,
        every,
    )


def await_query(query: StreamingQuery) -> dict[str, int]:
    """Wait for a query to terminate and return the total counts recorded during this run."""
    listener = _QUERY_LISTENERS.pop(query.name, None)
    try:
        query.awaitTermination()
    finally:
        if listener:
            listener.ended.wait(_LISTENER_TIMEOUT_SECONDS)
            listener.folder.spark.streams.removeListener(listener)
    return dict(listener.totals) if listener else {}


def _start_query(
    writer: DataStreamWriter, checkpoint: str, every: timedelta | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True} if every is None else {"processingTime": interval(every)}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()

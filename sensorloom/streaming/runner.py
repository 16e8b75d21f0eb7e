"""Helpers to start streaming queries, await their termination, and report their metrics."""

import logging
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sensorloom.functions.times import format_duration
from sensorloom.scratch import passing_scratch
from sensorloom.session import SHUFFLE_PARTITIONS, preferring, get_shuffle_partitions
from sensorloom.sources.topics import Start, Topic
from sensorloom.storage.database import Database
from sensorloom.storage.tables import TableSpec

log = logging.getLogger(__name__)

# Receives a micro-batch and a label, an idempotency key that is stable across retries.
Sink = Callable[[DataFrame, str], None]

_STREAMING = "org.apache.spark.sql.execution.streaming"
_STREAM_SETTINGS = {
    # Keep state off-heap, and upload only the changelog at each checkpoint.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge session windows locally, so high-volume devices shuffle sessions instead of readings.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# A plain rename is atomic on a mounted disk. Spark's default manager shells out for each rename.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def read_topic_stream(
    topic: Topic, database: Database, start_at: Start = Start.EARLIEST
) -> DataFrame:
    """Read ``topic`` as a streaming DataFrame, for jobs that checkpoint in ``database``."""
    return topic.stream(database.spark, start_at, database.progress_folder("source"))


def start(
    stream_df: DataFrame,
    database: Database,
    job_name: str,
    sink: Sink,
    trigger_interval: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start writing ``stream_df`` to ``sink``, resuming from the checkpoint for ``job_name``.

    The query runs every ``trigger_interval``. If unset, it processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so a new checkpoint cannot reuse earlier labels.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with passing_scratch():
            sink(batch_df, f"{query_id.replace('-', '')[:12]}_{batch_id}")

    trigger = (
        {"processingTime": format_duration(trigger_interval)}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint = database.progress_folder(job_name)
    disk_settings = _MOUNTED_DISK_SETTINGS if checkpoint.startswith("file:") else {}
    shuffle_settings = {
        SHUFFLE_PARTITIONS: str(get_shuffle_partitions(stream_df.sparkSession))
    }
    with preferring(
        stream_df.sparkSession, _STREAM_SETTINGS | disk_settings | shuffle_settings
    ):
        return (
            stream_df.writeStream.queryName(f"{database.name}.{job_name}")
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )


def start_appending(
    stream_df: DataFrame,
    database: Database,
    spec: TableSpec,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Append each row of a stream to a table exactly once."""
    return start(
        stream_df, database, spec.name, database.table(spec).append, trigger_interval
    )


@dataclass(frozen=True)
class RunReport:
    """Metrics for a single run of a streaming query.

    Spark drops late data after pre-aggregating it, so ``late_rows_dropped`` counts partial
    aggregates. It is positive if and only if readings were dropped.
    """

    query: str
    deliveries: int
    input_rows: int
    late_rows_dropped: int
    state_rows: int


def await_queries(*queries: StreamingQuery, fail_fast: bool = True) -> list[RunReport]:
    """Wait for all ``queries`` to terminate, logging dropped late rows, and raise any failure.

    With ``fail_fast`` a failure stops the other queries; otherwise they run until they terminate.
    """
    trackers = [_ProgressTracker(query) for query in queries]
    try:
        while active_queries := [query for query in queries if query.isActive]:
            if fail_fast and any(query.exception() for query in queries):
                break
            with suppress(StreamingQueryException):
                active_queries[0].awaitTermination(1)
            for tracker in trackers:
                tracker.catch_up()
        for query in queries:
            if error := query.exception():
                raise error
        return [tracker.catch_up() for tracker in trackers]
    finally:
        for query in queries:
            query.stop()


class _ProgressTracker:
    """Accumulates a query's metrics as it runs, since Spark retains only recent progress updates."""

    def __init__(self, query: StreamingQuery):
        self._query = query
        self._last_batch = -1
        self._report = RunReport(query.name, 0, 0, 0, 0)

    def catch_up(self) -> RunReport:
        for progress in self._query.recentProgress:
            if (
                progress.batchId <= self._last_batch
                or "addBatch" not in progress.durationMs
            ):
                continue
            self._last_batch = progress.batchId
            dropped_count = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if dropped_count:
                log.warning(
                    "%s dropped %d late rows in delivery %d",
                    progress.name,
                    dropped_count,
                    progress.batchId,
                )
            self._report = RunReport(
                self._report.query,
                self._report.deliveries + (progress.numInputRows > 0),
                self._report.input_rows + progress.numInputRows,
                self._report.late_rows_dropped + dropped_count,
                sum(state.numRowsTotal for state in progress.stateOperators),
            )
        return self._report

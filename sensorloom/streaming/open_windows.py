"""Tumbling window aggregation for a streaming query with multiple outputs.

A streaming aggregation emits only its windows, so a second output would need a second query that
reads and parses the topic again. Instead, this module runs a batch aggregation over each micro-batch
and the windows left open by the previous one. The output matches ``windows.closed_windows``.
"""

import dataclasses
import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, unix_micros, when

from sensorloom.functions.times import floor_time, to_micros, shift_time
from sensorloom.functions.values import merged_statistics, sum_or_zero
from sensorloom.schemas import SERIES, VALUE_STATISTICS
from sensorloom.scratch import cached
from sensorloom.session import preferring
from sensorloom.storage.database import Database
from sensorloom.storage.tables import TableSpec, by_hash
from sensorloom.streaming.runner import Sink

log = logging.getLogger(__name__)

# The latest reading's window is always open, so the watermark can be derived from this table.
OPEN_WINDOWS = TableSpec(
    name="open_windows",
    columns=(
        "device_id string, sensor_type string, window_end timestamp, latest_time timestamp, "
        f"last_arrival_time timestamp, last_offset bigint, {VALUE_STATISTICS}"
    ),
    partitioning=by_hash("device_id", buckets=1),
    order=SERIES,
)

# Without this, cached windows keep all shuffle partitions and every micro-batch writes a file for each.
_COALESCE_PARTITIONS_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


class WindowAggregator:
    """Aggregates readings by series and window, and emits each window to ``sink`` when it closes.

    ``arrival`` names the column that defines arrival order. Jobs that share a database each need a
    unique state table ``name``. ``dropped`` counts the late readings dropped in this run.
    """

    def __init__(
        self,
        database: Database,
        sink: Sink,
        window_duration: timedelta,
        allowance: timedelta,
        arrival: str = "msg_offset",
        name: str = OPEN_WINDOWS.name,
    ):
        self._table = database.table(dataclasses.replace(OPEN_WINDOWS, name=name))
        self._sink = sink
        self._length = window_duration
        self._allowance = allowance
        self._arrival = arrival
        self.dropped = 0

    def __len__(self) -> int:
        return self._table.read().count()

    def add(self, readings: DataFrame, label: str) -> None:
        """Process a micro-batch. State is saved last, so a retry sees the same open windows."""
        if self._table.has_load(label):
            return
        self._table.drop_superseded()
        open_windows = self._table.read()
        max_event_time = F.max(unix_micros("latest_time"))
        is_late = self._is_closed(open_windows.agg(max_event_time).first()[0])
        with (
            preferring(readings.sparkSession, _COALESCE_PARTITIONS_SETTINGS),
            cached(self._aggregate(readings, open_windows)) as windows,
        ):
            late_count_expr = sum_or_zero(when(is_late, col("reading_count")))
            max_event_micros, late_count = windows.agg(
                max_event_time, late_count_expr
            ).first()
            self._sink(
                windows.filter(self._is_closed(max_event_micros) & ~is_late), label
            )
            self._table.replace(
                None, windows.filter(~self._is_closed(max_event_micros)), label
            )
        if late_count:
            self.dropped += late_count
            log.warning("dropped %d late readings in delivery %s", late_count, label)

    def _is_closed(self, max_event_micros: int | None) -> Column:
        if max_event_micros is None:
            return lit(False)
        return unix_micros("window_end") <= max_event_micros - to_micros(
            self._allowance
        )

    def _aggregate(self, readings: DataFrame, open_windows: DataFrame) -> DataFrame:
        partial_aggregates = readings.select(
            *SERIES,
            shift_time(floor_time("reading_time", self._length), self._length).alias(
                "window_end"
            ),
            *(
                col("reading_time").alias(name)
                for name in ("latest_time", "last_arrival_time")
            ),
            col(self._arrival).alias("last_offset"),
            *(
                col("value").alias(name)
                for name in ("min_value", "max_value", "avg_value")
            ),
            lit(1).alias("reading_count"),
        )
        return (
            partial_aggregates.unionByName(open_windows)
            .groupBy(*SERIES, "window_end")
            .agg(
                F.max("latest_time").alias("latest_time"),
                max_by("last_arrival_time", "last_offset").alias("last_arrival_time"),
                F.max("last_offset").alias("last_offset"),
                *merged_statistics(),
            )
        )

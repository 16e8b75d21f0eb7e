"""Deadband compression: retain a reading only after a significant change or a timeout.

Whether a reading is retained depends on the last retained reading (the anchor), so each series must
be processed in order. A series split into slices is still compressed exactly, and in parallel. Each
slice first lists the few candidates for its first retained reading, along with the final anchor
each would produce. A sequential pass over these lists then resolves each slice's start offset.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_micros, unix_micros

from sensorloom.functions.times import MINUTE, to_micros
from sensorloom.functions.values import is_finite
from sensorloom.operators.slicing import SLICE, Slicing
from sensorloom.schemas import SERIES, TIME_ORDER

_GROUP_KEY = (*SERIES, SLICE)
_GROUP_SCHEMA = f"device_id string, sensor_type string, {SLICE} int"
_ENTRIES_SCHEMA = (
    f"{_GROUP_SCHEMA}, size bigint, positions array<bigint>, times array<bigint>, "
    "levels array<double>, exit_times array<bigint>, exit_levels array<double>"
)
_STARTS_SCHEMA = f"{_GROUP_SCHEMA}, skipped_first bigint, skipped_after bigint"
_RETAINED_SCHEMA = (
    "reading_id bigint, device_id string, sensor_type string, time bigint, value double, "
    "represented_count bigint"
)


def apply_deadband(
    readings: DataFrame, tolerance: float = 0.5, max_hold: timedelta = 10 * MINUTE
) -> DataFrame:
    """Compress each series with a deadband filter.

    A reading is retained if it differs from the last retained one by more than ``tolerance`` or is
    at least ``max_hold`` later. ``represented_count`` counts it and the readings skipped after it.
    """
    if tolerance < 0 or max_hold <= timedelta(0):
        raise ValueError(
            "the tolerance must be at least zero, and the holding time above it"
        )
    deadband = _DeadbandFilter(tolerance, to_micros(max_hold))
    slicing = Slicing.of(readings, SERIES, TIME_ORDER)
    sliced = slicing.assign(readings.where(is_finite())).select(
        *_GROUP_KEY, "reading_id", unix_micros("reading_time").alias("time"), "value"
    )
    if slicing.cuts:
        start_offsets = (
            sliced.where(slicing.is_cut())
            .groupBy(*_GROUP_KEY)
            .applyInArrow(lambda table: deadband.list_entries(table), _ENTRIES_SCHEMA)
            .repartition(*SERIES)
            .sortWithinPartitions(*_GROUP_KEY)
            .mapInPandas(deadband.settle_starts, _STARTS_SCHEMA)
        )
        sliced = slicing.hand_over(sliced, start_offsets)
    retained = sliced.groupBy(*_GROUP_KEY).applyInArrow(
        lambda table: deadband.thin_slice(table), _RETAINED_SCHEMA
    )
    return retained.withColumn("time", timestamp_micros("time")).withColumnRenamed(
        "time", "reading_time"
    )


@dataclass(frozen=True)
class _DeadbandFilter:
    tolerance: float
    hold: int

    def is_news(self, time, value, anchor_time, anchor_value):
        return (abs(value - anchor_value) > self.tolerance) | (
            time - anchor_time >= self.hold
        )

    def thin_slice(self, table: pa.Table) -> pa.Table:
        table, times, values = _sort_readings(table)
        first_row = table.slice(0, 1).to_pylist()[0]
        start = first_row.get("skipped_first") or 0
        skipped_after = first_row.get("skipped_after") or 0
        retained_indices = start + self._kept(times[start:], values[start:])
        counts = np.diff(retained_indices, append=len(times) + skipped_after)
        projected = table.select(["reading_id", *SERIES, "time", "value"])
        return projected.take(retained_indices).append_column(
            "represented_count", pa.array(counts)
        )

    def list_entries(self, table: pa.Table) -> pa.Table:
        """List candidates for the slice's first retained reading, each with its final anchor."""
        table, times, values = _sort_readings(table)
        cummax = np.maximum.accumulate(values)
        cummin = np.minimum.accumulate(values)
        # All readings before a candidate must fit within one deadband and hold period, and the
        # candidate must have a later timestamp or set a new maximum or minimum.
        prefix_fits = (
            (cummax - cummin <= 2.001 * self.tolerance) & (times < times[0] + self.hold)
        )[:-1]
        extends_range = (
            (np.diff(times) > 0)
            | (cummax[1:] > cummax[:-1])
            | (cummin[1:] < cummin[:-1])
        )
        entry_indices = np.flatnonzero(
            np.concatenate([[True], prefix_fits & extends_range])
        )
        exit_indices = self._last_kept(times, values)[entry_indices]
        candidates = {
            "positions": entry_indices,
            "times": times[entry_indices],
            "levels": values[entry_indices],
            "exit_times": times[exit_indices],
            "exit_levels": values[exit_indices],
        }
        group_key = {name: table[name].slice(0, 1) for name in _GROUP_KEY}
        return pa.table(
            {
                **group_key,
                "size": [len(times)],
                **{k: [v] for k, v in candidates.items()},
            }
        )

    def settle_starts(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Count the readings skipped before each slice's first retained one and after its end."""
        start_offsets = []
        series_key = None
        anchor = None
        anchor_slice = None
        for summary in (row for batch in batches for row in batch.to_dict("records")):
            if series_key != (series_key := tuple(summary[name] for name in SERIES)):
                matches = [0]
            else:
                matches = np.flatnonzero(
                    self.is_news(summary["times"], summary["levels"], *anchor)
                )
            skipped = (
                summary["positions"][matches[0]] if len(matches) else summary["size"]
            )
            if skipped:
                anchor_slice["skipped_after"] += skipped
            group_key = {name: summary[name] for name in _GROUP_KEY}
            start_offsets.append(
                {**group_key, "skipped_first": skipped, "skipped_after": 0}
            )
            if len(matches):
                anchor = (
                    summary["exit_times"][matches[0]],
                    summary["exit_levels"][matches[0]],
                )
                anchor_slice = start_offsets[-1]
        if start_offsets:
            yield pd.DataFrame(start_offsets)

    def _successors(self, times: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the next retained index with each reading as anchor, or ``len(times)`` if none."""
        return np.minimum(
            np.searchsorted(times, times + self.hold),
            _find_next_outside_tolerance(values, self.tolerance),
        )

    def _kept(self, times: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return retained indices by following successors from index 0 with pointer doubling."""
        size = len(times)
        chain = np.zeros(1, np.int64)
        jump_table = np.append(self._successors(times, values), size)
        while chain[-1] < size:
            chain = np.concatenate([chain, jump_table[chain]])
            jump_table = jump_table[jump_table]
        return chain[chain < size]

    def _last_kept(self, times: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the slice's last retained index with each reading as the starting anchor."""
        size = len(times)
        successors = self._successors(times, values)
        last_indices = np.where(successors < size, successors, np.arange(size))
        for _ in range(size.bit_length()):
            last_indices = last_indices[last_indices]
        return last_indices


def _sort_readings(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    table = table.sort_by([("time", "ascending"), ("reading_id", "ascending")])
    return table, table["time"].to_numpy(), table["value"].to_numpy()


def _find_next_outside_tolerance(values: np.ndarray, tolerance: float) -> np.ndarray:
    """For each value, find the next index differing by over ``tolerance``, or ``len(values)``.

    The vectorized search uses min/max segment trees to skip aligned blocks that are within
    tolerance, first in increasing and then in decreasing block size.
    """
    size = len(values)
    height = size.bit_length()
    padded = np.pad(values, (0, 2**height - size), constant_values=np.inf)
    max_tree, min_tree = [padded], [padded]
    for _ in range(height - 1):
        max_tree.append(np.maximum(max_tree[-1][::2], max_tree[-1][1::2]))
        min_tree.append(np.minimum(min_tree[-1][::2], min_tree[-1][1::2]))

    def is_in_band(level: int, blocks: np.ndarray) -> np.ndarray:
        return (
            np.maximum(
                max_tree[level][blocks] - values, values - min_tree[level][blocks]
            )
            <= tolerance
        )

    position = np.arange(1, size + 1)
    for level in range(height):
        starts_odd_block = (position & -position) == 1 << level
        position += (starts_odd_block & is_in_band(level, position >> level)) * (
            1 << level
        )
    for level in reversed(range(height)):
        starts_block = position % (1 << level) == 0
        position += (starts_block & is_in_band(level, position >> level)) * (1 << level)
    return position

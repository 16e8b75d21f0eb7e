"""Helpers for running built-in jobs on small datasets to compare with hand-computed results."""

from collections.abc import Callable
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

from tests.rows import time_at, make_reading, collect_sorted_tuples, write_dataset

MINUTE, HOUR, DAY = 60, 3600, 86_400


def make_series(
    *points: tuple[float, float], device: str = "a", **overrides
) -> list[dict]:
    """Build readings from (seconds, value) pairs, assigning IDs in input order."""
    return [
        make_reading(n, *point, device, **overrides)
        for n, point in enumerate(points, 1)
    ]


def assign_reading_ids(*groups: list[dict]) -> list[dict]:
    """Concatenate groups of readings and assign sequential IDs starting at 1."""
    rows = (row for group in groups for row in group)
    return [row | {"reading_id": reading_id} for reading_id, row in enumerate(rows, 1)]


def make_aggregate_row(
    insert_seq: int, seconds: float, value: float, count: int = 1, **overrides
) -> dict:
    statistics = dict.fromkeys(("min_value", "max_value", "avg_value"), float(value))
    key = {
        "event_time": time_at(seconds),
        "device_id": "a",
        "sensor_type": "temperature",
    }
    return {
        "insert_seq": insert_seq,
        **key,
        **statistics,
        "reading_count": count,
        **overrides,
    }


def make_anomaly_row(seconds: float, value: float, device_id: str = "a") -> dict:
    return {
        "anomaly_time": time_at(seconds),
        "device_id": device_id,
        "sensor_type": "temperature",
        "sensor_value": float(value),
        "threshold_min": 0.0,
        "threshold_max": 100.0,
        "anomaly_reason": "Below Threshold" if value < 0 else "Above Threshold",
    }


class JobRunner:
    def __init__(self, spark: SparkSession, parent_dir: Path):
        self._spark, self._parent = spark, parent_dir

    def __call__(
        self, job: Callable, columns: str, readings=(), **tables
    ) -> list[tuple]:
        """Run the job and return `columns` as sorted tuples, rounding doubles to six decimals."""
        dataset_dir = self._parent / uuid4().hex
        dataset_dir.mkdir()
        result_df = job(
            self._spark, write_dataset(dataset_dir, sensor_readings=readings, **tables)
        )
        return [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in collect_sorted_tuples(result_df, *columns.split())
        ]

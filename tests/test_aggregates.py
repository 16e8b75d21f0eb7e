"""Boundary tests for window aggregates and threshold anomalies."""

import math

import pytest

from sensorloom.analytics import aggregates
from sensorloom.analytics.aggregates import (
    EventTime,
    to_table_rows,
    aggregate_by_window,
)
from sensorloom.functions.times import HOUR
from sensorloom.functions.values import STATISTIC_COLUMNS, Bounds
from sensorloom.schemas import SERIES
from sensorloom.sources.dataset import Dataset
from tests.compare import assert_same_rows
from tests.rows import time_at, frame, make_reading, collect_sorted_tuples


def test_window_includes_start_and_excludes_end(spark):
    times = [-0.001, 0, 59.999, 60]
    readings = frame(
        spark,
        [make_reading(reading_id, time, 1) for reading_id, time in enumerate(times)],
    )
    actual = collect_sorted_tuples(
        aggregate_by_window(readings), "window_start", "window_end", "reading_count"
    )
    assert actual == [
        (time_at(-60), time_at(0), 1),
        (time_at(0), time_at(60), 2),
        (time_at(60), time_at(120), 1),
    ]


@pytest.mark.parametrize(
    "values, expected",
    [
        ([-3, -1], (-3, -1, -2, 2)),
        ([5, math.nan], (math.nan, math.nan, math.nan, 2)),
        ([math.inf, -math.inf], (-math.inf, math.inf, math.nan, 2)),
    ],
)
def test_statistics_follow_floating_point_rules(spark, values, expected):
    readings = frame(
        spark,
        [make_reading(reading_id, 0, value) for reading_id, value in enumerate(values)],
    )
    (actual,) = collect_sorted_tuples(aggregate_by_window(readings), *STATISTIC_COLUMNS)
    assert actual == pytest.approx(expected, nan_ok=True)


@pytest.mark.parametrize(
    "meaning, seconds",
    [(EventTime.LAST_ARRIVAL, 30), (EventTime.LATEST, 59), (EventTime.WINDOW_END, 60)],
)
def test_event_time_follows_mode_and_is_truncated_to_seconds(spark, meaning, seconds):
    windows = aggregate_by_window(
        frame(spark, [make_reading(1, 59.999, 1), make_reading(2, 30.5, 1)])
    )
    assert collect_sorted_tuples(to_table_rows(windows, meaning), "event_time") == [
        (time_at(seconds),)
    ]


def test_hourly_rollup_of_minutes_matches_direct_aggregation(spark, awkward_dir):
    readings = Dataset(spark, awkward_dir).readings
    columns = [*SERIES, "window_start", *STATISTIC_COLUMNS]
    hourly_rollup = aggregates.rollup(
        aggregates.build_minute_aggregates(readings), HOUR, "window_start"
    )
    assert_same_rows(
        hourly_rollup.select(columns),
        aggregate_by_window(readings, HOUR).select(columns),
    )


@pytest.mark.parametrize("low, high", [(1, 0), (math.nan, 1)])
def test_bounds_reject_invalid_range(low, high):
    with pytest.raises(ValueError, match="not a range"):
        Bounds(low, high)

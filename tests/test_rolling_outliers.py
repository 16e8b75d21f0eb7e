"""Tests for rolling outliers: shuffle volume, and baselines with boundaries, duplicates and nulls."""

import pytest
from pyspark.sql import DataFrame

from sensorloom.analytics.outliers import find_rolling_outliers
from sensorloom.operators.slicing import SLICE_ROWS_SETTING
from sensorloom.session import preferring
from tests.rows import frame, make_reading, collect_sorted_tuples


def measure_shuffle_rows(df: DataFrame) -> list[int]:
    """Execute a linear query plan and return the number of records written by each shuffle."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    counts = []
    while node.children().nonEmpty():
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        node = node.children().head()
    return counts


def test_most_readings_are_shuffled_only_once(spark):
    readings = [make_reading(n, 10 * n, n % 7) for n in range(960)]
    with preferring(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert measure_shuffle_rows(find_rolling_outliers(frame(spark, readings))) == [
            1.25 * len(readings)
        ]


@pytest.mark.parametrize("slice_rows", [7, 20, 10**6])
def test_baseline_lookback_spans_slice_boundaries(spark, slice_rows):
    rows = []
    for block in range(9):
        device, start = f"device {block}", 600 * block + 300
        rows += [
            make_reading(100 * block + n, start, 49 + n % 2 * 2, device)
            for n in range(10)
        ]
        rows.append(make_reading(100 * block + 10, start + 600, 60, device))
    with preferring(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        actual = collect_sorted_tuples(
            find_rolling_outliers(frame(spark, rows)), "reading_id", "z_score"
        )
    assert actual == [(100 * block + 10, pytest.approx(90**0.5)) for block in range(9)]


def test_counts_duplicates_and_groups_null_device_or_time_separately(spark):
    baseline_rows = [make_reading(1, 0, 49), make_reading(2, 0, 51)] * 10
    rows = [
        *baseline_rows,
        make_reading(3, 1, 60),
        make_reading(3, 1, 60),
        make_reading(4, 0, 0) | {"value": None},
    ]
    rows += [
        row | {"device_id": None} for row in (*baseline_rows, make_reading(5, 1, 60))
    ]
    rows += [
        row | {"reading_time": None} for row in (*baseline_rows, make_reading(6, 1, 90))
    ]
    actual = collect_sorted_tuples(
        find_rolling_outliers(frame(spark, rows)), "reading_id", "baseline_count"
    )
    assert actual == [(3, 20), (3, 20), (5, 20), (6, 21)]
    assert find_rolling_outliers(frame(spark, [])).isEmpty()

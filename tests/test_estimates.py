"""Tests for the error bounds of approximate jobs against exact results computed in Python."""

import math
from collections import defaultdict

import pytest

from sensorloom.analytics.dashboards import PERCENTILES
from sensorloom.functions.times import EPOCH, HOUR
from sensorloom.plans import dashboards
from tests.rows import collect_dicts, read_table_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def floor_time(timestamp, interval):
    return timestamp - (timestamp - EPOCH) % interval


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in sorted(
        (
            row
            for row in read_table_rows(data_dir, "sensor_readings")
            if math.isfinite(row["value"])
        ),
        key=lambda row: row["value"],
    ):
        groups[row["location"], row["sensor_type"], row["reading_time"].date()].append(
            row["value"]
        )

    actual = collect_dicts(dashboards.approx_value_percentiles(spark, data_dir))
    assert len(actual) == len(groups)
    for row in actual:
        values = groups[row["location"], row["sensor_type"], row["reading_date"]]
        assert row["reading_count"] == len(values)
        for name, quantile in PERCENTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(values)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(values)), len(values))
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_active_device_counts_are_within_five_percent(spark, data_dir):
    hourly_devices = defaultdict(list)
    for row in read_table_rows(data_dir, "stored_aggregates"):
        hourly_devices[row["sensor_type"], floor_time(row["event_time"], HOUR)].append(
            row["device_id"]
        )

    actual = collect_dicts(dashboards.approx_active_devices(spark, data_dir))
    assert len(actual) == len(hourly_devices)
    for row in actual:
        hour_starts = [row["hour_start"] - offset * HOUR for offset in range(24)]
        trailing_24h = [
            hourly_devices.get((row["sensor_type"], start), []) for start in hour_starts
        ]
        assert row["stored_rows"] == len(trailing_24h[0])
        assert row["active_devices"] == pytest.approx(
            len(set(trailing_24h[0])), rel=0.05
        )
        assert row["active_devices_24h"] == pytest.approx(
            len(set().union(*trailing_24h)), rel=0.05
        )

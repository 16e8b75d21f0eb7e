"""Boundary and tie-breaking tests for order-dependent jobs, with unsliced and sliced keys."""

from collections.abc import Iterator
from math import inf, nan

import pytest

from sensorloom.operators.slicing import SLICE_ROWS_SETTING
from sensorloom.plans import dashboards, detection, models, signals, tables
from sensorloom.session import preferring
from tests.rows import time_at, make_reading
from tests.worked import (
    DAY,
    HOUR,
    JobRunner,
    assign_reading_ids,
    make_series,
    make_anomaly_row,
    make_aggregate_row,
)


@pytest.fixture(params=["1000", "2"], ids=["whole", "cut"])
def answer(request, spark, tmp_path) -> Iterator[JobRunner]:
    with preferring(spark, {SLICE_ROWS_SETTING: request.param}):
        yield JobRunner(spark, tmp_path)


def test_late_readings_lag_over_five_seconds_and_drop_five_seconds_after_window_end(
    answer,
):
    times = [60, 55, 54.999, 64.999, 59, 65, 59.999, 60]
    rows = make_series(*((time, 1) for time in times))
    actual = answer(tables.late_readings, "reading_id behind_seconds dropped", rows)
    assert actual == [(3, 5.001, False), (5, 5.999, False), (7, 5.001, True)]


def test_lateness_tradeoff_drops_readings_exactly_at_allowed_lateness(answer):
    rows = assign_reading_ids(
        make_series((0, 1), (65, 1), (1, 1), (90, 1)), make_series((2, 1), device="b")
    )
    columns = (
        "allowance_seconds dropped_readings dropped_share damaged_minutes lost_minutes"
    )
    assert answer(tables.lateness_tradeoff, columns, rows) == [
        *((seconds, 2, 0.4, 2, 1) for seconds in (0, 5)),
        (30, 1, 0.2, 1, 1),
        *((seconds, 0, 0, 0, 0) for seconds in (60, 300, 3600)),
    ]


def test_resampling_uses_last_arrival_and_interpolates_gaps_up_to_ten_minutes(answer):
    rows = make_series((0, 99), (0, 0), (600, 99), (600, 10), (600, nan), (1200.001, 5))
    assert answer(
        signals.resample_minute_grid, "grid_time grid_value interpolated", rows
    ) == [(time_at(60 * minute), minute, 0 < minute < 10) for minute in range(11)]


def test_time_weighting_caps_intervals_at_five_minutes_and_splits_by_hour(answer):
    rows = make_series((3500, 7), (3500, 100), (3700, 140), (3750, inf))
    columns = "hour_start covered_seconds weighted_avg out_of_range_seconds"
    assert answer(signals.time_weighted_hourly, columns, rows) == [
        (time_at(0), 100, 100, 0),
        (time_at(HOUR), 400, 130, 300),
    ]


def test_joins_nearest_humidity_within_thirty_seconds_with_ties_to_earliest_time_then_id(
    answer,
):
    humidity = make_series((90, 1), (90, 2), (110, 3), sensor_type="humidity")
    rows = assign_reading_ids(
        humidity, make_series((100, 0), (140, 0), (140.001, 0), (60, 0))
    )
    actual = answer(signals.temperature_humidity_pairs, "reading_id humidity_id", rows)
    assert actual == [(4, 1), (5, 3), (6, None), (7, 1)]


def test_smoothing_orders_by_time_then_id_and_skips_anomalies(answer):
    rows = make_series((10, 0), (0, 100), (10, 50), (5, 100.5), (6, nan))
    actual = answer(signals.smoothed_readings, "reading_id smoothed_value", rows)
    assert actual == [(1, 80), (2, 100), (3, 74)]


def test_level_shift_is_reported_when_cusum_first_exceeds_five(answer):
    # The mean is 50 and the stddev is 10, so each low or high reading adds 2 - 0.5 to its CUSUM.
    values = [30] * 5 + [50] * 31 + [70] * 5
    rows = make_series(*enumerate(values))
    actual = answer(detection.level_shifts, "reading_id direction cumulative_sum", rows)
    assert actual == [(4, "down", 6), (40, "up", 6)]


def test_deadband_archive_keeps_readings_after_change_over_half_a_unit_or_ten_minutes(
    answer,
):
    rows = make_series(
        (0, 20), (1, 20.5), (2, 19.5), (3, 20.75), (602.999, 20.75), (603, 20.75)
    )
    actual = answer(signals.deadband_archive, "reading_id represented_count", rows)
    assert actual == [(1, 3), (4, 2), (6, 1)]


def test_anomaly_episode_ends_on_normal_value_direction_change_or_long_gap(answer):
    rows = make_series(
        (0, 101), (1, nan), (300, inf), (600.001, 102), (601, -1), (602, 0), (603, -2)
    )
    actual = answer(
        detection.anomaly_episodes, "first_reading_id peak_value reading_count", rows
    )
    assert actual == [(1, inf, 2), (4, 102, 1), (5, -1, 1), (7, -2, 1)]


def test_zscore_baseline_requires_ten_strictly_earlier_readings_within_ten_minutes(
    answer,
):
    baseline = [(0, 49), (0, 51)] * 5
    rows = assign_reading_ids(
        make_series(*baseline, (600, 60), (600, 53), (600.001, 60)),
        make_series(*baseline[1:], (1, 60), device="b"),
    )
    actual = answer(
        detection.rolling_zscore_outliers, "reading_id baseline_count z_score", rows
    )
    assert actual == [(11, 10, round(90**0.5, 6))]


def test_robust_scores_use_interpolated_median_and_require_nonzero_mad(answer):
    varying_rows = make_series(*enumerate([1.5, 10, 11, 13, 14, 22, inf]))
    rows = assign_reading_ids(
        varying_rows, make_series(*enumerate([5, 5, 5, 90]), device="b")
    )
    actual = answer(
        detection.robust_outliers, "reading_id median_value mad robust_score", rows
    )
    assert actual == [(1, 12, 2, -3.541125)]


def test_value_jump_requires_change_over_ten_within_sixty_seconds(answer):
    rows = make_series((0, 0), (1, 10), (61, 25), (121.001, 50), (121.001, 39))
    actual = answer(
        detection.value_jumps, "reading_id value_change change_per_second", rows
    )
    assert actual == [(3, 15, 0.25), (5, -11, None)]


def test_stuck_sensor_requires_five_equal_readings_spanning_at_least_one_minute(answer):
    runs = {
        1: [0, 0, 1, 2, 60],
        2: [61, 62, 63, 64, 120.999],
        3: [200, 300, 400, 700, 1000.001],
    }
    runs[4] = [2000, 2001, 2002, 2003, 2303]
    rows = make_series(
        *((time, value) for value, times in runs.items() for time in times)
    )
    actual = answer(detection.stuck_sensors, "first_reading_id stuck_value", rows)
    assert actual == [(1, 1), (16, 4)]


def test_distribution_drift_groups_tied_values_and_requires_previous_day(answer):
    days = {0: [1, 2], 1: [1, 1, 2, 2], 2: [2, 2, 2, 3], 4: [9]}
    rows = make_series(
        *((day * DAY, value) for day, values in days.items() for value in values)
    )
    actual = answer(
        detection.distribution_drift, "reading_date previous_count drift", rows
    )
    assert actual == [(time_at(DAY).date(), 2, 0), (time_at(2 * DAY).date(), 4, 0.5)]


def test_peer_median_excludes_own_device_and_requires_two_peers(answer):
    first_window = [
        make_reading(0, 899.999, value, device)
        for device, value in zip("aabc", (0, 20, 20, 100))
    ]
    rows = assign_reading_ids(
        first_window, [make_reading(0, 900, 1, "a"), make_reading(0, 900, 1, "b")]
    )
    actual = answer(detection.peer_comparison, "device_id device_avg peer_median", rows)
    assert actual == [("a", 10, 60), ("b", 20, 55), ("c", 100, 15)]


def test_anomaly_context_uses_latest_unsuperseded_normal_aggregate_within_one_day(
    answer,
):
    aggregates = [
        make_aggregate_row(1, 0, 10),
        make_aggregate_row(2, 60, 20),
        make_aggregate_row(3, 60, 101),
    ]
    anomalies = [make_anomaly_row(time, 150) for time in (0, 61, 61, DAY, DAY + 1)]
    stored_tables = {"stored_aggregates": aggregates, "stored_anomalies": anomalies}
    actual = answer(
        dashboards.anomaly_context, "anomaly_time normal_avg", **stored_tables
    )
    assert [mean for _, mean in actual] == [None, 10, 10, 10, None]


def test_returning_to_previous_location_starts_new_stay(answer):
    locations = [(0, "x"), (1, None), (2, "x"), (2, ""), (2, "x")]
    rows = assign_reading_ids(
        [make_reading(0, time, 1, location=location) for time, location in locations]
    )
    actual = answer(
        dashboards.location_history, "stay_number location valid_to reading_count", rows
    )
    assert actual == [
        (1, "x", time_at(2), 2),
        (2, "", time_at(2), 1),
        (3, "x", None, 1),
    ]


def test_reporting_cadence_ignores_duplicate_timestamps_and_long_gaps(answer):
    rows = make_series(*((time, 1) for time in (0, 0, 100, 200, 500, 800.001)))
    columns = "interval_seconds interval_count missed_reports delivered_share"
    assert answer(dashboards.reporting_cadence, columns, rows) == [(100, 3, 2, 0.6)]


def test_reliability_counts_each_failure_once_and_caps_intervals_at_five_minutes(
    answer,
):
    rows = make_series((0, 101), (10, -1), (20, nan), (100, 100), (1000, 101))
    columns = "failure_count up_seconds down_seconds seconds_to_recovery up_share"
    assert answer(dashboards.sensor_reliability, columns, rows) == [
        (2, 300, 100, 50, 0.75)
    ]


def test_battery_cycle_starts_after_rise_over_ten_and_forecast_requires_ten_minutes(
    answer,
):
    levels = {
        "a": [(0, 30), (HOUR, 40.5), (2 * HOUR, 38.5), (3 * HOUR, 36.5), (4 * HOUR, 0)],
        "b": [(0, 30), (600, 40)],
        "c": [(0, 50), (599.999, 40)],
        "d": [(0, 30), (1, 29), (HOUR, 100), (2 * HOUR, 90)],
    }
    rows = assign_reading_ids(
        *(
            [make_reading(0, t, 1, d, battery_level=b) for t, b in levels[d]]
            for d in levels
        )
    )
    columns = "device_id reading_count drain_per_hour hours_left"
    actual = answer(models.battery_life_forecast, columns, rows)
    assert actual == [
        ("a", 3, 2, 18.25),
        ("b", 2, -60, None),
        ("c", 2, None, None),
        ("d", 2, 10, 9),
    ]

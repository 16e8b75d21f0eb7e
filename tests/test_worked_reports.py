"""Tests for boundary conditions and tie-breaking in reports, dashboards and small models."""

import json
from math import inf, nan

import pytest

from sensorloom.plans import dashboards, detection, ingest, models, tables
from tests.rows import START, time_at, make_message, raw_message, make_reading
from tests.worked import (
    DAY,
    HOUR,
    MINUTE,
    JobRunner,
    assign_reading_ids,
    make_series,
    make_anomaly_row,
    make_aggregate_row,
)


@pytest.fixture
def answer(spark, tmp_path) -> JobRunner:
    return JobRunner(spark, tmp_path)


def make_message_with_fields(offset: int, **fields) -> dict:
    return raw_message(
        offset, json.dumps({"device_id": "a", "sensor_type": "t", **fields})
    )


def test_trailing_anomaly_rate_covers_24_clock_hours(answer):
    aggregates = [
        make_aggregate_row(1, 0, 1, 99),
        make_aggregate_row(2, 0, 1, 4),
        make_aggregate_row(3, DAY, 1, 10),
    ]
    anomalies = [make_anomaly_row(time, 150) for time in (0, 0, 23 * HOUR)]
    inputs = {"stored_aggregates": aggregates, "stored_anomalies": anomalies}
    columns = "hour_start anomaly_rate trailing_rate"
    actual = answer(dashboards.anomaly_rate_hourly, columns, **inputs)
    assert actual == [
        (time_at(0), 0.5, 0.5),
        (time_at(23 * HOUR), None, 0.75),
        (time_at(DAY), 0, 0.1),
    ]


def test_top_ten_devices_deduplicates_anomalies_and_breaks_ties_by_code_point(answer):
    rows = [
        make_anomaly_row(1, -1, "z"),
        *(make_anomaly_row(0, 150, d) for d in "abcdefghiZzaa"),
    ]
    columns = "device_rank device_id below_count day_share"
    actual = answer(dashboards.top_anomalous_devices, columns, stored_anomalies=rows)
    tied_rows = [
        (rank, device, 0, 0.083333) for rank, device in enumerate("Zabcdefgh", 2)
    ]
    assert actual == [(1, "z", 1, 0.166667), *tied_rows]


def test_audit_classifies_minutes_by_reconciling_aggregates_and_anomalies(answer):
    aggregates = [
        make_aggregate_row(1, 0, 101),
        make_aggregate_row(2, 60, 100),
        make_aggregate_row(3, 180, -1),
    ]
    anomalies = [make_anomaly_row(time, 150) for time in (59, 59, 60, 120)]
    statuses = ("confirmed", "contradicted", "unaggregated", "unreported")
    columns = " ".join(["repeated_rows", *(f"{status}_minutes" for status in statuses)])
    inputs = {"stored_aggregates": aggregates, "stored_anomalies": anomalies}
    assert answer(tables.audit_anomaly_table, columns, **inputs) == [(1, 1, 1, 1, 1)]


def test_delay_percentiles_round_rank_up(answer):
    messages = [make_message(n, -delay, 1) for n, delay in enumerate((-1, 0, 2, 9))] + [
        make_message_with_fields(9)
    ]
    columns = "message_count min_delay_ms median_delay_ms p95_delay_ms ahead_count"
    actual = answer(ingest.device_clock_offsets, columns, sensor_messages=messages)
    assert actual == [(4, -1000, 0, 9000, 1)]


def test_timestamps_are_corrected_by_clock_offset_unit_or_receipt_time(answer):
    messages = [make_message(1, -5, 1, "close"), make_message(2, -5.001, 1, "off")]
    messages += [
        make_message_with_fields(3, timestamp=int(START.timestamp()) - 7),
        make_message_with_fields(4, timestamp=5),
    ]
    columns = "msg_offset corrected_time correction"
    actual = answer(ingest.corrected_reading_times, columns, sensor_messages=messages)
    assert actual == [
        (2, time_at(0), "offset"),
        (3, time_at(-7), "seconds"),
        (4, time_at(0), "receipt"),
    ]


def test_clock_skew_drop_is_attributed_to_first_device_with_max_event_time(answer):
    messages = [make_message(1, 65, 1, "fast"), make_message(2, 65, 1, "tied")]
    messages += [make_message(3, 0, 1), make_message(4, -61, 1)]
    columns = "device_id dropped_readings max_lead_seconds"
    assert answer(ingest.fast_clock_losses, columns, sensor_messages=messages) == [
        ("fast", 1, 65)
    ]


def test_incident_requires_two_anomalous_devices_and_a_majority(answer):
    values_by_minute = [
        (101, 101, 50),
        (101, nan, -1),
        (101, 101, 0, 100),
        (101,),
        (-1, -1),
    ]
    events = (
        (MINUTE * n, v, d)
        for n, values in enumerate(values_by_minute)
        for d, v in zip("abcd", values)
    )
    rows = assign_reading_ids([make_reading(0, *event) for event in events])
    columns = "start_time end_time device_count anomaly_count"
    actual = answer(detection.location_incidents, columns, rows)
    assert actual == [
        (time_at(0), time_at(120), 3, 4),
        (time_at(240), time_at(300), 2, 2),
    ]


def test_fault_domains_link_devices_transitively_by_location_and_minute(answer):
    events = [
        ("c", 0, "x"),
        ("b", 59.999, "x"),
        ("b", 600, "y"),
        ("a", 600, "y"),
        ("d", 60, "x"),
    ]
    events += [("d", 0, None), ("a", 0, None)]
    rows = assign_reading_ids(
        [
            make_reading(0, time, 101, device, location=location)
            for device, time, location in events
        ]
    )
    actual = answer(
        detection.fault_domains, "device_id domain_id domain_size anomaly_count", rows
    )
    assert actual == [
        ("a", "a", 3, 2),
        ("b", "a", 3, 2),
        ("c", "a", 3, 1),
        ("d", "d", 1, 2),
    ]


def test_fields_are_classified_as_missing_numeric_or_other(answer):
    values = (None, 1, " 1e3 ", "NaN", "", True, [1])
    messages = [
        make_message_with_fields(n, value=value) for n, value in enumerate(values)
    ] + [make_message_with_fields(9)]
    columns = "field_name missing_count numeric_count other_count"
    actual = answer(ingest.message_field_quality, columns, sensor_messages=messages)
    assert actual == [
        ("battery_level", 8, 0, 0),
        ("timestamp", 8, 0, 0),
        ("value", 2, 2, 4),
    ]


def test_duplicate_with_higher_offset_counts_as_resend_regardless_of_hour(answer):
    # The malformed payloads are synthetic test data.
    messages = [
        raw_message(1, "é", received_at=time_at(HOUR)),
        raw_message(2, "é"),
        raw_message(3, None),
    ]
    messages += [
        raw_message(4, None),
        make_message_with_fields(5),
        make_message_with_fields(6, device_id="A"),
    ]
    columns = "hour_start payload_bytes rejected_count resent_count key_mismatch_count"
    actual = answer(ingest.ingest_health_hourly, columns, sensor_messages=messages)
    assert actual == [(time_at(0), 2 + 2 * 38, 3, 1, 1), (time_at(HOUR), 2, 1, 0, 0)]


def test_correlation_requires_five_shared_minutes_and_nonzero_variance(answer):
    values = {
        "a": [1, 2, 3, 4, 5],
        "B": [10, 8, 6, 4, 2],
        "flat": [7] * 5,
        "short": [1, 2, 3, 4],
    }
    rows = assign_reading_ids(
        *(make_series(*zip(range(0, 300, 60), values[d]), device=d) for d in values)
    )
    actual = answer(
        detection.device_correlations, "device_a device_b correlation", rows
    )
    assert actual == [("B", "a", -1), ("B", "flat", None), ("a", "flat", None)]


def test_calibration_offsets_use_only_shared_15_minute_windows(answer):
    high_series = make_series((0, 20), (1, 24), (900, 32), (1800, 90))
    rows = assign_reading_ids(
        high_series, make_series((899, 18), (901, 28), device="b")
    )
    actual = answer(
        models.calibrate_offsets, "device_id cell_count sensor_offset", rows
    )
    assert actual == [("a", 2, 2), ("b", 2, -2)]


def test_sigma_clipping_removes_outliers_iteratively_and_preserves_constant_series(
    answer,
):
    rows = assign_reading_ids(
        make_series(*enumerate([19, 21] * 30 + [-1.7e308, 1e200, 40, inf])),
        make_series(*enumerate([0.1] * 7), device="steady"),
        make_series(*enumerate([0] * 17 + [-3, 3]), device="three deviations"),
    )
    columns = "device_id rounds kept_count discarded_count normal_avg normal_max"
    assert answer(models.clipped_normal_ranges, columns, rows) == [
        ("a", 3, 60, 3, 20, 21),
        ("steady", 0, 7, 0, 0.1, 0.1),
        ("three deviations", 0, 19, 0, 0, 3),
    ]


def test_humidity_estimate_requires_five_training_minutes_and_is_not_clipped(answer):
    def make_device_readings(device_id: str, training_minutes: int) -> list[dict]:
        humidity = [(MINUTE * n, 2 * n + 10) for n in range(training_minutes)]
        temperature = [*((MINUTE * n, n) for n in range(training_minutes)), (HOUR, 100)]
        humidity_rows = make_series(*humidity, device=device_id, sensor_type="humidity")
        return make_series(*temperature, device=device_id) + humidity_rows

    rows = assign_reading_ids(
        make_device_readings("a", 5), make_device_readings("b", 4)
    )
    assert answer(
        models.humidity_soft_sensor, "device_id estimated_humidity", rows
    ) == [("a", 210)]


def test_latest_aggregates_breaks_ties_by_series_then_latest_insert(answer):
    rows = [make_aggregate_row(n, n, 1) for n in range(9)]
    rows += [make_aggregate_row(20, 8, 1), make_aggregate_row(10, 8, 1, device_id="Z")]
    actual = answer(
        dashboards.latest_aggregates, "row_rank insert_seq", stored_aggregates=rows
    )
    assert actual == list(enumerate([10, 20, *range(8, 0, -1)], 1))


def test_latest_anomalies_ranks_duplicates_separately(answer):
    rows = [make_anomaly_row(*row) for row in ((0, 101), (1, 150), (1, 150), (1, -1))]
    actual = answer(
        dashboards.latest_anomalies, "row_rank sensor_value", stored_anomalies=rows
    )
    assert actual == [(1, -1), (2, 150), (3, 150), (4, 101)]


def test_range_read_switches_from_stored_aggregates_to_raw_readings(answer):
    start, cutover, end = -8 * DAY, -DAY, 12 * HOUR
    times = (start - 1, start + 30, start, cutover)
    aggregates = [
        make_aggregate_row(n, time, n, device_id="rig-0001")
        for n, time in enumerate(times)
    ]
    rows = make_series((cutover - 1, 7), (cutover, 8), (end, 9), device="rig-0001")
    columns = "minute_start avg_value origin"
    actual = answer(
        dashboards.series_range_read, columns, rows, stored_aggregates=aggregates
    )
    assert actual == [(time_at(start), 2, "stored"), (time_at(cutover), 8, "raw")]


def test_fleet_summary_uses_weighted_average_of_latest_finite_rows(answer):
    rows = [
        make_aggregate_row(*row)
        for row in ((1, 0, 10, 3), (2, DAY, 30), (3, 1, 5), (4, 1, inf))
    ]
    columns = "grain avg_value device_count"
    actual = answer(dashboards.fleet_daily_summary, columns, stored_aggregates=rows)
    daily_rows = [
        (grain, mean, 1) for grain in ("day", "day_type") for mean in (10, 30)
    ]
    assert actual == [("all", 15, 1), *daily_rows, ("type", 15, 1)]


def test_location_climate_weights_devices_equally(answer):
    other_rows = make_series((3, 100), device="b") + make_series((4, 9), location=None)
    rows = assign_reading_ids(make_series((0, 0), (1, 0), (2, 101)), other_rows)
    columns = "device_count reading_count avg_temperature avg_humidity"
    assert answer(dashboards.location_climate_hourly, columns, rows) == [
        (2, 4, 50, None)
    ]


def test_histogram_bucket_boundaries(answer):
    rows = make_series(*enumerate([-inf, -0.0, 4.999, 5, 100, 100.001, inf, nan]))
    actual = answer(dashboards.value_histogram, "bucket_number reading_count", rows)
    assert actual == [(-1, 1), (0, 2), (1, 1), (19, 1), (20, 2), (21, 1)]


def test_chart_downsample_breaks_ties_by_lowest_reading_id(answer):
    rows = make_series((0, 5), (0, 1), (9, 1), (9, 7), (5, 7), (10, inf))
    actual = answer(
        dashboards.chart_downsample, "reading_id is_first is_min is_last is_max", rows
    )
    assert actual == [
        (reading_id, *(reading_id == flagged_id for flagged_id in range(1, 5)))
        for reading_id in range(1, 5)
    ]


def test_hourly_baseline_uses_same_hour_of_previous_seven_days(answer):
    values_by_time = {0: 10, HOUR: 99, DAY: 20, 7 * DAY: 30, 8 * DAY: 40}
    rows = [
        make_aggregate_row(n, *point) for n, point in enumerate(values_by_time.items())
    ]
    columns = "avg_value baseline_avg"
    actual = answer(dashboards.hour_of_day_baseline, columns, stored_aggregates=rows)
    assert actual == [(10, None), (20, 10), (30, 15), (40, 25), (99, None)]


def test_availability_includes_leading_trailing_and_full_day_gaps(answer):
    rows = [make_aggregate_row(1, 0, 1), make_aggregate_row(2, 59, 1)]
    rows += [make_aggregate_row(3, 3 * DAY - 1, 1, device_id="b")]
    columns = "device_id event_date active_minutes longest_silence_minutes last_seen"
    assert answer(dashboards.device_availability, columns, stored_aggregates=rows) == [
        ("a", time_at(0).date(), 1, 1439, time_at(59)),
        ("a", time_at(2 * DAY).date(), 0, 1440, time_at(59)),
        ("b", time_at(2 * DAY).date(), 1, 1439, time_at(3 * DAY - 1)),
    ]


def test_canonical_device_id_is_chosen_by_frequency_then_sort_order(answer):
    rows = assign_reading_ids(
        [make_reading(0, 0, 1, device) for device in ("a", "a", "A", "b ", "B", "c")]
    )
    actual = answer(dashboards.lookalike_device_ids, "device_id main_device_id", rows)
    assert actual == [("A", "a"), ("B", "B"), ("a", "a"), ("b ", "B")]


def test_value_equal_to_threshold_is_neither_above_nor_below(answer):
    rows = make_series(*enumerate([-inf, 0, 10, nan]))
    actual = answer(
        detection.threshold_sweep, "threshold readings_below readings_above", rows
    )
    assert actual[:5] == [(-20, 1, 2), (-10, 1, 2), (0, 1, 1), (10, 2, 0), (20, 3, 0)]


def test_anomaly_condition_requires_min_anomaly_count_and_lift(answer):
    def make_location_readings(
        location: str | None, anomaly_count: int, normal_count: int
    ) -> list[dict]:
        values = [inf] * anomaly_count + [50] * normal_count + [nan]
        return [
            make_reading(0, 0, value, "ab"[n % 2], location=location)
            for n, value in enumerate(values)
        ]

    # The overall anomaly rate is 1/3. A null location is never a condition, regardless of its lift.
    cases = [
        ("at limit", 10, 10),
        ("under", 10, 11),
        ("few", 9, 0),
        (None, 11, 0),
        ("calm", 0, 59),
    ]
    readings = assign_reading_ids(*(make_location_readings(*case) for case in cases))
    columns = "location reading_count anomaly_count device_count lift"
    assert (
        answer(detection.anomaly_conditions, columns, readings)
        == [("at limit", 20, 10, 2, 1.5)] * 8
    )


def test_battery_bands_include_full_charge_and_exclude_invalid_levels(answer):
    levels = (0.1, 19.9, 20, 80, 100, 0, -1, 100.1, nan)
    anomalous_rows = [
        make_reading(0, 0, -1, battery_level=float(level)) for level in levels
    ] * 5
    normal_rows = [make_reading(0, 0, 50, battery_level=50.0)] * 100
    columns = "battery_band anomaly_count"
    actual = answer(
        detection.anomaly_conditions,
        columns,
        assign_reading_ids(anomalous_rows, normal_rows),
    )
    assert set(actual) == {(0, 10), (80, 10)}


def test_continuous_job_skips_backlog_and_drops_late_readings_only_from_aggregates(
    answer,
):
    start = 18.5 * HOUR

    def make_received_message(
        offset: int, received_seconds: float, event_seconds: float, value: float
    ) -> dict:
        return make_message(offset, start + event_seconds, value) | {
            "received_at": time_at(start + received_seconds)
        }

    backlog_message = make_received_message(1, -0.001, 1, 500)
    late_message = make_received_message(4, HOUR, 2, 300)
    inputs = {
        "sensor_messages": [
            backlog_message,
            make_received_message(2, 0, 1, 101),
            make_received_message(3, 70, 70, 20),
            late_message,
        ],
        "stored_aggregates": [make_aggregate_row(1, start + 1, 999, count=50)],
    }
    raw_readings = make_series((6 * HOUR + 0.9, 2), (6 * HOUR + 1, 1))
    columns = "table_name hour_start row_count reading_count peak_value"
    assert answer(ingest.continuous_store_job, columns, raw_readings, **inputs) == [
        ("sensor_anomalies", time_at(18 * HOUR), 2, 2, 300),
        ("sensor_minute_aggregates", time_at(18 * HOUR), 1, 1, 101),
        ("sensor_raw_readings", time_at(6 * HOUR), 1, 1, 1),
        ("sensor_raw_readings", time_at(18 * HOUR), 3, 3, 300),
    ]

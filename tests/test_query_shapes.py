"""Tests for the physical plan properties that determine job performance at scale."""

import re
from unittest import mock

import pytest

from sensorloom.analytics import alignment, filters
from sensorloom.models import anomaly_risk, regressions
from sensorloom.operators import slicing
from sensorloom.operators.broadcasting import BROADCAST_BYTES_SETTING
from sensorloom.operators.lookup import join_lookup
from sensorloom.plans import dashboards, detection, ingest, signals, tables
from sensorloom.session import preferring
from sensorloom.sources.dataset import Dataset
from sensorloom.storage.database import ANOMALIES
from tests.conftest import data_folder
from tests.rows import frame


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_parsing_decodes_each_payload_once_without_a_shuffle(spark, size, plan_of):
    plan = plan_of(ingest.parse_messages(spark, data_folder(size)))
    assert plan.count("StructField(_unreadable") == 1
    assert count_shuffles(plan) == 0
    assert "Python" not in plan


def test_minute_aggregates_use_partial_aggregation_and_one_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(tables.minute_aggregates(spark, small_dir))
    assert count_shuffles(plan) == 1
    assert "partial_avg" in plan
    assert "SortAggregate" not in plan
    assert "battery_level" not in plan


def test_range_read_pushes_series_and_time_filters_down_to_both_scans(
    spark, small_dir, plan_of
):
    plan = plan_of(dashboards.series_range_read(spark, small_dir))
    pushed_filters = re.findall(r"PushedFilters: .*", plan)
    assert len(pushed_filters) == 2
    assert all(
        "EqualTo(device_id" in line and "LessThan(" in line for line in pushed_filters
    )


@pytest.mark.parametrize(
    "job",
    [dashboards.latest_aggregates, dashboards.latest_anomalies, ingest.peek_messages],
)
def test_top_n_queries_avoid_global_sort_and_full_scan(spark, small_dir, plan_of, job):
    plan = plan_of(job(spark, small_dir))
    assert "TakeOrderedAndProject" in plan
    assert re.search("PushedFilters: .*ThanOrEqual", plan)
    assert count_shuffles(plan) == 0


@pytest.mark.parametrize("text_length, is_broadcast", [(1, True), (1000, False)])
def test_lookup_table_broadcast_depends_on_size_in_bytes(
    spark, plan_of, text_length, is_broadcast
):
    lookup_df = spark.range(100).selectExpr(
        "id AS key", f"repeat('x', {text_length}) AS text"
    )
    df = spark.range(1000).selectExpr("id", "id % 100 AS key")
    settings = {
        BROADCAST_BYTES_SETTING: "10000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with preferring(spark, settings):
        joined = join_lookup(df, lookup_df, ["key"], ["id"])
        assert ("Broadcast" in plan_of(joined)) == is_broadcast
        assert joined.count() == 1000


@pytest.mark.parametrize(
    "analysis, summary_passes",
    [
        (regressions.battery_outlook, 0),
        (anomaly_risk.situations, 1),
        (alignment.resample, 1),
        (filters.cusum_alarms, 2),
    ],
)
def test_sliced_analyses_scan_input_once_plus_once_per_summary_pass(
    spark, awkward_dir, small_slices, plan_of, analysis, summary_passes
):
    with mock.patch.object(
        slicing, "materialize", wraps=slicing.materialize
    ) as materialize_spy:
        result = analysis(Dataset(spark, awkward_dir).readings)
    plans = [
        plan_of(df)
        for df in (result, *(call.args[0] for call in materialize_spy.call_args_list))
    ]
    scan_counts = [plan.count("ReadSchema: struct<reading_id") for plan in plans]
    assert scan_counts == [1] * (1 + summary_passes)


def test_reading_selected_days_prunes_partitions(database, plan_of):
    plan = plan_of(database.table(ANOMALIES).read(["2025-03-04"]))
    assert re.search(r"PartitionFilters: .*utc_day", plan)


@pytest.mark.parametrize(
    "job",
    [
        detection.value_jumps,
        detection.rolling_zscore_outliers,
        signals.temperature_humidity_pairs,
        dashboards.anomaly_context,
        tables.late_readings,
    ],
)
def test_window_jobs_partition_by_slice_and_avoid_expensive_joins(
    spark, awkward_dir, small_slices, plan_of, job
):
    plan = plan_of(job(spark, awkward_dir))
    assert re.search(r"hashpartitioning\(.*_slice", plan)
    assert not re.search("Cartesian|NestedLoop|SortMergeJoin|Python", plan)

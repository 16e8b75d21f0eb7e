"""Tests for fitted models: held-out accuracy, no leakage of future data, and reproducibility."""

import math
import random
from datetime import UTC, datetime
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col

from sensorloom.functions.times import DAY, HOUR, timestamp_literal
from sensorloom.models.anomaly_risk import RiskModel, situations
from sensorloom.models.daily_pattern import forecast_day
from sensorloom.models.joint_outliers import score_minutes
from sensorloom.models.segments import FEATURES, segment_devices
from sensorloom.plans import models, load_reference_sql
from sensorloom.sources.dataset import Dataset
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    time_at,
    collect_dicts,
    frame,
    make_reading,
    collect_sorted_tuples,
)

FORECAST_DAY = datetime(2025, 3, 2, tzinfo=UTC)
SCORE_FROM = datetime(2025, 3, 4, 6, tzinfo=UTC)

FORECAST_FACTS = f"""
    WITH kept AS (
        SELECT *, avg_value * reading_count AS total FROM ({load_reference_sql("current_aggregates")})
        WHERE reading_count > 0 AND least(min_value, max_value, avg_value) >= 0
            AND greatest(min_value, max_value, avg_value) <= 100
    ), training AS (
        SELECT device_id, sensor_type, count(*) AS training_rows,
               sum(total) / sum(reading_count) AS training_avg,
               TIMESTAMPTZ '{FORECAST_DAY}' + to_hours(unnest(range(24))) AS hour_start
        FROM kept WHERE event_time < TIMESTAMPTZ '{FORECAST_DAY}' GROUP BY 1, 2
    ), actual AS (
        SELECT device_id, sensor_type, date_trunc('hour', event_time) AS hour_start,
               sum(total) / sum(reading_count) AS actual_avg
        FROM kept GROUP BY 1, 2, 3
    )
    SELECT device_id, sensor_type, hour_start, training_rows, training_avg, actual_avg
    FROM training LEFT JOIN actual USING (device_id, sensor_type, hour_start)
"""

OUTCOMES = """
    SELECT reading_id, reading_time, lead(reading_time) OVER series AS next_time,
           lead(value < 0 OR value > 100) OVER series AS next_is_anomaly
    FROM sensor_readings WHERE NOT isnan(value)
    WINDOW series AS (PARTITION BY device_id, sensor_type ORDER BY reading_time, reading_id)
"""

DEVICE_FEATURES = f"""
    SELECT device_id, avg({load_reference_sql("is_anomaly")}::INT) AS anomaly_share,
           ln(count(*)) AS log_readings,
           coalesce(avg(battery_level) FILTER (battery_level > 0 AND battery_level <= 100), 0)
               AS avg_battery
    FROM sensor_readings GROUP BY 1
"""


@pytest.mark.parametrize("days_earlier", [0, 3])
def test_forecast_beats_training_mean_on_held_out_day(spark, sample_dir, days_earlier):
    forecast = models.hourly_value_forecast(
        spark, sample_dir, FORECAST_DAY - days_earlier * DAY
    )
    labeled_rows = collect_dicts(forecast.dropna(subset="actual_avg"))
    model_mae, baseline_mae = (
        fmean(abs(row[name] - row["actual_avg"]) for row in labeled_rows)
        for name in ("forecast_avg", "training_avg")
    )
    assert len(labeled_rows) >= 100
    assert model_mae < baseline_mae


def test_forecast_covers_all_trained_series_without_data_leakage(spark, awkward_dir):
    forecast = models.hourly_value_forecast(spark, awkward_dir).toArrow()
    assert_same_rows(
        forecast.drop("forecast_avg"), run_sql(FORECAST_FACTS, awkward_dir)
    )
    assert all(0 <= value <= 100 for value in forecast["forecast_avg"].to_pylist())

    history = Dataset(spark, awkward_dir).aggregates.filter(
        col("event_time") < timestamp_literal(FORECAST_DAY)
    )
    history_only_forecast = forecast_day(history.repartition(3), FORECAST_DAY)
    assert_same_rows(
        history_only_forecast.drop("actual_avg"), forecast.drop("actual_avg")
    )


def test_risk_model_beats_base_rate_on_held_out_readings(spark, sample_dir):
    outcomes = [
        row for row in run_sql(OUTCOMES, sample_dir).to_pylist() if row["next_time"]
    ]
    base_rate = fmean(
        row["next_is_anomaly"] for row in outcomes if row["next_time"] < SCORE_FROM
    )
    labeled_rows = collect_dicts(
        models.next_anomaly_risk(spark, sample_dir).dropna(subset="next_is_anomaly")
    )
    model_brier_score = fmean(
        (row["risk"] - row["next_is_anomaly"]) ** 2 for row in labeled_rows
    )
    baseline_brier_score = fmean(
        (base_rate - row["next_is_anomaly"]) ** 2 for row in labeled_rows
    )
    assert len(labeled_rows) >= 2000
    assert model_brier_score < 0.95 * baseline_brier_score


def test_saved_model_reproduces_risk_scores_without_future_readings(
    spark, awkward_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    score_from = SCORE_FROM - 8 * HOUR
    scored = models.next_anomaly_risk(spark, awkward_dir, score_from, model_path)
    outcomes_query = f"""
        SELECT reading_id, next_is_anomaly FROM ({OUTCOMES}) WHERE reading_time >= '{score_from}'
    """
    assert_same_rows(
        scored.select("reading_id", "next_is_anomaly"),
        run_sql(outcomes_query, awkward_dir),
    )
    assert scored.filter(~col("risk").between(0, 1)).isEmpty()

    is_before_cutoff = col("reading_time") < timestamp_literal(score_from + 2 * HOUR)
    features = situations(Dataset(spark, awkward_dir).readings.filter(is_before_cutoff))
    rescored = features.filter(
        col("reading_time") >= timestamp_literal(score_from)
    ).select("reading_id", RiskModel.load(spark, model_path).risk().alias("risk"))
    assert not rescored.isEmpty()
    assert_same_rows(
        rescored, scored.filter(is_before_cutoff).select("reading_id", "risk")
    )


def test_risk_is_zero_without_training_rows(spark):
    features = situations(
        frame(spark, [make_reading(1, 0, 150), make_reading(2, 1, 150)])
    )
    assert set(RiskModel.train(features, before=time_at(1)).risks) == {0}


@pytest.mark.parametrize("fleet", ["sample_dir", "awkward_dir"])
def test_devices_are_assigned_to_nearest_centroid(spark, request, fleet):
    data_dir = request.getfixturevalue(fleet)
    devices = models.device_clusters(spark, data_dir).toArrow()
    assert_same_rows(devices.drop("cluster_id"), run_sql(DEVICE_FEATURES, data_dir))

    points = np.column_stack([devices[name] for name in FEATURES])
    points, cluster_ids = points / points.std(axis=0), devices["cluster_id"].to_numpy()
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert np.mean(nearest == cluster_ids) >= 0.99


def test_clusters_do_not_depend_on_partitioning(spark, awkward_dir):
    readings = Dataset(spark, awkward_dir).readings
    assert_same_rows(
        segment_devices(readings.repartition(5)), segment_devices(readings)
    )


def test_identical_devices_share_a_cluster(spark):
    rows = [
        make_reading(n, 0, value, str(n))
        for n, value in enumerate([20, 20, 20, 150, 150])
    ]
    actual = set(
        collect_sorted_tuples(
            segment_devices(frame(spark, rows)), "cluster_id", "anomaly_share"
        )
    )
    assert actual in ({(0, 0), (1, 1)}, {(0, 1), (1, 0)})


def test_flags_multivariate_outliers_with_individually_normal_values(spark):
    rng = random.Random(1)
    outlier_minutes = {111, 222, 333}
    rows = []
    for minute in range(500):
        temperature_deviation = 1 if minute in outlier_minutes else rng.uniform(-1, 1)
        humidity_deviation = (
            temperature_deviation
            if minute in outlier_minutes
            else -temperature_deviation
        )
        humidity = 50 + 10 * humidity_deviation + rng.gauss(0, 1)
        rows.append(
            make_reading(2 * minute, 60 * minute, 22 + 3 * temperature_deviation)
        )
        rows.append(
            make_reading(2 * minute + 1, 60 * minute, humidity, sensor_type="humidity")
        )
    outliers = score_minutes(frame(spark, rows)).filter("is_outlier")
    assert collect_sorted_tuples(outliers, "minute_start") == [
        (time_at(60 * minute),) for minute in sorted(outlier_minutes)
    ]


def test_every_minute_gets_finite_outlier_score_despite_missing_values(
    spark, awkward_dir
):
    scored = models.multivariate_outlier_scores(spark, awkward_dir).toArrow()
    minute_counts_query = """
        SELECT device_id, date_trunc('minute', reading_time) AS minute_start,
               count(*) AS reading_count
        FROM sensor_readings GROUP BY 1, 2
    """
    expected = run_sql(minute_counts_query, awkward_dir)
    assert_same_rows(scored.select(expected.column_names), expected)
    assert all(0 <= score < math.inf for score in scored["outlier_score"].to_pylist())

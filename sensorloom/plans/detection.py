"""Jobs that detect anomalous readings, faulty sensors and room-level incidents."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom.analytics import (
    conditions,
    filters,
    incidents,
    outliers,
    peers,
    thresholds,
)
from sensorloom.sources.dataset import Dataset


def anomalies_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies using time-varying thresholds per sensor type."""
    dataset = Dataset(spark, data_dir)
    return thresholds.detect_by_rules(dataset.readings, dataset.rules)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and devices each candidate threshold would flag."""
    return thresholds.sweep(Dataset(spark, data_dir).readings)


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a sensor's consecutive anomalies into episodes with start, end and peak."""
    return incidents.find_anomaly_episodes(Dataset(spark, data_dir).readings)


def anomaly_conditions(
    spark: SparkSession, data_dir: str, min_anomalies: int = 10, min_lift: float = 1.5
) -> DataFrame:
    """Find combinations of room, sensor type, hour and battery level with high anomaly rates."""
    return conditions.find_high_risk_conditions(
        Dataset(spark, data_dir).readings, min_anomalies, min_lift
    )


def location_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which most of a room's devices were out of range."""
    return incidents.find_room_incidents(Dataset(spark, data_dir).readings)


def fault_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices with co-occurring anomalies to help identify shared root causes."""
    return incidents.find_shared_fault_groups(Dataset(spark, data_dir).readings)


def rolling_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find in-range readings that are z-score outliers over their sensor's last ten minutes."""
    return outliers.find_rolling_outliers(Dataset(spark, data_dir).readings)


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers per sensor using median absolute deviation, which is robust to masking."""
    return outliers.find_mad_outliers(Dataset(spark, data_dir).readings)


def value_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sudden changes between a sensor's consecutive readings."""
    return outliers.find_value_jumps(Dataset(spark, data_dir).readings)


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a sensor kept reporting exactly the same value."""
    return outliers.find_stuck_periods(Dataset(spark, data_dir).readings)


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day drift in each sensor's value distribution."""
    return outliers.compute_daily_drift(Dataset(spark, data_dir).readings)


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect small, persistent shifts in a sensor's level using two-sided CUSUM."""
    return filters.cusum_alarms(Dataset(spark, data_dir).readings)


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor with its peers in the same room to detect measurement bias."""
    return peers.compare_with_peers(Dataset(spark, data_dir).readings)


def device_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between sensors in the same room."""
    return peers.compute_room_correlations(Dataset(spark, data_dir).readings)

"""Jobs that feed dashboards and fleet reports."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from sensorloom.analytics import anomaly_reports, dashboards, fleet, reliability
from sensorloom.sources.dataset import Dataset


def latest_aggregates(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the latest rows of the minute aggregate table."""
    return dashboards.get_recent_aggregates(Dataset(spark, data_dir).aggregates, count)


def latest_anomalies(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the latest rows of the anomaly table."""
    return dashboards.get_recent_anomalies(Dataset(spark, data_dir).anomalies, count)


def series_range_read(
    spark: SparkSession,
    data_dir: str,
    device_id: str = "rig-0001",
    sensor_type: str = "temperature",
    start: datetime = datetime(2025, 2, 24, tzinfo=UTC),
    end: datetime = datetime(2025, 3, 4, 12, tzinfo=UTC),
    raw_from: datetime = datetime(2025, 3, 3, tzinfo=UTC),
) -> DataFrame:
    """Return one sensor's per-minute history from stored aggregates and recent raw readings."""
    dataset = Dataset(spark, data_dir)
    return dashboards.get_series_history(
        dataset.aggregates,
        dataset.readings,
        device_id,
        sensor_type,
        start,
        end,
        raw_from,
    )


def fleet_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fleet by day and sensor type, with subtotals and a grand total."""
    return dashboards.summarize_fleet(Dataset(spark, data_dir).aggregates)


def location_climate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each room's hourly temperature and humidity in separate columns."""
    return dashboards.summarize_room_climate(Dataset(spark, data_dir).readings)


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values in buckets of width five per sensor type and hour, for a heat map."""
    return dashboards.compute_hourly_histogram(Dataset(spark, data_dir).readings)


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily value percentiles for each room and sensor type."""
    return dashboards.estimate_daily_percentiles(Dataset(spark, data_dir).readings)


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to at most four points per 15 minutes for line charts."""
    return dashboards.downsample_m4(Dataset(spark, data_dir).readings)


def hour_of_day_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's hourly mean with the same hour on the previous seven days."""
    return dashboards.compute_same_hour_baseline(Dataset(spark, data_dir).aggregates)


def anomaly_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomalies per reading by hour and sensor type, with a trailing 24-hour rate."""
    dataset = Dataset(spark, data_dir)
    return anomaly_reports.hourly_rates(dataset.aggregates, dataset.anomalies)


def top_anomalous_devices(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the devices with the most anomalies on each day."""
    return anomaly_reports.worst_devices(Dataset(spark, data_dir).anomalies, count)


def anomaly_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored anomaly to its sensor's last normal minute aggregate."""
    dataset = Dataset(spark, data_dir)
    return anomaly_reports.with_last_normal_minute(
        dataset.anomalies, dataset.aggregates
    )


def device_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active minutes per device and day, including days with no readings."""
    return fleet.compute_daily_availability(Dataset(spark, data_dir).aggregates)


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct devices that reported in each hour and in the trailing day."""
    return fleet.estimate_active_devices(Dataset(spark, data_dir).aggregates)


def location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each device's location history as validity intervals."""
    return fleet.build_location_history(Dataset(spark, data_dir).readings)


def lookalike_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices whose history is split across IDs that differ only in case or spaces."""
    return fleet.find_device_id_variants(Dataset(spark, data_dir).readings)


def reporting_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's typical reporting interval and estimate its missing readings."""
    return reliability.compute_reporting_intervals(Dataset(spark, data_dir).readings)


def sensor_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean time between failures and to recovery, to plan replacements."""
    return reliability.compute_failure_statistics(Dataset(spark, data_dir).readings)

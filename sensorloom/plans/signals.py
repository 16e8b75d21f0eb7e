"""Time series jobs: resampling, alignment, smoothing and compression."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom.analytics import alignment, deadband, filters
from sensorloom.sources.dataset import Dataset
from sensorloom.storage.database import ARCHIVE, Database


def resample_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular readings to one-minute intervals, filling only short gaps."""
    return alignment.resample(Dataset(spark, data_dir).readings)


def time_weighted_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly time-weighted means and time out of range, unbiased by sampling rate."""
    return alignment.compute_hourly_time_weighted_means(
        Dataset(spark, data_dir).readings
    )


def temperature_humidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each device's temperature and humidity readings into wide rows by nearest timestamp."""
    return alignment.asof_join_channels(Dataset(spark, data_dir).readings)


def smoothed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth every series with an exponentially weighted moving average."""
    return filters.compute_ewma(Dataset(spark, data_dir).readings)


def deadband_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive deadband-compressed readings to keep them beyond the one-day retention period."""
    archive_table = Database.scratch(spark).table(ARCHIVE)
    archive_table.append(deadband.apply_deadband(Dataset(spark, data_dir).readings))
    return archive_table.read()

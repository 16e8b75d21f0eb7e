"""Model training and scoring jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sensorloom.functions.times import timestamp_literal
from sensorloom.models import regressions
from sensorloom.models.anomaly_risk import RiskModel, situations
from sensorloom.models.calibration import fit_sensor_offsets
from sensorloom.models.daily_pattern import forecast_day
from sensorloom.models.joint_outliers import score_minutes
from sensorloom.models.normal_ranges import sigma_clipped_ranges
from sensorloom.models.segments import segment_devices
from sensorloom.schemas import SERIES
from sensorloom.scratch import materialize, scratch_path
from sensorloom.sources.dataset import Dataset


def clipped_normal_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's normal range using iterative sigma clipping."""
    return sigma_clipped_ranges(Dataset(spark, data_dir).readings)


def calibrate_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's constant bias relative to co-located sensors."""
    return fit_sensor_offsets(Dataset(spark, data_dir).readings)


def battery_life_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each device's battery drain since its last recharge and predict the hours remaining."""
    return regressions.battery_outlook(Dataset(spark, data_dir).readings)


def humidity_soft_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute humidity from temperature for minutes when a device's humidity channel failed."""
    return regressions.estimate_humidity(Dataset(spark, data_dir).readings)


def hourly_value_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 2, tzinfo=UTC),
) -> DataFrame:
    """Fit each sensor's daily seasonality up to ``start`` and forecast the next 24 hourly means."""
    return forecast_day(Dataset(spark, data_dir).aggregates, start)


def next_anomaly_risk(
    spark: SparkSession,
    data_dir: str,
    score_from: datetime = datetime(2025, 3, 4, 6, tzinfo=UTC),
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a next-reading anomaly risk model, then score readings from ``score_from``."""
    features_df = materialize(situations(Dataset(spark, data_dir).readings))
    model_path = model_path or scratch_path(spark, "risk-model")
    RiskModel.train(features_df, before=score_from).save(spark, model_path)
    risk = RiskModel.load(spark, model_path).risk().alias("risk")
    scoring_df = features_df.filter(
        col("reading_time") >= timestamp_literal(score_from)
    )
    return scoring_df.select(
        "reading_id", *SERIES, "reading_time", "next_is_anomaly", risk
    )


def device_clusters(spark: SparkSession, data_dir: str, segments: int = 4) -> DataFrame:
    """Cluster devices by fault rate, reporting rate and battery for maintenance planning."""
    return segment_devices(Dataset(spark, data_dir).readings, segments)


def multivariate_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each device-minute for multivariate outliers that per-sensor thresholds miss."""
    return score_minutes(Dataset(spark, data_dir).readings)

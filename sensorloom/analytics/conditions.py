"""Identify the attribute combinations associated with out-of-range readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    isnan,
    least,
    lit,
    pmod,
    try_divide,
    when,
)

from sensorloom.functions.times import DAY, HOUR, period_number
from sensorloom.functions.values import NORMAL_BOUNDS, Bounds, has_battery_level
from sensorloom.scratch import materialize

_ATTRIBUTES = ("location", "sensor_type", "hour_of_day", "battery_band")
_BAND_WIDTH = 20


def find_high_risk_conditions(
    readings: DataFrame,
    min_anomalies: int = 10,
    min_lift: float = 1.5,
    bounds: Bounds = NORMAL_BOUNDS,
) -> DataFrame:
    """Find location, sensor type, UTC hour and battery band combinations with high anomaly rates.

    A condition specifies non-null values for a subset of these attributes; the rest are null and
    act as wildcards. ``lift`` is its anomaly rate divided by the overall rate, and ``device_count``
    is the number of distinct devices with anomalies. NaNs are excluded and duplicates are counted.
    """
    frequent = _count_by_condition(readings, bounds).filter(
        col("anomaly_count") >= min_anomalies
    )
    frequent = materialize(frequent)
    is_grand_total = _count_null_attributes() == len(_ATTRIBUTES)

    def get_total(count_col: str) -> Column:
        return frequent.filter(is_grand_total).select(count_col).scalar().cast("double")

    # Divide only once so that a lift exactly at the threshold is not rounded below it.
    lift = try_divide(
        col("anomaly_count") * get_total("reading_count"),
        col("reading_count") * get_total("anomaly_count"),
    )
    return (
        frequent.filter(~is_grand_total)
        .withColumn("lift", lift)
        .filter(col("lift") >= min_lift)
    )


def _count_by_condition(readings: DataFrame, bounds: Bounds) -> DataFrame:
    """Count readings, anomalies and anomalous devices per condition, including the grand total.

    Readings are pre-aggregated because the cube expands each input row 16 times. Only anomalies
    keep their device ID, so normal readings with the same attributes combine before the shuffle.
    """
    is_anomaly = bounds.broken_by()
    hour_of_day = pmod(period_number("reading_time", HOUR), DAY // HOUR)
    partial_counts = (
        readings.filter(~isnan("value"))
        .groupBy(
            "location",
            "sensor_type",
            hour_of_day.cast("int").alias("hour_of_day"),
            _battery_band().alias("battery_band"),
            when(is_anomaly, col("device_id")).alias("anomalous_device"),
        )
        .agg(count("*").alias("readings"), count_if(is_anomaly).alias("anomalies"))
    )
    counts = partial_counts.cube(*_ATTRIBUTES).agg(
        F.sum("readings").alias("reading_count"),
        F.sum("anomalies").alias("anomaly_count"),
        count_distinct("anomalous_device").alias("device_count"),
        bit_count(grouping_id()).alias("left_open"),
    )
    # Nulls not introduced by the cube are missing values, which cannot be part of a condition.
    return counts.filter(_count_null_attributes() == col("left_open")).drop("left_open")


def _battery_band() -> Column:
    """Return the battery band's lower bound, or null if unknown. Level 100 is in the top band."""
    level = col("battery_level")
    lower_bound = least(level - level % _BAND_WIDTH, lit(100 - _BAND_WIDTH))
    return when(has_battery_level(), lower_bound.cast("int"))


def _count_null_attributes() -> Column:
    return sum(col(name).isNull().cast("int") for name in _ATTRIBUTES)

"""Per-device linear regressions: battery level on time, and humidity on temperature."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    max_by,
    min_by,
    regr_intercept,
    regr_slope,
    regr_sxx,
    regr_sxy,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from sensorloom.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    micros_between,
)
from sensorloom.functions.values import (
    NORMAL_BOUNDS,
    channel_average,
    has_battery_level,
)
from sensorloom.operators.folds import between_group_comoment
from sensorloom.operators.slicing import SLICE, Slicing
from sensorloom.schemas import TIME_ORDER


def battery_outlook(
    readings: DataFrame,
    recharge_rise: float = 10,
    min_cycle: timedelta = 10 * MINUTE,
    min_drain: float = 0.01,
) -> DataFrame:
    """Estimate each device's hourly battery drain since its last recharge, and the hours remaining.

    Each slice is reduced to the co-moments of its last cycle, so readings are scanned only once.
    """
    slice_stats = _summarize_last_cycle_per_slice(readings, recharge_rise)
    device_window = Window.partitionBy("device_id")
    level_increase = col("first_level") - lag("last_level").over(
        device_window.orderBy(SLICE)
    )
    starts_new_cycle = col("recharged") | (level_increase > recharge_rise)
    # Measure time relative to the last reading so the intercept is the current battery level.
    hours = col("hours") + micros_between("last_time", "slice_end") / to_micros(HOUR)
    last_cycle = (
        slice_stats.withColumn("restart", when(starts_new_cycle, col(SLICE)))
        .withColumn("restart", F.max("restart").over(device_window))
        .withColumn("last_time", F.max("slice_end").over(device_window))
        .filter(col(SLICE) >= zeroifnull("restart"))
        .withColumn("hours", hours)
    )

    n = col("n")
    x = col("hours")
    y = col("mean_level")
    slope = try_divide(
        F.sum("xy") + between_group_comoment(n, x, y),
        F.sum("xx") + between_group_comoment(n, x, x),
    )
    device_models = last_cycle.groupBy("device_id", "last_time").agg(
        F.min("cycle_start").alias("cycle_start"),
        F.sum(n).alias("reading_count"),
        slope.alias("slope"),
        ((F.sum(n * y) - slope * F.sum(n * x)) / F.sum(n)).alias("level"),
    )
    is_long_enough = micros_between("cycle_start", "last_time") >= to_micros(min_cycle)
    drain_rate = when(is_long_enough, 0.0 - col("slope"))
    return device_models.select(
        "device_id",
        "cycle_start",
        "last_time",
        "reading_count",
        drain_rate.alias("drain_per_hour"),
        when(drain_rate > min_drain, col("level") / drain_rate).alias("hours_left"),
    )


def _summarize_last_cycle_per_slice(
    readings: DataFrame, recharge_rise: float
) -> DataFrame:
    """Aggregate each slice from its last recharge, if any, with hours relative to the slice end."""
    slicing = Slicing.of(readings, ["device_id"], TIME_ORDER)
    level = col("battery_level")
    sort_key = struct(*TIME_ORDER)
    slice_window = Window.partitionBy(*slicing.group)
    hours = micros_between("slice_end", "reading_time") / to_micros(HOUR)
    return (
        slicing.assign(readings.filter(has_battery_level()))
        .withColumn("rises", level - lag(level).over(slicing.window) > recharge_rise)
        .withColumn("recharge", F.max(when(col("rises"), sort_key)).over(slice_window))
        .withColumn("slice_end", F.max("reading_time").over(slice_window))
        .filter(col("recharge").isNull() | (sort_key >= col("recharge")))
        .groupBy(*slicing.group)
        .agg(
            (count_if("rises") > 0).alias("recharged"),
            F.min("reading_time").alias("cycle_start"),
            F.max("reading_time").alias("slice_end"),
            min_by(level, sort_key).alias("first_level"),
            max_by(level, sort_key).alias("last_level"),
            count("*").alias("n"),
            avg(hours).alias("hours"),
            avg(level).alias("mean_level"),
            regr_sxx(level, hours).alias("xx"),
            regr_sxy(level, hours).alias("xy"),
        )
    )


def estimate_humidity(
    readings: DataFrame,
    min_training_minutes: int = 5,
    min_temperature_range: float = 0.001,
) -> DataFrame:
    """Impute missing humidity from temperature, training on each device's minutes that have both."""
    minute_averages = (
        readings.filter(
            NORMAL_BOUNDS.contain() & col("sensor_type").isin("temperature", "humidity")
        )
        .groupBy("device_id", floor_time("reading_time", MINUTE).alias("minute_start"))
        .agg(
            channel_average("temperature").alias("avg_temperature"),
            channel_average("humidity").alias("humidity"),
        )
        .filter(col("avg_temperature").isNotNull())
    )
    device_models = (
        minute_averages.filter(col("humidity").isNotNull())
        .groupBy("device_id")
        .agg(
            count("*").alias("training_minutes"),
            (F.max("avg_temperature") - F.min("avg_temperature")).alias("span"),
            regr_slope("humidity", "avg_temperature").alias("slope"),
            regr_intercept("humidity", "avg_temperature").alias("intercept"),
        )
        .filter(
            (col("training_minutes") >= min_training_minutes)
            & (col("span") > min_temperature_range)
        )
    )
    estimate = col("intercept") + col("slope") * col("avg_temperature")
    # Join skew is bounded because each device has at most one row per minute.
    return (
        minute_averages.filter(col("humidity").isNull())
        .join(device_models, "device_id")
        .select(
            "device_id",
            "minute_start",
            "avg_temperature",
            estimate.alias("estimated_humidity"),
            "training_minutes",
        )
    )

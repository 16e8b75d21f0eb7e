"""Time alignment of irregular readings: resampling, time-weighted means and as-of joins."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    explode,
    greatest,
    least,
    sequence,
    struct,
    when,
)

from sensorloom.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    period_number,
    period_start,
    shift_time,
)
from sensorloom.functions.values import NORMAL_BOUNDS, Bounds, is_finite, sum_or_zero
from sensorloom.operators.folds import max_aggregator, min_aggregator
from sensorloom.operators.slicing import WindowFrame, Slicing
from sensorloom.schemas import SERIES, TIME_ORDER

_MICROSECOND = timedelta(microseconds=1)


def resample(
    readings: DataFrame, step: timedelta = MINUTE, max_gap: timedelta = 10 * MINUTE
) -> DataFrame:
    """Resample each series at multiples of ``step``, linearly interpolating gaps up to ``max_gap``.

    If readings share a timestamp, the last to arrive is used.
    """
    # The minimum over following rows is the last reading to arrive at the earliest timestamp.
    next_sort_key = struct(
        "reading_time", bitwise_not("reading_id").alias("recency"), "value"
    )
    segments = (
        Slicing.of(readings, SERIES, TIME_ORDER)
        .scan(
            readings.filter(is_finite()),
            next=(min_aggregator(next_sort_key), WindowFrame.AFTER),
        )
        .filter(~col("next.reading_time").eqNullSafe(col("reading_time")))
    )

    # Each reading generates the grid points in [reading_time, next.reading_time).
    gap = micros_between("reading_time", "next.reading_time")
    segment_end = when(
        gap <= to_micros(max_gap), shift_time("next.reading_time", -_MICROSECOND)
    )
    first_step = period_number(shift_time("reading_time", -_MICROSECOND), step) + 1
    last_step = period_number(coalesce(segment_end, "reading_time"), step)
    grid_points = (
        segments.filter(first_step <= last_step)
        .withColumn("step", explode(sequence(first_step, last_step)))
        .withColumn("grid_time", period_start(col("step"), step))
    )
    is_interpolated = col("grid_time") > col("reading_time")
    fraction = micros_between("reading_time", "grid_time") / gap
    interpolated_value = col("value") + (col("next.value") - col("value")) * fraction
    return grid_points.select(
        *SERIES,
        "grid_time",
        when(is_interpolated, interpolated_value)
        .otherwise(col("value"))
        .alias("grid_value"),
        is_interpolated.alias("interpolated"),
    )


def compute_hourly_time_weighted_means(
    readings: DataFrame,
    max_hold: timedelta = 5 * MINUTE,
    bounds: Bounds = NORMAL_BOUNDS,
) -> DataFrame:
    """Compute hourly means weighted by the time until the next reading, capped at ``max_hold``."""
    with_next = Slicing.of(readings, SERIES, TIME_ORDER).lead(
        readings.filter(is_finite()), ["reading_time"], "next"
    )
    hours = sequence(
        period_number("reading_time", HOUR),
        period_number(shift_time("until", -_MICROSECOND), HOUR),
    )
    hold_micros = micros_between(
        greatest("reading_time", "hour_start"),
        least("until", shift_time("hour_start", HOUR)),
    )
    out_of_range_micros = when(bounds.broken_by(), col("held"))
    return (
        with_next.withColumn(
            "until", least("next.reading_time", shift_time("reading_time", max_hold))
        )
        .filter(col("until") > col("reading_time"))
        .withColumn("hour", explode(hours))
        .withColumn("hour_start", period_start(col("hour"), HOUR))
        .withColumn("held", hold_micros)
        .groupBy(*SERIES, "hour_start")
        .agg(
            (F.sum("held") / to_micros(SECOND)).alias("covered_seconds"),
            (F.sum(col("value") * col("held")) / F.sum("held")).alias("weighted_avg"),
            (sum_or_zero(out_of_range_micros) / to_micros(SECOND)).alias(
                "out_of_range_seconds"
            ),
        )
    )


def asof_join_channels(
    readings: DataFrame,
    left_channel: str = "temperature",
    right_channel: str = "humidity",
    tolerance: timedelta = 30 * SECOND,
) -> DataFrame:
    """Join each ``left_channel`` reading to its device's ``right_channel`` reading nearest in time.

    Ties are broken by earliest reading time, then by earliest arrival.
    """
    channel_readings = readings.filter(
        col("sensor_type").isin(left_channel, right_channel)
    )
    is_right_channel = col("sensor_type") == right_channel
    reading = struct(*TIME_ORDER, "value").alias("reading")
    # The backward match needs the latest time but the lowest ID, so invert the ID's sort order.
    backward_sort_key = struct("reading_time", bitwise_not("reading_id"), reading)
    with_neighbors = Slicing.of(readings, ["device_id"], TIME_ORDER).scan(
        channel_readings,
        earlier=(
            max_aggregator(when(is_right_channel, backward_sort_key)),
            WindowFrame.BEFORE,
        ),
        later=(min_aggregator(when(is_right_channel, reading)), WindowFrame.AFTER),
    )
    candidates = []
    for neighbor in (col("earlier.reading"), col("later")):
        distance = F.abs(micros_between("reading_time", neighbor["reading_time"]))
        candidate = struct(distance.alias("distance"), neighbor.alias("reading"))
        candidates.append(when(distance <= to_micros(tolerance), candidate))
    return (
        with_neighbors.filter(~is_right_channel)
        .withColumn("nearest", least(*candidates)["reading"])
        .select(
            "reading_id",
            "device_id",
            "reading_time",
            col("value").alias(left_channel),
            col("nearest.reading_id").alias(f"{right_channel}_id"),
            col("nearest.reading_time").alias(f"{right_channel}_time"),
            col("nearest.value").alias(right_channel),
        )
    )

"""Estimate constant sensor offsets, separating them from changing room conditions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit

from sensorloom.analytics.peers import ROOM_WINDOW_KEY, compute_device_means
from sensorloom.functions.times import QUARTER_HOUR
from sensorloom.operators.slicing import Slicing
from sensorloom.schemas import SERIES
from sensorloom.scratch import cached, materialize, release

_PASSES_PER_CHECKPOINT = 2


def fit_sensor_offsets(
    readings: DataFrame,
    window_duration: timedelta = QUARTER_HOUR,
    num_iterations: int = 10,
) -> DataFrame:
    """Fit "device mean = room level + sensor offset" by alternating least squares.

    Each observation is a device's mean for a room and window shared with another device. Offsets
    start at zero. Each iteration estimates room levels from the offsets, then updates the offsets
    from those levels.
    """
    if num_iterations < 1:
        raise ValueError("calibration takes at least one pass")
    device_means = materialize(compute_device_means(readings, window_duration))
    by_room = Slicing.of(device_means, ROOM_WINDOW_KEY, ["device_id"])
    by_series = Slicing.of(device_means, SERIES, ["window_start", "location"])

    # Cache the means under both partitionings so each iteration shuffles only levels and offsets.
    with cached(by_room.arrange(device_means)) as room_df, cached(
        by_series.arrange(device_means)
    ) as series_df:
        offsets = checkpoint = _offsets(
            by_room.attach(room_df, _estimate_room_levels(room_df, lit(0.0)))
        )
        for iteration in range(2, num_iterations + 1):
            levels = _estimate_room_levels(
                by_series.attach(series_df, offsets), col("sensor_offset")
            )
            offsets = _offsets(by_room.attach(room_df, levels))
            if iteration % _PASSES_PER_CHECKPOINT == 0 or iteration == num_iterations:
                offsets = materialize(offsets)
                release(checkpoint)
                checkpoint = offsets
    return offsets


def _estimate_room_levels(device_means: DataFrame, offset: Column) -> DataFrame:
    room_levels = device_means.groupBy(*ROOM_WINDOW_KEY).agg(
        avg(col("device_avg") - offset).alias("level"), count("*").alias("devices")
    )
    return room_levels.filter(col("devices") > 1)


def _offsets(device_means: DataFrame) -> DataFrame:
    return device_means.groupBy(*SERIES).agg(
        count("*").alias("cell_count"),
        avg(col("device_avg") - col("level")).alias("sensor_offset"),
    )

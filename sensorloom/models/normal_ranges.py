"""Estimate each sensor's normal range using sigma clipping."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from sensorloom.functions.values import is_finite
from sensorloom.operators.lookup import join_lookup
from sensorloom.schemas import SERIES
from sensorloom.scratch import materialize

# Tolerance that prevents rounding error from clipping values in a constant series.
_MARGIN = 1e-6

# Squaring values beyond this magnitude could overflow, so those series are scaled down first.
_OVERFLOW_THRESHOLD = 2.0**400
_DOWNSCALE_FACTOR = 2.0**-600


def sigma_clipped_ranges(
    readings: DataFrame, sigmas: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Return each series' range after iterative clipping at ``sigmas`` standard deviations.

    The retained values always form an interval, so each iteration is one aggregation over the
    readings within their series' current range. A series converges when an iteration removes none
    of its values.
    """
    if sigmas < 1:
        raise ValueError("less than one deviation could discard every value")
    finite_readings = readings.filter(is_finite())
    value, scale = col("value"), col("scale")
    deviation = F.abs(value * scale - col("normal_avg") * scale)
    is_inlier = value.between(col("normal_min"), col("normal_max")) & (
        deviation <= sigmas * col("scaled_stddev") + _MARGIN * scale
    )

    unconverged = finite_readings.groupBy(*SERIES).agg(
        count("*").alias("size"), *_describe()
    )
    converged = []
    for iteration in range(max_iterations):
        previous_ranges = unconverged.withColumnRenamed("kept_count", "count_before")
        inliers = join_lookup(
            finite_readings, previous_ranges, SERIES, ["reading_id"]
        ).filter(is_inlier)
        ranges = materialize(
            inliers.groupBy(*SERIES, "size", "count_before").agg(*_describe())
        )
        was_clipped = col("kept_count") < col("count_before")
        converged.append(_select_output_columns(ranges.filter(~was_clipped), iteration))
        unconverged = ranges.filter(was_clipped).drop("count_before")
        if unconverged.isEmpty():
            break
    return reduce(
        DataFrame.union, converged, _select_output_columns(unconverged, max_iterations)
    )


def _describe() -> list[Column]:
    value = col("value")
    min_value, max_value = F.min(value), F.max(value)
    needs_scaling = greatest(-min_value, max_value) > _OVERFLOW_THRESHOLD
    mean = when(
        needs_scaling, avg(value * _DOWNSCALE_FACTOR) / _DOWNSCALE_FACTOR
    ).otherwise(avg(value))
    stddev = when(needs_scaling, F.stddev(value * _DOWNSCALE_FACTOR)).otherwise(
        F.stddev(value)
    )
    return [
        count("*").alias("kept_count"),
        least(greatest(mean, min_value), max_value).alias("normal_avg"),
        min_value.alias("normal_min"),
        max_value.alias("normal_max"),
        when(needs_scaling, _DOWNSCALE_FACTOR).otherwise(1.0).alias("scale"),
        zeroifnull(stddev).alias("scaled_stddev"),
    ]


def _select_output_columns(ranges: DataFrame, num_iterations: int) -> DataFrame:
    return ranges.select(
        *SERIES,
        lit(num_iterations).alias("rounds"),
        "kept_count",
        (col("size") - col("kept_count")).alias("discarded_count"),
        "normal_avg",
        "normal_min",
        "normal_max",
    )

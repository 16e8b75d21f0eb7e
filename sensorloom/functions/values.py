"""Validity checks, anomaly thresholds and aggregations for sensor values.

Spark sorts NaN above every number. Telemetry needs IEEE 754 semantics instead: NaN never violates
a bound, and it propagates through a minimum just as it does through a maximum or a mean.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnan,
    least,
    lit,
    try_divide,
    when,
)

# Reason labels used in the anomaly table.
BELOW_THRESHOLD = "Below Threshold"
ABOVE_THRESHOLD = "Above Threshold"

STATISTIC_COLUMNS = ("min_value", "max_value", "avg_value", "reading_count")


@dataclass(frozen=True)
class Bounds:
    """An inclusive range of normal values. NaN is neither in range nor out of range."""

    low: float = 0.0
    high: float = 100.0

    def __post_init__(self):
        if not self.low <= self.high:
            raise ValueError(f"{self.low} to {self.high} is not a range")

    def contain(self, column: str = "value") -> Column:
        return col(column).between(self.low, self.high)

    def broken_by(self, column: str = "value") -> Column:
        value = col(column)
        return ((value < self.low) | (value > self.high)) & ~isnan(value)

    def reason(self, column: str = "value") -> Column:
        """Return the label of the violated bound, or null if neither is violated."""
        return breach_reason(col(column), lit(float(self.low)), lit(float(self.high)))


NORMAL_BOUNDS = Bounds()


def breach_reason(value: Column, low: Column, high: Column) -> Column:
    """Return the label of the bound ``value`` violates, or null. Null or NaN bounds are ignored."""
    is_below = (value < low) & ~isnan(low)
    is_above = (value > high) & ~isnan(value)
    return when(is_below, BELOW_THRESHOLD).when(is_above, ABOVE_THRESHOLD)


def is_finite(column: str = "value") -> Column:
    return (col(column) > -math.inf) & (col(column) < math.inf)


def finite_or_null(column: str) -> Column:
    return when(is_finite(column), col(column)).alias(column)


def has_battery_level() -> Column:
    """Whether the battery level is a valid percentage. 0 is the sentinel for a missing level."""
    return (col("battery_level") > 0) & (col("battery_level") <= 100)


def nan_min(column: str) -> Column:
    """Return the minimum, or NaN if any value is NaN."""
    return 0.0 - F.max(-col(column))


def value_statistics() -> list[Column]:
    """Return the min, max, mean and count aggregations for a group of readings."""
    return [
        nan_min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("avg_value"),
        count("*").alias("reading_count"),
    ]


def weighted_average() -> Column:
    """Return the count-weighted mean of pre-aggregated rows, or null if there are no readings."""
    return try_divide(
        F.sum(col("avg_value") * col("reading_count")), F.sum("reading_count")
    )


def merged_statistics() -> list[Column]:
    """Return aggregations that roll up the min, max, mean and count of pre-aggregated rows."""
    return [
        nan_min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        weighted_average().alias("avg_value"),
        F.sum("reading_count").alias("reading_count"),
    ]


def channel_average(sensor_type: str, bounds: Bounds = NORMAL_BOUNDS) -> Column:
    """Return the mean of a group's in-range readings for one sensor type."""
    return avg(
        when((col("sensor_type") == sensor_type) & bounds.contain(), col("value"))
    )


def sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``. NaN maps to ``high``."""
    return least(greatest(value, lit(low)), lit(high))

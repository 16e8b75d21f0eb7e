"""Exact order statistics per key, without moving all of a key's values to one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from sensorloom.operators.folds import sum_aggregator
from sensorloom.operators.slicing import SLICE, WindowFrame, Slicing
from sensorloom.scratch import materialize

FREQUENCY = "copies"
LAST_RANK = "last_rank"
GROUP_SIZE = "group_size"


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute and materialize the ``FREQUENCY`` of each distinct value per key."""
    return materialize(df.groupBy(*keys, value_col).agg(count("*").alias(FREQUENCY)))


def with_ranks(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each value's one-based ``LAST_RANK`` and its key's ``GROUP_SIZE`` to a histogram."""
    frequency_sum = sum_aggregator(FREQUENCY)
    aggregations = {
        LAST_RANK: (frequency_sum, WindowFrame.THROUGH),
        GROUP_SIZE: (frequency_sum, WindowFrame.ALL),
    }
    return (
        Slicing.of(histogram_df, keys, [value_col])
        .scan(histogram_df, **aggregations)
        .drop(SLICE)
    )


def value_at_percentile(value_col: str, percentile: int) -> Column:
    """Aggregate ``with_ranks`` output to the nearest-rank ``percentile`` (0-100)."""
    return F.min(
        when(col(LAST_RANK) * 100 >= col(GROUP_SIZE) * percentile, col(value_col))
    )


def median(value_col: str) -> Column:
    """Aggregate ``with_ranks`` output to the median, averaging the middle two for even counts."""
    upper_median = F.min(when(col(LAST_RANK) * 2 > col(GROUP_SIZE), col(value_col)))
    return midpoint(value_at_percentile(value_col, 50), upper_median)


def midpoint(low: Column, high: Column) -> Column:
    """Return the mean of two numbers, halving each first to avoid overflow on large doubles."""
    return low / 2 + high / 2

"""Sensor reliability metrics: reporting intervals, missed reports and failure statistics."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    isnan,
    least,
    lit,
    try_divide,
    unix_millis,
    when,
)

from sensorloom.functions.times import (
    MILLISECOND,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
)
from sensorloom.functions.values import NORMAL_BOUNDS, Bounds, sum_or_zero
from sensorloom.operators.slicing import Slicing
from sensorloom.schemas import SERIES, TIME_ORDER


def compute_reporting_intervals(
    readings: DataFrame, max_gap: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compute each series' median reporting interval and estimate missed reports from longer gaps.

    Gaps longer than ``max_gap`` (device sleep) and zero-length gaps (resends) are ignored.
    """
    lagged = Slicing.of(readings, SERIES, TIME_ORDER).lag(
        readings, ["reading_time"], "previous"
    )
    gap_ms = unix_millis("reading_time") - unix_millis("previous.reading_time")
    gap_counts = (
        lagged.filter(gap_ms.between(1, max_gap // MILLISECOND))
        .groupBy(*SERIES, gap_ms.alias("gap"))
        .agg(count("*").alias("copies"))
    )
    # A window partition holds at most one row per millisecond of max_gap, regardless of series size.
    series_window = Window.partitionBy(*SERIES)
    cumulative_count = F.sum("copies").over(series_window.orderBy("gap"))
    missed_per_gap = greatest(floor(col("gap") / col("usual") - 0.5), lit(0))
    interval_count = F.sum("copies")
    missed_count = F.sum(missed_per_gap * col("copies"))
    return (
        gap_counts.withColumn(
            "is_long", cumulative_count * 2 >= F.sum("copies").over(series_window)
        )
        .withColumn(
            "usual", F.min(when(col("is_long"), col("gap"))).over(series_window)
        )
        .groupBy(
            *SERIES, (col("usual") / (SECOND // MILLISECOND)).alias("interval_seconds")
        )
        .agg(
            interval_count.alias("interval_count"),
            missed_count.alias("missed_reports"),
            (interval_count / (interval_count + missed_count)).alias("delivered_share"),
        )
    )


def compute_failure_statistics(
    readings: DataFrame,
    max_hold: timedelta = 5 * MINUTE,
    bounds: Bounds = NORMAL_BOUNDS,
) -> DataFrame:
    """Compute each series' mean time between failures (MTBF) and mean time to recovery (MTTR).

    A failure starts when a series goes out of ``bounds``. Each reading's state is carried forward
    to the next reading, for at most ``max_hold``. NaN values are ignored.
    """
    states = readings.filter(~isnan("value")).withColumn("is_down", bounds.broken_by())
    lagged = Slicing.of(readings, SERIES, TIME_ORDER).lag(
        states, ["reading_time", "is_down"], "previous"
    )
    was_down = col("previous.is_down")
    duration_micros = least(
        micros_between("previous.reading_time", "reading_time"),
        lit(to_micros(max_hold)),
    )
    totals = lagged.groupBy(*SERIES).agg(
        count_if(col("is_down") & ~was_down.eqNullSafe(True)).alias("failure_count"),
        (sum_or_zero(when(~was_down, duration_micros)) / to_micros(SECOND)).alias(
            "up_seconds"
        ),
        (sum_or_zero(when(was_down, duration_micros)) / to_micros(SECOND)).alias(
            "down_seconds"
        ),
    )
    return totals.withColumns(
        {
            "seconds_between_failures": try_divide("up_seconds", "failure_count"),
            "seconds_to_recovery": try_divide("down_seconds", "failure_count"),
            "up_share": try_divide(
                "up_seconds", col("up_seconds") + col("down_seconds")
            ),
        }
    )

"""Batch analysis of how out-of-order readings affect the one-minute streaming aggregation.

The watermark is the maximum event time seen so far across all devices, minus the allowed lateness.
A window closes when the watermark reaches its end, and readings that arrive for it later are dropped.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from sensorloom.analytics.aggregates import to_table_rows, aggregate_by_window
from sensorloom.functions.times import (
    MINUTE,
    SECOND,
    floor_time,
    period_number,
    seconds_between,
    shift_time,
)
from sensorloom.functions.values import sum_or_zero
from sensorloom.operators.folds import max_aggregator, min_aggregator
from sensorloom.operators.lookup import join_lookup
from sensorloom.operators.slicing import SLICE, WindowFrame, Slicing
from sensorloom.schemas import SERIES
from sensorloom.scratch import materialize

ALLOWED_LATENESS = 5 * SECOND
LATENESS_CANDIDATES_SECONDS = (0, 5, 30, 60, 300, 3600)


def window_close_time(allowed_lateness: timedelta) -> Column:
    """Return the event time at which a reading's one-minute window closes."""
    return shift_time(floor_time("reading_time", MINUTE), MINUTE + allowed_lateness)


def find_late_readings(
    readings: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Find readings that arrived behind the watermark and flag those whose window had closed."""
    return (
        Slicing.of(readings, [], ["reading_id"])
        .scan(
            readings, newest_seen=(max_aggregator("reading_time"), WindowFrame.BEFORE)
        )
        .filter(col("newest_seen") > shift_time("reading_time", allowed_lateness))
        .select(
            "reading_id",
            *SERIES,
            "reading_time",
            "newest_seen",
            seconds_between("reading_time", "newest_seen").alias("behind_seconds"),
            (col("newest_seen") >= window_close_time(allowed_lateness)).alias(
                "dropped"
            ),
        )
    )


def with_closing_arrivals(
    readings: DataFrame, arrival_col: str, thresholds: Mapping[str, timedelta]
) -> DataFrame:
    """Add each reading's ``minute`` and, per lateness threshold, the arrival that closed it.

    Each threshold's column holds the ``arrival_col`` value of the reading that closed the window,
    or null if it stays open. This is computed on one row per minute to avoid sorting the readings.
    """
    with_minute = readings.withColumn("minute", period_number("reading_time", MINUTE))
    watermark_minutes = [
        period_number(shift_time("reading_time", -allowed_lateness), MINUTE).alias(name)
        for name, allowed_lateness in thresholds.items()
    ]
    first_arrivals = [
        F.min(when(col("under") == n, col("first"))).alias(n) for n in thresholds
    ]
    minutes = materialize(
        with_minute.groupBy("minute", *watermark_minutes)
        .agg(F.min(arrival_col).alias("first"))
        .unpivot("first", ["minute", *thresholds], "under", "minute")
        .groupBy("minute")
        .agg(*first_arrivals)
    )
    closing_aggs = {
        name: (min_aggregator(name), WindowFrame.AFTER) for name in thresholds
    }
    closing_arrivals = (
        Slicing.of(minutes, [], ["minute"]).scan(minutes, **closing_aggs).drop(SLICE)
    )
    return join_lookup(with_minute, closing_arrivals, ["minute"], [arrival_col])


def count_drops_by_allowed_lateness(
    readings: DataFrame, lateness_seconds: Sequence[int] = LATENESS_CANDIDATES_SECONDS
) -> DataFrame:
    """Count dropped readings and affected or fully lost series windows per lateness threshold."""
    thresholds = {f"after_{seconds}": seconds * SECOND for seconds in lateness_seconds}
    drop_counts = [
        count_if(col("reading_id") > col(name)).alias(name) for name in thresholds
    ]
    window_counts = (
        with_closing_arrivals(readings, "reading_id", thresholds)
        .groupBy(*SERIES, "minute")
        .agg(count("*").alias("readings"), *drop_counts)
    )
    metrics = [
        struct(
            lit(allowed_lateness // SECOND).alias("allowance_seconds"),
            sum_or_zero(name).alias("dropped_readings"),
            try_divide(F.sum(name), F.sum("readings")).alias("dropped_share"),
            count_if(col(name) > 0).alias("damaged_minutes"),
            count_if(col(name) == col("readings")).alias("lost_minutes"),
        )
        for name, allowed_lateness in thresholds.items()
    ]
    return window_counts.agg(array(*metrics).alias("outcomes")).select(
        inline("outcomes")
    )


def simulate_streaming_aggregation(
    readings: DataFrame,
    arrival_col: str = "reading_id",
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Return the aggregates a stream would emit if its watermark advanced after every reading."""
    annotated = with_closing_arrivals(
        readings, arrival_col, {"closer": allowed_lateness}
    )
    on_time = annotated.filter(col(arrival_col) < col("closer"))
    return to_table_rows(aggregate_by_window(on_time, MINUTE, arrival_col))

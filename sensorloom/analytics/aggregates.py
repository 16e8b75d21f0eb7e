"""Windowed aggregation of readings, plus deduplication, rollups and audits of stored aggregates."""

from datetime import timedelta
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by

from sensorloom.functions.times import MINUTE, SECOND, floor_time, shift_time, utc_date
from sensorloom.functions.values import (
    STATISTIC_COLUMNS,
    merged_statistics,
    sum_or_zero,
    value_statistics,
)
from sensorloom.schemas import AGGREGATE_KEY, SERIES


class EventTime(StrEnum):
    """Which window timestamp to store as ``event_time``."""

    LAST_ARRIVAL = "last_arrival_time"
    LATEST = "latest_time"
    WINDOW_END = "window_end"


def window_time_aggregates(arrival_col: str) -> list[Column]:
    """Return aggregates for the maximum reading time and the time of the last reading to arrive."""
    return [
        F.max("reading_time").alias("latest_time"),
        max_by("reading_time", arrival_col).alias("last_arrival_time"),
    ]


def aggregate_by_window(
    readings: DataFrame, duration: timedelta = MINUTE, arrival_col: str = "reading_id"
) -> DataFrame:
    """Compute the minimum, maximum, mean and count per series and tumbling window."""
    return (
        readings.groupBy(
            *SERIES, floor_time("reading_time", duration).alias("window_start")
        )
        .agg(*window_time_aggregates(arrival_col), *value_statistics())
        .select(
            *SERIES,
            "window_start",
            shift_time("window_start", duration).alias("window_end"),
            "latest_time",
            "last_arrival_time",
            *STATISTIC_COLUMNS,
        )
    )


def to_table_rows(
    windows: DataFrame, time_mode: EventTime = EventTime.LAST_ARRIVAL
) -> DataFrame:
    """Convert window aggregates to the table schema, truncating ``event_time`` to seconds."""
    stored_time = floor_time(EventTime(time_mode).value, SECOND)
    return windows.select(stored_time.alias("event_time"), *SERIES, *STATISTIC_COLUMNS)


def build_minute_aggregates(readings: DataFrame) -> DataFrame:
    """Build minute aggregate rows from landed readings, without dropping late data."""
    return to_table_rows(aggregate_by_window(readings))


def current_aggregates(versions: DataFrame) -> DataFrame:
    """Return the last inserted row per series and event time, with its ``version_count``."""
    # insert_seq is unique, so every max_by selects the same row. Using a struct would force a sort.
    return versions.groupBy("event_time", *SERIES).agg(
        *(max_by(name, "insert_seq").alias(name) for name in STATISTIC_COLUMNS),
        F.max("insert_seq").alias("insert_seq"),
        count("*").alias("version_count"),
    )


def rollup(aggregates: DataFrame, duration: timedelta, start_col: str) -> DataFrame:
    """Roll up minute aggregates into longer periods without rescanning the raw readings."""
    return aggregates.groupBy(
        *SERIES, floor_time("event_time", duration).alias(start_col)
    ).agg(
        F.max("event_time").alias("event_time"),
        *merged_statistics(),
        count("*").alias("minute_rows"),
    )


def find_duplicate_minutes(versions: DataFrame) -> DataFrame:
    """Find minutes where a series has multiple current rows, which rollups would double-count.

    A replay only replaces a row with the same event time. ``surplus_readings`` is the total
    reading count of all current rows in the minute except the last one inserted.
    """
    last_count = max_by("reading_count", "insert_seq")
    return (
        current_aggregates(versions)
        .groupBy(*SERIES, floor_time("event_time", MINUTE).alias("minute_start"))
        .agg(
            count("*").alias("current_rows"),
            F.max("insert_seq").alias("last_insert_seq"),
            last_count.alias("reading_count"),
            (F.sum("reading_count") - last_count).alias("surplus_readings"),
        )
        .filter(col("current_rows") > 1)
    )


def reconcile_counts(readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Reconcile stored minute counts against raw readings, summarized per series and day."""
    raw = readings.select(
        *SERIES, col("reading_time").alias("event_time"), lit(1).alias("raw")
    )
    stored = current_aggregates(versions).select(
        *AGGREGATE_KEY, col("reading_count").alias("stored")
    )
    minute_counts = (
        raw.unionByName(stored, allowMissingColumns=True)
        .groupBy(*SERIES, floor_time("event_time", MINUTE).alias("minute"))
        .agg(F.sum("raw").alias("raw"), F.sum("stored").alias("stored"))
    )
    return minute_counts.groupBy(*SERIES, utc_date("minute").alias("audit_date")).agg(
        count_if(col("raw") == col("stored")).alias("matching_minutes"),
        count_if(col("raw") != col("stored")).alias("differing_minutes"),
        count_if(col("stored").isNull()).alias("raw_only_minutes"),
        count_if(col("raw").isNull()).alias("stored_only_minutes"),
        sum_or_zero("raw").alias("raw_readings"),
        sum_or_zero("stored").alias("stored_readings"),
    )

"""Table maintenance: retention, compaction, backfill and rollup refresh.

Each operation is safe to rerun after an interruption.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from sensorloom.analytics.aggregates import (
    build_minute_aggregates,
    current_aggregates,
    rollup,
)
from sensorloom.analytics.thresholds import detect
from sensorloom.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    MILLISECOND,
    as_utc,
    timestamp_literal,
    period_number,
    period_start,
    utc_date,
)
from sensorloom.functions.values import NORMAL_BOUNDS, STATISTIC_COLUMNS, Bounds
from sensorloom.schemas import AGGREGATE_KEY, SERIES, VALUE_STATISTICS
from sensorloom.storage.database import CORE_TABLES, RAW_READINGS, Database
from sensorloom.storage.tables import Table, TableSpec, by_date

RAW_RETENTION = DAY

DAILY_ROLLUP = TableSpec(
    name="sensor_daily_rollup",
    columns=f"device_id string, sensor_type string, event_date date, {VALUE_STATISTICS}",
    partitioning=by_date("event_date"),
    order=SERIES,
    key=(*SERIES, "event_date"),
)

_LAST_INSERT_PROPERTY = "sensorloom.last_insert_seq"
_LAST_MAINTENANCE_PROPERTY = "sensorloom.last_upkeep_ms"


def drop_expired_hours(
    table: Table, as_of: datetime, retention: timedelta = RAW_RETENTION
) -> None:
    """Drop the fully expired partitions of an hour-partitioned table without reading them."""
    cutoff_hour = (as_utc(as_of) - retention - EPOCH) // HOUR
    table.drop_partitions(lambda hour: int(hour) < cutoff_hour)


def enforce_retention(
    raw_table: Table,
    as_of: datetime,
    retention: timedelta = RAW_RETENTION,
    defer_drop: bool = False,
) -> None:
    """Delete raw readings with a timestamp at or before ``as_of - retention``.

    Only the hourly partition containing the cutoff is rewritten.
    """
    drop_expired_hours(raw_table, as_of, retention)
    cutoff = as_utc(as_of) - retention
    cutoff_partitions = [str((cutoff - EPOCH) // HOUR)]
    is_retained = col("timestamp") > timestamp_literal(cutoff)
    if not raw_table.read(cutoff_partitions).filter(~is_retained).isEmpty():
        raw_table.replace(
            cutoff_partitions,
            raw_table.read(cutoff_partitions).filter(is_retained),
            defer_drop=defer_drop,
        )


def run_maintenance(database: Database, now: datetime, interval: timedelta) -> None:
    """Expire raw readings and compact the core tables, at most once per ``interval``.

    Intervals are aligned to the epoch, so six hours means 00:00, 06:00, 12:00 and 18:00 UTC. Each
    table records its last maintenance run, and only partitions written since then are compacted.
    """
    period_start_ms = (as_utc(now) - EPOCH) // interval * interval // MILLISECOND
    for spec in filter(database.has_table, CORE_TABLES):
        table = database.table(spec)
        last_run_ms = table.get_property(_LAST_MAINTENANCE_PROPERTY)
        if last_run_ms is None or int(last_run_ms) < period_start_ms:
            if spec is RAW_READINGS:
                enforce_retention(table, now, defer_drop=True)
            table.compact(defer_drop=True)
            table.set_property(_LAST_MAINTENANCE_PROPERTY, period_start_ms)


def backfill_aggregates(readings: DataFrame, aggregate_table: Table) -> None:
    """Recompute minute aggregates from landed readings and upsert them by the table's key.

    If the table has an ``outcome`` column, each row is marked 'inserted', 'replaced' or 'kept'.
    """

    def merge_aggregates(existing: DataFrame, recomputed: DataFrame) -> DataFrame:
        old = existing.select(*AGGREGATE_KEY, struct(*STATISTIC_COLUMNS).alias("old"))
        new = recomputed.select(*AGGREGATE_KEY, struct(*STATISTIC_COLUMNS).alias("new"))
        outcome = (
            when(col("new").isNull(), "kept")
            .when(col("old").isNull(), "inserted")
            .otherwise("replaced")
        )
        merged = old.join(new, list(AGGREGATE_KEY), "full")
        merged = merged.withColumns({"row": coalesce("new", "old"), "outcome": outcome})
        return merged.select(*AGGREGATE_KEY, "row.*", "outcome")

    aggregate_table.merge(build_minute_aggregates(readings), merge_aggregates)


def add_missing_anomalies(
    readings: DataFrame, anomaly_table: Table, bounds: Bounds = NORMAL_BOUNDS
) -> None:
    """Append missing anomalies, matching on series, second and value and preserving duplicates."""
    detected = detect(readings, bounds)
    existing = anomaly_table.read(anomaly_table.partitions_of(detected))
    match_columns = (*SERIES, "anomaly_time", "sensor_value")
    missing = detected.select(*match_columns).exceptAll(existing.select(*match_columns))
    anomaly_table.append(detect(missing.toDF(*SERIES, "reading_time", "value"), bounds))


def refresh_daily_rollup(versions: DataFrame, rollup_table: Table) -> list[date]:
    """Incrementally refresh the days affected by new inserts, and return those dates.

    A minimum cannot be retracted, so each affected day is fully recomputed from its latest minute
    aggregates. The last processed ``insert_seq`` is stored as a table property.
    """
    last_seq = rollup_table.get_property(_LAST_INSERT_PROPERTY)
    new_inserts = (
        versions
        if last_seq is None
        else versions.filter(col("insert_seq") > int(last_seq))
    )
    day_number = period_number("event_time", DAY)
    max_seq_by_day = dict(
        new_inserts.groupBy(day_number).agg(F.max("insert_seq")).collect()
    )
    if not max_seq_by_day:
        return []

    max_seq = max(max_seq_by_day.values())
    # The range filter is pushed down to the Parquet scan; the filter on the list of days cannot be.
    affected = versions.filter(
        (col("event_time") >= period_start(lit(min(max_seq_by_day)), DAY))
        & (col("event_time") < period_start(lit(max(max_seq_by_day) + 1), DAY))
        & day_number.isin(list(max_seq_by_day))
        & (col("insert_seq") <= max_seq)
    )
    days = [(EPOCH + epoch_day * DAY).date() for epoch_day in sorted(max_seq_by_day)]
    daily_df = rollup(current_aggregates(affected), DAY, "day_start")
    rollup_table.replace(
        list(map(str, days)), daily_df.withColumn("event_date", utc_date("day_start"))
    )
    rollup_table.set_property(_LAST_INSERT_PROPERTY, max_seq)
    return days

"""Jobs that build and maintain the stored tables."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, percentile_approx

from sensorloom.analytics import aggregates, anomaly_reports, lateness
from sensorloom.functions.times import HOUR, MINUTE, utc_date
from sensorloom.scratch import materialize
from sensorloom.sources.dataset import Dataset
from sensorloom.storage import upkeep
from sensorloom.storage.database import (
    ANOMALIES,
    MINUTE_AGGREGATES,
    RAW_READINGS,
    Database,
    from_raw_rows,
    to_raw_rows,
)
from sensorloom.storage.loading import load_history

END_OF_READINGS = datetime(2025, 3, 4, 18, tzinfo=UTC)


def init_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the database, load history, rerun the idempotent setup and describe the tables."""
    dataset = Dataset(spark, data_dir)
    database = Database.scratch(spark)
    database.set_up()
    database.check_access()
    load_history(dataset, database)
    database.set_up()
    return database.describe()


def sorted_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table with its declared schema and sort order, then read all rows back."""
    readings = Dataset(spark, data_dir).readings
    raw_table = Database.scratch(spark).table(
        RAW_READINGS.with_columns("reading_id bigint")
    )
    raw_table.append(to_raw_rows(readings), cluster=True)
    return from_raw_rows(raw_table.read()).select(*readings.columns)


def expire_readings(
    spark: SparkSession, data_dir: str, as_of: datetime = END_OF_READINGS
) -> DataFrame:
    """Enforce the raw table's one-day retention and report rows kept and removed per day."""
    raw_table = Database.scratch(spark).table(RAW_READINGS)
    raw_table.append(to_raw_rows(Dataset(spark, data_dir).readings))
    reading_date = utc_date("timestamp").alias("reading_date")
    counts_before = materialize(
        raw_table.read().groupBy(reading_date).agg(count("*").alias("rows_before"))
    )
    upkeep.enforce_retention(raw_table, as_of)
    retained_by_date = raw_table.read().groupBy(reading_date)
    counts_after = retained_by_date.agg(
        count("*").alias("kept"), F.min("timestamp").alias("oldest_kept")
    )
    retained_count = coalesce("kept", lit(0))
    return counts_before.join(counts_after, "reading_date", "left").select(
        "reading_date",
        "rows_before",
        retained_count.alias("rows_kept"),
        (col("rows_before") - retained_count).alias("rows_removed"),
        "oldest_kept",
    )


def minute_aggregates(
    spark: SparkSession, data_dir: str, length: timedelta = MINUTE
) -> DataFrame:
    """Aggregate stored readings per series and window, including all three window timestamps."""
    return aggregates.aggregate_by_window(Dataset(spark, data_dir).readings, length)


def replace_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated aggregate table, keeping the latest insert for each key."""
    spec = MINUTE_AGGREGATES.with_columns("insert_seq bigint, version_count bigint")
    compacted_table = Database.scratch(spark).table(spec)
    compacted_table.append(
        aggregates.current_aggregates(Dataset(spark, data_dir).aggregates), cluster=True
    )
    return compacted_table.read()


def backfill_aggregates_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute minute aggregates from stored readings and upsert them into the aggregate table."""
    dataset = Dataset(spark, data_dir)
    target_table = Database.scratch(spark).table(
        MINUTE_AGGREGATES.with_columns("outcome string")
    )
    target_table.append(
        aggregates.current_aggregates(dataset.aggregates).withColumn(
            "outcome", lit("kept")
        ),
        cluster=True,
    )
    upkeep.backfill_aggregates(dataset.readings, target_table)
    return target_table.read()


def backfill_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in stored readings and insert those missing from the anomaly table."""
    dataset = Dataset(spark, data_dir)
    target_table = Database.scratch(spark).table(ANOMALIES)
    target_table.append(dataset.anomalies)
    upkeep.add_missing_anomalies(dataset.readings, target_table)
    return target_table.read()


def rollup_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the latest version of each minute aggregate into hourly aggregates."""
    latest_df = aggregates.current_aggregates(Dataset(spark, data_dir).aggregates)
    return aggregates.rollup(latest_df, HOUR, "hour_start")


def incremental_daily_rollup(
    spark: SparkSession, data_dir: str, loads: int = 3
) -> DataFrame:
    """Refresh the daily rollup in incremental loads, recomputing only the affected days."""
    versions_df = Dataset(spark, data_dir).aggregates
    daily_table = Database.scratch(spark).table(upkeep.DAILY_ROLLUP)
    quantiles = [load / loads for load in range(1, loads)]
    (upper_bounds,) = versions_df.agg(
        percentile_approx("insert_seq", quantiles or [1.0], 1000)
    ).first()
    for upper_bound in upper_bounds or []:
        upkeep.refresh_daily_rollup(
            versions_df.filter(col("insert_seq") <= upper_bound), daily_table
        )
    upkeep.refresh_daily_rollup(versions_df, daily_table)
    return daily_table.read()


def audit_aggregate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile aggregates against raw readings to find lost, miscounted or missing minutes."""
    dataset = Dataset(spark, data_dir)
    return aggregates.reconcile_counts(dataset.readings, dataset.aggregates)


def conflicting_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minute aggregates duplicated by replays, which cause overcounting in rollups."""
    return aggregates.find_duplicate_minutes(Dataset(spark, data_dir).aggregates)


def audit_anomaly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the anomaly table against the aggregates for missing, duplicate or spurious rows."""
    dataset = Dataset(spark, data_dir)
    return anomaly_reports.audit_against_aggregates(
        dataset.anomalies, dataset.aggregates
    )


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List readings that arrived over five seconds late and flag those that aggregation drops."""
    return lateness.find_late_readings(Dataset(spark, data_dir).readings)


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and minutes that aggregation would drop at each allowed lateness."""
    return lateness.count_drops_by_allowed_lateness(Dataset(spark, data_dir).readings)

"""The telemetry database: table definitions, setup and streaming checkpoint locations."""

import re
from functools import cached_property, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from sensorloom import schemas
from sensorloom.functions.times import HOUR, SECOND, floor_time
from sensorloom.schemas import AGGREGATE_KEY, SERIES
from sensorloom.scratch import scratch_path
from sensorloom.storage.tables import (
    Table,
    TableSpec,
    by_day,
    by_hour,
    storage_database,
)

DEFAULT_NAME = "telemetry"

# Hourly partitioning lets retention drop expired partitions without a scan and rewrite only one.
RAW_READINGS = TableSpec(
    name="sensor_raw_readings",
    columns=(
        "device_id string, sensor_type string, value double, `timestamp` timestamp, "
        "location string, battery_level double"
    ),
    partitioning=by_hour("timestamp"),
    order=(*SERIES, "timestamp"),
)

MINUTE_AGGREGATES = TableSpec(
    name="sensor_minute_aggregates",
    columns=schemas.AGGREGATES,
    partitioning=by_day("event_time"),
    order=AGGREGATE_KEY,
    key=AGGREGATE_KEY,
)

ANOMALIES = TableSpec(
    name="sensor_anomalies",
    columns=schemas.ANOMALIES,
    partitioning=by_day("anomaly_time"),
    order=(*SERIES, "anomaly_time"),
)

QUARANTINE = TableSpec(
    name="quarantined_messages",
    columns=f"{schemas.MESSAGES}, reason string",
    partitioning=by_day("received_at"),
    order=("msg_offset",),
)

# Debug log with one JSON line per anomaly, partitioned by detection hour.
ANOMALY_LOG = TableSpec(
    name="anomaly_log",
    columns=f"logged_at timestamp, {schemas.ANOMALIES}",
    partitioning=by_hour("logged_at"),
    order=(),
    file_format="json",
)

ARCHIVE = TableSpec(
    name="archived_readings",
    columns=(
        "reading_id bigint, device_id string, sensor_type string, reading_time timestamp, "
        "value double, represented_count bigint"
    ),
    partitioning=by_day("reading_time"),
    order=(*SERIES, "reading_time"),
)

CORE_TABLES = (RAW_READINGS, MINUTE_AGGREGATES, ANOMALIES)


def to_raw_rows(readings: DataFrame) -> DataFrame:
    """Convert readings to the raw table format, truncating timestamps to whole seconds."""
    return readings.withColumn("timestamp", floor_time("reading_time", SECOND)).drop(
        "reading_time"
    )


def from_raw_rows(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumnRenamed("timestamp", "reading_time")


class Database:
    """A Spark catalog database, created if missing and accessible to SQL clients by name."""

    def __init__(
        self, spark: SparkSession, name: str = DEFAULT_NAME, location: str | None = None
    ):
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(f"{name!r} is not a valid database name")
        self.spark = spark
        self.name = name
        if location:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {{path}}",
                path=location,
            )
        else:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{storage_database(name)}` LOCATION {{path}}",
            path=f"{self.location}/storage",
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Database":
        """Create an empty temporary database whose files are deleted when the application exits."""
        return cls(
            spark, f"scratch_{uuid4().hex[:12]}", scratch_path(spark, "database")
        )

    @cached_property
    def location(self) -> str:
        return self.spark.catalog.getDatabase(self.name).locationUri

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, creating it if it does not exist."""
        table = Table(self.spark, self.name, spec)
        table.create()
        return table

    def has_table(self, spec: TableSpec) -> bool:
        return self.spark.catalog.tableExists(Table(self.spark, self.name, spec).name)

    def progress_folder(self, job_name: str) -> str:
        """Return a streaming job's checkpoint directory, located alongside its output tables."""
        return f"{self.location}/_progress/{job_name}"

    def set_up(self, reset: bool = False) -> None:
        """Create the core tables, preserving existing data unless ``reset`` is true."""
        for spec in CORE_TABLES:
            if reset:
                Table(self.spark, self.name, spec).drop()
            self.table(spec)

    def check_access(self) -> None:
        """Verify create, write and read access using a temporary probe table."""
        probe_table = f"`{self.name}`.access_check_{uuid4().hex[:12]}"
        self.spark.sql(
            f"CREATE TABLE {probe_table} (id bigint, name string) USING parquet"
        )
        try:
            self.spark.sql(f"INSERT INTO {probe_table} VALUES (1, 'access check')")
            actual_rows = [tuple(row) for row in self.spark.table(probe_table).take(2)]
        finally:
            self.spark.sql(f"DROP TABLE {probe_table}")
        if actual_rows != [(1, "access check")]:
            raise RuntimeError(
                f"wrote one row to {probe_table} but read back {actual_rows}"
            )

    def describe(self) -> DataFrame:
        """Return catalog column metadata and row counts for the core tables."""
        return reduce(
            DataFrame.unionByName, (self._describe(spec) for spec in CORE_TABLES)
        )

    def hourly_contents(self) -> DataFrame:
        """Return the row count, reading count and peak value per core table, series and hour.

        Tables are read through the catalog, so the result matches what SQL clients see.
        """

        def summarize_table(
            spec: TableSpec, time_col: str, value_col: str, reading_count: Column
        ) -> DataFrame:
            df = self.spark.table(self.table(spec).name)
            hourly_df = df.groupBy(
                *SERIES, floor_time(time_col, HOUR).alias("hour_start")
            ).agg(
                count("*").alias("row_count"),
                F.sum(reading_count).alias("reading_count"),
                F.max(value_col).alias("peak_value"),
            )
            return hourly_df.select(lit(spec.name).alias("table_name"), "*")

        return (
            summarize_table(RAW_READINGS, "timestamp", "value", lit(1))
            .union(
                summarize_table(
                    MINUTE_AGGREGATES, "event_time", "max_value", col("reading_count")
                )
            )
            .union(summarize_table(ANOMALIES, "anomaly_time", "sensor_value", lit(1)))
        )

    def _describe(self, spec: TableSpec) -> DataFrame:
        table_name = Table(self.spark, self.name, spec).name
        column_metadata = [
            struct(
                lit(column.name).alias("column_name"),
                lit(position).alias("column_position"),
                lit(column.dataType).alias("data_type"),
            )
            for position, column in enumerate(
                self.spark.catalog.listColumns(table_name), 1
            )
        ]
        row_count_df = self.spark.table(table_name).agg(count("*").alias("row_count"))
        return row_count_df.select(
            lit(spec.name).alias("table_name"),
            inline(array(*column_metadata)),
            "row_count",
        )

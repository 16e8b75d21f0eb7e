"""The telemetry job: ingest the message topic into the aggregate, anomaly, raw and quarantine tables.

A single query tracks the topic offsets and parses each micro-batch once for all tables. Anomalies
are written first so that the aggregation does not delay them.
"""

import dataclasses
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from sensorloom.analytics.aggregates import EventTime, to_table_rows
from sensorloom.analytics.lateness import ALLOWED_LATENESS
from sensorloom.analytics.messages import (
    MEASUREMENT_COLUMNS,
    READING_COLUMNS,
    OnBadMessage,
    select_accepted,
    parse,
    select_rejected,
    validate,
    clear_accepted_payloads,
)
from sensorloom.analytics.strict import find_first_message_error
from sensorloom.analytics.thresholds import detect
from sensorloom.files import Folder
from sensorloom.functions.times import DAY, MINUTE, timestamp_literal
from sensorloom.functions.values import NORMAL_BOUNDS, Bounds
from sensorloom.scratch import cached
from sensorloom.sources.topics import Start, Topic, resolve_topic
from sensorloom.storage import database as tables
from sensorloom.storage.database import Database, to_raw_rows
from sensorloom.storage.sql_database import (
    SQL_AGGREGATES,
    SQL_ANOMALIES,
    SqlDatabase,
    SqlTable,
)
from sensorloom.storage.upkeep import drop_expired_hours, run_maintenance
from sensorloom.streaming.open_windows import WindowAggregator
from sensorloom.streaming.runner import (
    RunReport,
    Sink,
    await_queries,
    read_topic_stream,
    start,
)
from sensorloom.streaming.windows import closed_windows

DEFAULT_SOURCE = "kafka://localhost:9092/sensor_messages"


def _utc_now() -> datetime:
    return datetime.now(UTC)


@dataclass(frozen=True)
class JobSettings:
    """Configuration for the telemetry job.

    ``every`` is the trigger interval. If unset, the job processes the available messages and stops.

    If ``sql_database`` is set, aggregates and anomalies are also written there. A single
    future-dated reading advances the watermark and closes windows for every device; ``max_lead``
    guards against this by rejecting readings dated that far ahead of their receipt time.

    If ``upkeep_every`` is set, the job also runs retention and compaction between micro-batches,
    once per interval as measured by ``retention_clock``.
    """

    every: timedelta | None = None
    on_bad: OnBadMessage = OnBadMessage.QUARANTINE
    window: timedelta = MINUTE
    allowance: timedelta = ALLOWED_LATENESS
    max_lead: timedelta | None = None
    event_time: EventTime = EventTime.LAST_ARRIVAL
    bounds: Bounds = NORMAL_BOUNDS
    detect_anomalies: bool = True
    land_raw: bool = False
    log_retention: timedelta = DAY
    retention_clock: Callable[[], datetime] = _utc_now
    upkeep_every: timedelta | None = None
    sql_database: SqlDatabase | None = None


def run_telemetry_job(
    spark: SparkSession,
    source: Topic | str = DEFAULT_SOURCE,
    target: Database | str = tables.DEFAULT_NAME,
    start_at: Start = Start.LATEST,
    settings: JobSettings = JobSettings(),
) -> RunReport:
    """Run the full job, creating missing tables and resuming from the checkpoint if one exists."""
    topic = resolve_topic(source) if isinstance(source, str) else source
    database = Database(spark, target) if isinstance(target, str) else target
    sink = _aggregate_sink(database, settings)
    aggregator = WindowAggregator(database, sink, settings.window, settings.allowance)

    def run_maintenance_if_due() -> None:
        if settings.upkeep_every:
            run_maintenance(database, settings.retention_clock(), settings.upkeep_every)

    def finalize_batch(readings: DataFrame, label: str) -> None:
        aggregator.add(readings, label)
        run_maintenance_if_due()

    messages = read_topic_stream(topic, database, start_at)
    (report,) = await_queries(
        start_ingestion(messages, database, settings, also=finalize_batch)
    )
    # Retention applies even if the run processed no messages.
    run_maintenance_if_due()
    return dataclasses.replace(
        report, late_rows_dropped=aggregator.dropped, state_rows=len(aggregator)
    )


def start_aggregation(
    messages: DataFrame, database: Database, settings: JobSettings = JobSettings()
) -> StreamingQuery:
    """Write only the aggregates. With a single output, Spark's state store can hold the windows."""
    readings = parse(messages, MEASUREMENT_COLUMNS, settings.on_bad, settings.max_lead)
    windows = closed_windows(
        readings, settings.window, allowance=settings.allowance, arrival="msg_offset"
    )
    sink = _aggregate_sink(database, settings)
    return start(windows, database, "aggregation", sink, settings.every)


def start_ingestion(
    messages: DataFrame,
    database: Database,
    settings: JobSettings = JobSettings(),
    also: Sink | None = None,
) -> StreamingQuery:
    """Validate messages, and write anomalies and raw readings if enabled in ``settings``.

    ``also`` is an optional extra sink that receives the readings of each micro-batch.
    """
    sinks = []
    if settings.detect_anomalies:
        sinks.append(_anomaly_sink(database, settings))
    if settings.detect_anomalies and settings.sql_database:
        sinks.append(
            _sql_anomaly_sink(database.spark, settings.sql_database, settings.bounds)
        )
    if settings.land_raw:
        sinks.append(_raw_sink(database, settings.retention_clock))
    if also:
        sinks.append(also)
    columns = (
        READING_COLUMNS if settings.land_raw else MEASUREMENT_COLUMNS if sinks else ()
    )
    quarantine = database.table(tables.QUARANTINE)
    halt_markers = Folder(database.spark, database.progress_folder("halts"))

    def write_to_sinks(readings: DataFrame, label: str) -> None:
        for sink in sinks:
            sink(readings, label)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            readings, halt_offset = select_accepted(batch_df), halt_markers.read_text(
                label
            )
            error = (
                find_first_message_error(batch_df)
                if settings.on_bad == OnBadMessage.FAIL
                else None
            )
            if error and halt_offset is None:
                halt_markers.write_text(label, halt_offset := str(error.offset))
            if halt_offset is not None:
                # Write the rows before the failing offset under a separate label, so a rerun
                # with a lenient policy can still append the rest.
                is_before_halt = col("msg_offset") < int(halt_offset)
                write_to_sinks(readings.filter(is_before_halt), f"{label}_before_halt")
                readings = readings.filter(~is_before_halt)
            if error:
                raise error
            quarantine.append(select_rejected(batch_df), label)
            write_to_sinks(readings, label)

    validated = clear_accepted_payloads(validate(messages, columns, settings.max_lead))
    if not settings.land_raw and not also:
        is_anomaly = (
            settings.bounds.broken_by() if settings.detect_anomalies else lit(False)
        )
        validated = validated.filter(col("reason").isNotNull() | is_anomaly)
    return start(validated, database, "intake", process_batch, settings.every)


def _aggregate_sink(database: Database, settings: JobSettings) -> Sink:
    table = database.table(tables.MINUTE_AGGREGATES)
    if settings.sql_database is None:
        return lambda windows, label: table.append(
            to_table_rows(windows, settings.event_time), label
        )
    sql_table = SqlTable(database.spark, settings.sql_database, SQL_AGGREGATES)

    def write_aggregates(windows: DataFrame, label: str) -> None:
        with cached(to_table_rows(windows, settings.event_time)) as aggregates:
            table.append(aggregates, label)
            sql_table.insert(aggregates, label)

    return write_aggregates


def _anomaly_sink(database: Database, settings: JobSettings) -> Sink:
    table = database.table(tables.ANOMALIES)
    log_table = database.table(tables.ANOMALY_LOG)

    def write(readings: DataFrame, label: str) -> None:
        anomalies = detect(readings, settings.bounds)
        now = settings.retention_clock()
        table.append(anomalies, label)
        log_table.append(
            anomalies.withColumn("logged_at", timestamp_literal(now)), label
        )
        drop_expired_hours(log_table, now, settings.log_retention)

    return write


def _sql_anomaly_sink(
    spark: SparkSession, sql_database: SqlDatabase, bounds: Bounds
) -> Sink:
    table = SqlTable(spark, sql_database, SQL_ANOMALIES)

    def write(readings: DataFrame, label: str) -> None:
        readings_with_id = readings.withColumnRenamed("msg_offset", "reading_id")
        table.insert(detect(readings_with_id, bounds, keep=["reading_id"]), label)

    return write


def _raw_sink(database: Database, clock: Callable[[], datetime]) -> Sink:
    table = database.table(tables.RAW_READINGS)

    def write(readings: DataFrame, label: str) -> None:
        table.append(to_raw_rows(readings), label)
        drop_expired_hours(table, clock())

    return write


def print_anomalies(
    messages: DataFrame, database: Database, settings: JobSettings = JobSettings()
) -> StreamingQuery:
    """Print anomalies as JSON lines, fetching one partition at a time. No tables are written."""

    def print_batch(anomalies: DataFrame, _label: str) -> None:
        lines = anomalies.select(to_json(struct("*"), {"timeZone": "UTC"}))
        for (line,) in lines.hint("rebalance").toLocalIterator():
            print(line, flush=True)

    readings = parse(messages, MEASUREMENT_COLUMNS, settings.on_bad, settings.max_lead)
    return start(
        detect(readings, settings.bounds),
        database,
        "watch",
        print_batch,
        settings.every,
    )

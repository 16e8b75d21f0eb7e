"""Ingestion jobs: message parsing, streaming job variants, replays and topic health metrics."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from sensorloom.analytics import clocks, ingest_quality, messages
from sensorloom.analytics.strict import BadMessageError
from sensorloom.functions.times import HOUR, as_utc, timestamp_literal
from sensorloom.functions.values import (
    ABOVE_THRESHOLD,
    BELOW_THRESHOLD,
    NORMAL_BOUNDS,
    sum_or_zero,
)
from sensorloom.schemas import SERIES
from sensorloom.scratch import materialize, scratch_path
from sensorloom.sources.dataset import Dataset
from sensorloom.sources.replay import republish
from sensorloom.sources.topics import FolderTopic, Start
from sensorloom.storage.database import (
    ANOMALIES,
    MINUTE_AGGREGATES,
    QUARANTINE,
    RAW_READINGS,
    Database,
    from_raw_rows,
    to_raw_rows,
)
from sensorloom.storage.loading import ingest_strictly, load_history, replay_topic
from sensorloom.storage.tables import VERSION
from sensorloom.storage.upkeep import enforce_retention
from sensorloom.streaming.ingest import (
    JobSettings,
    run_telemetry_job,
    start_aggregation,
    start_ingestion,
)
from sensorloom.streaming.runner import await_queries, read_topic_stream
from sensorloom.streaming.traffic import SERIES_TOTALS, start_series_totals

EARLY_IN_TOPIC = datetime(2025, 3, 4, 18, 30, tzinfo=UTC)
MID_TOPIC = datetime(2025, 3, 5, 0, 0, 30, tzinfo=UTC)
END_OF_TOPIC = datetime(2025, 3, 5, 6, tzinfo=UTC)


def _read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).topic.read(spark)


def _run_job(spark: SparkSession, data_dir: str, settings: JobSettings) -> Database:
    database = Database.scratch(spark)
    run_telemetry_job(
        spark, Dataset(spark, data_dir).topic, database, Start.EARLIEST, settings
    )
    return database


def telemetry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full streaming job and summarize its aggregate and anomaly tables per series."""
    database = _run_job(spark, data_dir, JobSettings())
    aggregates, anomalies = (
        database.table(spec).read() for spec in (MINUTE_AGGREGATES, ANOMALIES)
    )
    return (
        aggregates.unionByName(anomalies, allowMissingColumns=True)
        .groupBy(*SERIES)
        .agg(
            F.count("event_time").alias("aggregate_rows"),
            sum_or_zero("reading_count").alias("aggregated_readings"),
            count_if(col("anomaly_reason") == BELOW_THRESHOLD).alias("below_count"),
            count_if(col("anomaly_reason") == ABOVE_THRESHOLD).alias("above_count"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def stream_minute_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into the table of min, max, mean and count per finalized minute window."""
    database = _run_job(spark, data_dir, JobSettings(detect_anomalies=False))
    return database.table(MINUTE_AGGREGATES).read()


def stream_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into the anomaly table, labelling each reading outside 0 to 100."""
    database = Database.scratch(spark)
    await_queries(
        start_ingestion(
            read_topic_stream(Dataset(spark, data_dir).topic, database), database
        )
    )
    return database.table(ANOMALIES).read()


def stream_raw_landing(
    spark: SparkSession, data_dir: str, as_of: datetime = END_OF_TOPIC
) -> DataFrame:
    """Append historical and streamed readings to the raw table and enforce one-day retention."""
    dataset = Dataset(spark, data_dir)
    database = Database.scratch(spark)
    raw_table = database.table(RAW_READINGS)
    raw_table.append(to_raw_rows(dataset.readings))
    settings = JobSettings(
        detect_anomalies=False, land_raw=True, retention_clock=lambda: as_of
    )
    await_queries(
        start_ingestion(read_topic_stream(dataset.topic, database), database, settings)
    )
    enforce_retention(raw_table, as_of)
    return from_raw_rows(raw_table.read())


def resume_after_stop(
    spark: SparkSession, data_dir: str, stop_at: datetime = MID_TOPIC
) -> DataFrame:
    """Aggregate across a checkpoint restart and tag each window with the run that emitted it."""
    source_df = _read_topic(spark, data_dir)
    database = Database.scratch(spark)
    topic = FolderTopic(scratch_path(spark, "topic"))
    table = database.table(MINUTE_AGGREGATES)

    def publish_and_run(batch_df: DataFrame) -> None:
        # Half of a large topic already spans many files, so repartitioning would only change
        # the floating-point rounding of the means.
        republish(batch_df, topic.path)
        await_queries(start_aggregation(read_topic_stream(topic, database), database))

    is_before_stop = col("received_at") < timestamp_literal(stop_at)
    publish_and_run(source_df.filter(is_before_stop))
    first_run_last_load = table.last_load()
    publish_and_run(source_df.filter(~is_before_stop))
    run_number = when(col(VERSION)["load"] <= first_run_last_load, 1).otherwise(2)
    return table.read(versions=True).withColumn("run_number", run_number).drop(VERSION)


def start_from_latest(
    spark: SparkSession,
    data_dir: str,
    first_start: datetime = MID_TOPIC,
    start_at: Start = Start.LATEST,
) -> DataFrame:
    """Compute streaming totals per series, skipping the topic's backlog by default."""
    source_df = _read_topic(spark, data_dir)
    database = Database.scratch(spark)
    topic_path = scratch_path(spark, "topic")
    is_backlog = col("received_at") < timestamp_literal(first_start)
    for batch_df in (source_df.filter(is_backlog), source_df.filter(~is_backlog)):
        topic = republish(batch_df, topic_path)
        await_queries(
            start_series_totals(read_topic_stream(topic, database, start_at), database)
        )
    return database.table(SERIES_TOTALS).read()


def continuous_store_job(
    spark: SparkSession,
    data_dir: str,
    first_start: datetime = EARLY_IN_TOPIC,
    last_run: datetime = END_OF_TOPIC,
    upkeep_every: timedelta = 6 * HOUR,
) -> DataFrame:
    """Load and maintain the three core tables in hourly runs, then summarize their contents.

    The tables are seeded with the dataset's history, and messages received before ``first_start``
    are skipped. The job restarts for each batch, and the batch at ``last_run`` holds all remaining
    messages. The job itself enforces raw table retention and keeps the latest aggregate per key.
    """
    source_df = _read_topic(spark, data_dir)
    database = Database.scratch(spark)
    topic_path = scratch_path(spark, "topic")
    load_history(Dataset(spark, data_dir), database)

    def publish_and_run(batch_df: DataFrame, now: datetime) -> None:
        topic = republish(batch_df, topic_path)
        settings = JobSettings(
            land_raw=True, retention_clock=lambda: now, upkeep_every=upkeep_every
        )
        run_telemetry_job(spark, topic, database, Start.LATEST, settings)

    received_at, now = col("received_at"), as_utc(first_start)
    publish_and_run(source_df.filter(received_at < timestamp_literal(now)), now)
    while (batch_end := now + HOUR) < as_utc(last_run):
        publish_and_run(
            source_df.filter(
                (received_at >= timestamp_literal(now))
                & (received_at < timestamp_literal(batch_end))
            ),
            batch_end,
        )
        now = batch_end
    publish_and_run(source_df.filter(received_at >= timestamp_literal(now)), last_run)
    return database.hourly_contents()


def strict_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest until the first invalid message, then report that message and the rows written."""
    raw_table = Database.scratch(spark).table(
        RAW_READINGS.with_columns("msg_offset bigint")
    )
    failed_offset = failed_payload = None
    try:
        ingest_strictly(_read_topic(spark, data_dir), raw_table)
    except BadMessageError as error:
        failed_offset, failed_payload = error.offset, error.payload
    return raw_table.read().agg(
        lit(failed_offset is not None).alias("failed"),
        lit(failed_offset).cast("bigint").alias("failed_offset"),
        lit(failed_payload).cast("string").alias("failed_payload"),
        F.count("*").alias("readings_written"),
        count_if(NORMAL_BOUNDS.broken_by()).alias("anomaly_count"),
        F.max("msg_offset").alias("last_good_offset"),
    )


def replay_in_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the exact aggregates of a message-by-message run, dropping the same late data."""
    database = Database.scratch(spark)
    replay_topic(_read_topic(spark, data_dir), database)
    return database.table(MINUTE_AGGREGATES).read()


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON messages into typed readings, with lenient conversions and defaults."""
    return messages.parse(_read_topic(spark, data_dir))


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that fail validation, along with their rejection reasons."""
    quarantine_table = Database.scratch(spark).table(QUARANTINE)
    quarantine_table.append(
        messages.select_rejected(messages.validate(_read_topic(spark, data_dir), ()))
    )
    return quarantine_table.read()


def peek_messages(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` raw messages in the topic."""
    return Dataset(spark, data_dir).topic.peek(spark, count)


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored readings as keyed JSON messages to a topic the streaming job can read."""
    topic = FolderTopic(scratch_path(spark, "topic"))
    topic.publish(messages.encode(Dataset(spark, data_dir).readings))
    return topic.read(spark).select(
        col("msg_offset").alias("reading_id"), "msg_key", "payload"
    )


def migrate_legacy_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse legacy wide-format messages and append their readings to the raw table."""
    recovered_df = materialize(messages.parse_legacy(Dataset(spark, data_dir).messages))
    Database.scratch(spark).table(RAW_READINGS).append(to_raw_rows(recovered_df))
    return recovered_df.select(
        "msg_offset", "sensor_type", "device_id", "value", "reading_time"
    )


def salvage_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and reingest quarantined messages that are truncated or missing a device ID."""
    recovered_df = materialize(
        messages.recover_readings(rejected_messages(spark, data_dir))
    )
    Database.scratch(spark).table(RAW_READINGS).append(to_raw_rows(recovered_df))
    return recovered_df


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields to detect schema drift and unused data."""
    return ingest_quality.profile_payload_fields(_read_topic(spark, data_dir))


def message_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per device how often the parser silently defaults or coerces a numeric field."""
    return ingest_quality.profile_numeric_fields(_read_topic(spark, data_dir))


def ingest_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly topic metrics: volume, rejects, duplicates and key/payload mismatches."""
    return ingest_quality.compute_hourly_ingest_metrics(_read_topic(spark, data_dir))


def device_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each device's delay from reading to receipt to detect clock skew and slow links."""
    return clocks.compute_delay_statistics(_read_topic(spark, data_dir))


def corrected_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct timestamps from device clocks that are skewed, reset or report epoch seconds."""
    return clocks.compute_time_corrections(_read_topic(spark, data_dir))


def fast_clock_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices whose fast clocks advance the watermark early, and count dropped readings."""
    return clocks.count_clock_skew_drops(_read_topic(spark, data_dir))

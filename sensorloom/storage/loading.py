"""Batch loads from a topic or a dataset into the telemetry database."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sensorloom.analytics.lateness import (
    ALLOWED_LATENESS,
    simulate_streaming_aggregation,
)
from sensorloom.analytics.messages import (
    MEASUREMENT_COLUMNS,
    select_accepted,
    parse,
    select_rejected,
    validate,
    clear_accepted_payloads,
)
from sensorloom.analytics.strict import find_first_message_error
from sensorloom.scratch import materialize
from sensorloom.sources.dataset import Dataset
from sensorloom.storage.database import (
    ANOMALIES,
    MINUTE_AGGREGATES,
    QUARANTINE,
    RAW_READINGS,
    Database,
    to_raw_rows,
)
from sensorloom.storage.tables import Table


def load_history(dataset: Dataset, database: Database) -> None:
    """Append a dataset's readings, aggregates and anomalies to the core tables, keeping duplicates."""
    database.table(RAW_READINGS).append(to_raw_rows(dataset.readings))
    database.table(MINUTE_AGGREGATES).append(dataset.aggregates)
    database.table(ANOMALIES).append(dataset.anomalies)


def ingest_strictly(messages: DataFrame, raw_table: Table, label: str = "") -> None:
    """Append the readings before the first bad message, then raise ``BadMessageError`` for it."""
    error = find_first_message_error(validate(messages, ()))
    valid_messages = (
        messages.filter(col("msg_offset") < error.offset) if error else messages
    )
    raw_table.append(to_raw_rows(parse(valid_messages)), label)
    if error:
        raise error


def replay_topic(
    messages: DataFrame, database: Database, allowance: timedelta = ALLOWED_LATENESS
) -> None:
    """Rebuild the aggregates in a separate database, as if processing one message at a time.

    The streaming job advances its watermark once per micro-batch, so it keeps some late readings
    that a replay drops. The result of a replay depends only on the topic. An interrupted replay
    can safely be rerun against the same database.
    """
    validated = materialize(
        clear_accepted_payloads(validate(messages, MEASUREMENT_COLUMNS))
    )
    database.table(QUARANTINE).append(select_rejected(validated), label="replay")
    aggregates = simulate_streaming_aggregation(
        select_accepted(validated), "msg_offset", allowance
    )
    database.table(MINUTE_AGGREGATES).append(aggregates, label="replay")

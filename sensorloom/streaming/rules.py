"""Streaming anomaly detection with threshold rules that can be updated at runtime."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sensorloom import schemas
from sensorloom.analytics.thresholds import detect_by_rules
from sensorloom.storage.database import Database
from sensorloom.storage.tables import TableSpec, by_day
from sensorloom.streaming.runner import start

RULE_ANOMALIES = TableSpec(
    name="rule_anomalies",
    columns=f"reading_id bigint, {schemas.ANOMALIES}, rule_id bigint",
    partitioning=by_day("anomaly_time"),
    order=(*schemas.SERIES, "anomaly_time"),
)


def start_rule_anomalies(
    readings: DataFrame,
    database: Database,
    read_rules: Callable[[], DataFrame],
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Append readings that violate their threshold rule, reloading the rules for each micro-batch."""
    table = database.table(RULE_ANOMALIES)

    def write_anomalies(batch_df: DataFrame, label: str) -> None:
        table.append(detect_by_rules(batch_df, read_rules()), label)

    return start(
        readings, database, RULE_ANOMALIES.name, write_anomalies, trigger_interval
    )

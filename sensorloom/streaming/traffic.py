"""Streaming jobs that monitor traffic: per-series totals and heavy-hitter keys on the topic."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    inline,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from sensorloom.analytics.messages import parse
from sensorloom.functions.values import NORMAL_BOUNDS, Bounds
from sensorloom.schemas import SERIES
from sensorloom.storage.database import Database
from sensorloom.storage.tables import TableSpec, by_hash
from sensorloom.streaming.runner import start

SERIES_TOTALS = TableSpec(
    name="series_totals",
    columns=(
        "device_id string, sensor_type string, first_offset bigint, last_offset bigint, "
        "reading_count bigint, anomaly_count bigint"
    ),
    partitioning=by_hash("device_id", buckets=1),
    order=SERIES,
    key=SERIES,
    latest_only=True,
)

HEAVY_HITTERS = TableSpec(
    name="heavy_hitters",
    columns="msg_key string, estimated_count bigint, total_count bigint",
    partitioning=by_hash("msg_key", buckets=1),
    order=("msg_key",),
)

_SKETCHES = 16

# The error of a frequent-items sketch with m counters is at most 3.5 / m of its total count.
_ERROR_PER_COUNTER = 3.5


def start_series_totals(
    messages: DataFrame,
    database: Database,
    trigger_interval: timedelta | None = None,
    bounds: Bounds = NORMAL_BOUNDS,
) -> StreamingQuery:
    """Start a query that upserts the offset range, reading count and anomaly count per series."""
    totals = (
        parse(messages, (*SERIES, "value"))
        .groupBy(*SERIES)
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count("*").alias("reading_count"),
            count_if(bounds.broken_by()).alias("anomaly_count"),
        )
    )
    table = database.table(SERIES_TOTALS)
    return start(
        totals,
        database,
        SERIES_TOTALS.name,
        table.upsert,
        trigger_interval,
        output_mode="update",
    )


def start_heavy_hitters(
    messages: DataFrame,
    database: Database,
    trigger_interval: timedelta | None = None,
    min_share: float = 0.01,
    max_error: float = 0.001,
) -> StreamingQuery:
    """Start a query that tracks keys with roughly ``min_share`` or more of all keyed messages.

    Estimated counts are off by at most ``max_error`` times the total count. State is bounded:
    keys are hash-partitioned across a fixed number of fixed-size sketches.
    """
    if not 0 < 2 * max_error < min_share <= 1:
        raise ValueError("the error must be positive and less than half the share")
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    num_counters = max(math.ceil(_ERROR_PER_COUNTER / max_error), top_k)
    sketches = (
        messages.filter(col("msg_key").isNotNull())
        .groupBy(pmod(xxhash64("msg_key"), lit(_SKETCHES)).alias("sketch"))
        .agg(
            count("*").alias("messages"),
            expr(f"approx_top_k(msg_key, {top_k}, {num_counters})").alias("top"),
        )
    )
    table = database.table(HEAVY_HITTERS)

    def write_batch(snapshot: DataFrame, label: str) -> None:
        candidates = snapshot.agg(
            F.sum("messages").alias("total_count"),
            flatten(collect_list("top")).alias("top"),
        ).select(inline("top").alias("msg_key", "estimated_count"), "total_count")
        heavy_hitters = candidates.filter(
            col("estimated_count") >= col("total_count") * (min_share - max_error)
        )
        table.replace(None, heavy_hitters, label)

    return start(
        sketches,
        database,
        HEAVY_HITTERS.name,
        write_batch,
        trigger_interval,
        output_mode="complete",
    )

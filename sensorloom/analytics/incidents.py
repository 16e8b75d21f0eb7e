"""Group anomalies into sensor episodes, room incidents and fleet-wide fault groups."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnan,
    lit,
    row_number,
    when,
)

from sensorloom.functions.times import MINUTE, period_number, period_start
from sensorloom.functions.values import BELOW_THRESHOLD, NORMAL_BOUNDS, Bounds
from sensorloom.operators.components import connected_components
from sensorloom.operators.folds import max_aggregator, min_aggregator, sum_aggregator
from sensorloom.operators.lookup import join_lookup
from sensorloom.operators.runs import find_runs
from sensorloom.operators.slicing import WindowFrame, Slicing
from sensorloom.schemas import SERIES, TIME_ORDER
from sensorloom.scratch import materialize

_ROOM_MINUTE_KEY = ("location", "minute")


def find_anomaly_episodes(
    readings: DataFrame, bounds: Bounds = NORMAL_BOUNDS, max_gap: timedelta = 5 * MINUTE
) -> DataFrame:
    """Find each series' runs of consecutive anomalies with the same reason, and their peaks."""
    labelled = readings.filter(~isnan("value")).withColumn(
        "anomaly_reason", bounds.reason()
    )
    episodes = find_runs(
        labelled,
        Slicing.of(readings, SERIES, TIME_ORDER),
        level="anomaly_reason",
        max_gap=max_gap,
        measures={
            "lowest": min_aggregator("value"),
            "highest": max_aggregator("value"),
        },
        keep=col("anomaly_reason").isNotNull(),
    )
    peak = when(col("anomaly_reason") == BELOW_THRESHOLD, col("lowest")).otherwise(
        col("highest")
    )
    return episodes.select(
        "first_reading_id",
        *SERIES,
        "anomaly_reason",
        "start_time",
        "end_time",
        peak.alias("peak_value"),
        "reading_count",
    )


def _aggregate_device_minutes(readings: DataFrame, bounds: Bounds) -> DataFrame:
    """Count ``anomalies`` per device, location and minute in a single pass over the readings."""
    minute = period_number("reading_time", MINUTE).alias("minute")
    grouped = readings.groupBy("location", minute, "device_id")
    return materialize(grouped.agg(count_if(bounds.broken_by()).alias("anomalies")))


def find_room_incidents(
    readings: DataFrame, bounds: Bounds = NORMAL_BOUNDS, min_devices: int = 2
) -> DataFrame:
    """Find runs of minutes in which most of a room's reporting devices had an anomaly."""
    device_minutes = _aggregate_device_minutes(
        readings.filter(col("location").isNotNull()), bounds
    )
    has_anomaly = col("anomalies") > 0
    room_minutes = device_minutes.groupBy(*_ROOM_MINUTE_KEY).agg(
        count_if(has_anomaly).alias("hit"), count("*").alias("reporting")
    )
    incident_minutes = room_minutes.filter(
        (col("hit") >= min_devices) & (col("hit") * 2 > col("reporting"))
    )
    # Gaps and islands: minute - rank is constant across consecutive minutes. Each window
    # partition holds at most one row per minute.
    rank = row_number().over(Window.partitionBy("location").orderBy("minute"))
    incident_ids = incident_minutes.select(
        *_ROOM_MINUTE_KEY, (col("minute") - rank).alias("incident")
    )
    return (
        join_lookup(
            device_minutes.filter(has_anomaly),
            incident_ids,
            _ROOM_MINUTE_KEY,
            ["device_id"],
        )
        .groupBy("location", "incident")
        .agg(
            period_start(F.min("minute"), MINUTE).alias("start_time"),
            period_start(F.max("minute") + 1, MINUTE).alias("end_time"),
            count_distinct("device_id").alias("device_count"),
            F.sum("anomalies").alias("anomaly_count"),
        )
        .drop("incident")
    )


def find_shared_fault_groups(
    readings: DataFrame, bounds: Bounds = NORMAL_BOUNDS
) -> DataFrame:
    """Group devices linked, directly or transitively, by anomalies in the same room and minute."""
    anomalies = _aggregate_device_minutes(readings.filter(bounds.broken_by()), bounds)
    room_anomalies = anomalies.filter(col("location").isNotNull())
    # Linking each device to one device per room and minute gives the same connected components
    # as linking all pairs.
    edges = Slicing.of(room_anomalies, _ROOM_MINUTE_KEY, ["device_id"]).scan(
        room_anomalies, b=(min_aggregator("device_id"), WindowFrame.ALL)
    )
    components = connected_components(edges.select(col("device_id").alias("a"), "b"))

    devices = materialize(
        anomalies.groupBy("device_id")
        .agg(F.sum("anomalies").alias("anomaly_count"))
        .join(components.withColumnRenamed("node", "device_id"), "device_id", "left")
        .withColumn("component", coalesce("component", "device_id"))
    )
    fault_domains = Slicing.of(devices, ["component"], ["device_id"]).scan(
        devices,
        domain_id=(min_aggregator("device_id"), WindowFrame.ALL),
        domain_size=(sum_aggregator(lit(1)), WindowFrame.ALL),
    )
    return fault_domains.select(
        "device_id", "domain_id", "domain_size", "anomaly_count"
    )

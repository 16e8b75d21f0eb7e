"""Measure and correct device clock skew relative to message receipt time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    least,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from sensorloom.analytics.lateness import ALLOWED_LATENESS, window_close_time
from sensorloom.analytics.messages import select_accepted_with_fields, validate
from sensorloom.functions.payload import Field
from sensorloom.functions.times import DAY, MILLISECOND, SECOND, seconds_between
from sensorloom.functions.values import sum_or_zero
from sensorloom.operators.folds import max_aggregator
from sensorloom.operators.lookup import join_lookup
from sensorloom.operators.ranks import (
    FREQUENCY,
    histogram,
    value_at_percentile,
    with_ranks,
)
from sensorloom.operators.slicing import WindowFrame, Slicing
from sensorloom.scratch import materialize

_DEVICE_KEY = ("device_id",)


def _extract_timestamps(messages: DataFrame) -> DataFrame:
    """Return the reading and receipt times of accepted messages that have a device timestamp."""
    timestamp_field = Field("timestamp")
    reading_time = timestamp_field.as_time(col("received_at")).alias("reading_time")
    timestamped = select_accepted_with_fields(messages, "timestamp").filter(
        ~timestamp_field.is_missing()
    )
    return timestamped.select("msg_offset", "device_id", reading_time, "received_at")


def _delay_ms() -> Column:
    return unix_millis("received_at") - unix_millis("reading_time")


def _rank_delays(timestamps: DataFrame) -> DataFrame:
    delays = histogram(
        timestamps.withColumn("delay", _delay_ms()), _DEVICE_KEY, "delay"
    )
    return with_ranks(delays, _DEVICE_KEY, "delay")


def compute_delay_statistics(messages: DataFrame) -> DataFrame:
    """Compute exact per-device order statistics of the delay from device timestamp to receipt."""
    return (
        _rank_delays(_extract_timestamps(messages))
        .groupBy("device_id")
        .agg(
            F.sum(FREQUENCY).alias("message_count"),
            F.min("delay").alias("min_delay_ms"),
            value_at_percentile("delay", 50).alias("median_delay_ms"),
            value_at_percentile("delay", 95).alias("p95_delay_ms"),
            F.max("delay").alias("max_delay_ms"),
            sum_or_zero(when(col("delay") < 0, col(FREQUENCY))).alias("ahead_count"),
        )
    )


def compute_time_corrections(
    messages: DataFrame,
    tolerance: timedelta = ALLOWED_LATENESS,
    max_delay: timedelta = DAY,
) -> DataFrame:
    """Return messages with incorrect timestamps, adding ``corrected_time`` and ``correction``.

    A timestamp within ``max_delay`` of receipt is plausible. If the median delay of a device's
    plausible timestamps exceeds ``tolerance`` in either direction, they are all shifted by that
    median ('offset'). Other timestamps are reinterpreted as epoch seconds if that makes them
    plausible ('seconds'), and otherwise fall back to the receipt time ('receipt').
    """
    timestamps = materialize(_extract_timestamps(messages))
    max_delay_ms = max_delay // MILLISECOND
    is_plausible = F.abs(_delay_ms()) <= max_delay_ms
    clock_offsets = (
        _rank_delays(timestamps.filter(is_plausible))
        .groupBy("device_id")
        .agg(value_at_percentile("delay", 50).alias("offset"))
        .filter(F.abs("offset") > tolerance // MILLISECOND)
    )

    def build_correction(millis: Column, method: str) -> Column:
        corrected_time = timestamp_millis(millis).alias("corrected_time")
        return struct(corrected_time, lit(method).alias("correction"))

    sent_ms = unix_millis("reading_time")
    received_ms = unix_millis("received_at")
    scaled_ms = sent_ms * (SECOND // MILLISECOND)
    correction = (
        when(is_plausible, build_correction(sent_ms + col("offset"), "offset"))
        .when(
            F.abs(received_ms - scaled_ms) <= max_delay_ms,
            build_correction(scaled_ms, "seconds"),
        )
        .otherwise(build_correction(received_ms, "receipt"))
    )
    return (
        join_lookup(timestamps, clock_offsets, _DEVICE_KEY, ["msg_offset"], "left")
        .withColumn("outcome", correction)
        .select(*timestamps.columns, "outcome.*")
        .filter(col("corrected_time").isNotNull())
    )


def count_clock_skew_drops(
    messages: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Count readings dropped as late, grouped by the device whose fast clock caused the drop.

    A drop counts if the reading's minute window would still have been open with event times capped
    at their receipt times. It is attributed to the message that last advanced the watermark.
    """
    readings = materialize(
        validate(messages, ["device_id", "reading_time"])
        .filter(col("reason").isNull())
        .select("msg_offset", "device_id", "reading_time", "received_at")
    )
    arrival_tiebreaker = bitwise_not("msg_offset")
    with_stream_times = Slicing.of(readings, [], ["msg_offset"]).scan(
        readings,
        setter=(
            max_aggregator(
                struct("reading_time", arrival_tiebreaker, "device_id", "received_at")
            ),
            WindowFrame.BEFORE,
        ),
        fair_clock=(
            max_aggregator(least("reading_time", "received_at")),
            WindowFrame.BEFORE,
        ),
    )
    close_time = window_close_time(allowed_lateness)
    lead_seconds = seconds_between("setter.received_at", "setter.reading_time")
    return (
        with_stream_times.filter(
            (col("setter.reading_time") >= close_time)
            & (col("fair_clock") < close_time)
        )
        .withColumnRenamed("device_id", "loser")
        .groupBy("setter.device_id")
        .agg(
            count("*").alias("dropped_readings"),
            count_distinct("loser").alias("affected_devices"),
            F.max(lead_seconds).alias("max_lead_seconds"),
        )
    )

"""Convert between raw messages and readings. All functions support batch and streaming input."""

from collections.abc import Sequence
from datetime import timedelta
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    format_string,
    inline,
    lit,
    raise_error,
    regexp_replace,
    struct,
    to_json,
    unix_millis,
    when,
)

from sensorloom.functions.payload import Field, is_blank, is_json_object, with_fields
from sensorloom.functions.times import shift_time
from sensorloom.schemas import SERIES

MESSAGE_COLUMNS = ("msg_offset", "msg_key", "payload", "received_at")
READING_COLUMNS = (*SERIES, "value", "reading_time", "location", "battery_level")
MEASUREMENT_COLUMNS = (*SERIES, "value", "reading_time")
PAYLOAD_FIELDS = (*SERIES, "value", "timestamp", "location", "battery_level")

_LEGACY_CHANNELS = ("temperature", "humidity")


class OnBadMessage(StrEnum):
    """How a job handles messages that cannot be parsed into readings."""

    QUARANTINE = "quarantine"
    FAIL = "fail"


def validate(
    messages: DataFrame,
    columns: Sequence[str] = READING_COLUMNS,
    max_lead: timedelta | None = None,
) -> DataFrame:
    """Return each message with its parsed ``columns`` and a rejection ``reason`` (null if valid).

    Only the payload fields needed for ``columns`` are decoded, so avoid requesting unused columns.
    If ``max_lead`` is set, readings timestamped more than that after ``received_at`` are rejected.
    """
    fields = {
        "timestamp" if name == "reading_time" else name for name in (*SERIES, *columns)
    }
    reason = (
        when(~is_json_object(), when(is_blank(), "empty").otherwise("not_json_object"))
        .when(Field("device_id").is_missing(), "no_device_id")
        .when(Field("sensor_type").is_missing(), "no_sensor_type")
    )
    if max_lead is not None:
        fields.add("timestamp")
        is_future_dated = _convert_field("reading_time") > shift_time(
            "received_at", max_lead
        )
        reason = reason.when(is_future_dated, "dated_ahead")
    return with_fields(messages, sorted(fields)).select(
        *MESSAGE_COLUMNS,
        *(_convert_field(name).alias(name) for name in columns),
        reason.alias("reason"),
    )


def _convert_field(column: str) -> Column:
    if column == "reading_time":
        return Field("timestamp").as_time(default=col("received_at"))
    if column in ("value", "battery_level"):
        return Field(column).as_number()
    return Field(column).as_text()


def clear_accepted_payloads(validated: DataFrame) -> DataFrame:
    """Null out the raw message columns of accepted rows to save space when materializing."""
    is_rejected = col("reason").isNotNull()
    return validated.withColumns(
        {c: when(is_rejected, col(c)) for c in MESSAGE_COLUMNS[1:]}
    )


def select_accepted(validated: DataFrame) -> DataFrame:
    """Return the readings from accepted messages, each with its ``msg_offset``."""
    return validated.filter(col("reason").isNull()).drop("reason", *MESSAGE_COLUMNS[1:])


def select_rejected(validated: DataFrame) -> DataFrame:
    """Return the rejected messages unchanged, each with its ``reason``."""
    return validated.filter(col("reason").isNotNull()).select(
        *MESSAGE_COLUMNS, "reason"
    )


def select_accepted_with_fields(messages: DataFrame, *field_names: str) -> DataFrame:
    """Return accepted messages with their ``device_id`` and the raw values of the given fields."""
    has_series_key = (
        ~Field("device_id").is_missing() & ~Field("sensor_type").is_missing()
    )
    return (
        with_fields(messages, [*SERIES, *field_names])
        .filter(is_json_object() & has_series_key)
        .withColumn("device_id", Field("device_id").as_text())
    )


def parse(
    messages: DataFrame,
    columns: Sequence[str] = READING_COLUMNS,
    on_bad: OnBadMessage = OnBadMessage.QUARANTINE,
    max_lead: timedelta | None = None,
) -> DataFrame:
    """Parse each accepted message into a reading.

    Depending on ``on_bad``, rejected messages are skipped (see ``select_rejected``) or fail the query.
    """
    validated = validate(messages, columns, max_lead)
    if OnBadMessage(on_bad) is OnBadMessage.FAIL:
        error_message = format_string(
            "message %s is rejected (%s): %s", "msg_offset", "reason", "payload"
        )
        raise_if_rejected = when(
            col("reason").isNotNull(), raise_error(error_message).cast("string")
        )
        validated = validated.withColumn("reason", raise_if_rejected)
    return select_accepted(validated)


def parse_legacy(messages: DataFrame) -> DataFrame:
    """Parse legacy wide-format messages, which ``parse`` rejects, into one reading per channel."""
    # Prefilter on the raw text: the sensor_id key appears literally unless it uses Unicode escapes.
    candidates = messages.filter(
        col("payload").contains("sensor_id") | col("payload").contains("\\u")
    )
    legacy = with_fields(
        candidates, ["device_id", "sensor_id", "timestamp", *_LEGACY_CHANNELS]
    ).filter(
        is_json_object()
        & Field("device_id").is_missing()
        & ~Field("sensor_id").is_missing()
    )
    channels = [
        when(
            ~Field(name).is_missing(),
            struct(
                lit(name).alias("sensor_type"), Field(name).as_number().alias("value")
            ),
        )
        for name in _LEGACY_CHANNELS
    ]
    return legacy.select(
        "msg_offset",
        Field("sensor_id").as_text().alias("device_id"),
        inline(array_compact(array(*channels))),
        _convert_field("reading_time").alias("reading_time"),
        lit(None).cast("string").alias("location"),
        lit(0.0).alias("battery_level"),
    )


def recover_readings(quarantined: DataFrame) -> DataFrame:
    """Recover readings from rejected messages that still have a sensor type, value and timestamp.

    Truncated JSON is closed after its last comma-terminated field, because a trailing number may
    have lost digits. A missing device ID falls back to the message key.
    """
    is_malformed = col("reason") == "not_json_object"
    repaired_payload = regexp_replace("payload", r",[^,]*+\z", "}")
    repaired = quarantined.filter(col("reason") != "dated_ahead").withColumn(
        "payload", coalesce(when(is_malformed, repaired_payload), "payload")
    )
    device_id = coalesce(_convert_field("device_id"), "msg_key")
    has_series_key = device_id.isNotNull() & ~Field("sensor_type").is_missing()
    has_measurement = Field("value").is_numeric() & Field("timestamp").is_numeric()
    return (
        with_fields(repaired, PAYLOAD_FIELDS)
        .filter(is_json_object() & has_series_key & has_measurement)
        .select(
            "msg_offset",
            device_id.alias("device_id"),
            *(_convert_field(name).alias(name) for name in READING_COLUMNS[1:]),
            is_malformed.alias("was_cut_off"),
            Field("device_id").is_missing().alias("id_from_key"),
        )
    )


def encode(readings: DataFrame) -> DataFrame:
    """Serialize readings as JSON messages keyed by device ID that round-trip through ``parse``."""
    fields = struct(
        *SERIES,
        "value",
        unix_millis("reading_time").alias("timestamp"),
        "location",
        "battery_level",
    )
    options = {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"}
    return readings.select(
        col("reading_id").alias("msg_offset"),
        col("device_id").alias("msg_key"),
        to_json(fields, options).alias("payload"),
    )

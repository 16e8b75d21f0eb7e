"""Tests for message parsing, rejection and encoding. Payloads are synthetic, many deliberately malformed."""

import itertools
import json
import math
import re
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, greatest, now

from sensorloom import schemas
from sensorloom.analytics import messages
from sensorloom.analytics.messages import OnBadMessage
from sensorloom.functions.times import (
    EPOCH,
    MILLISECOND,
    MINUTE,
    SECOND,
    timestamp_literal,
)
from sensorloom.plans import ingest
from sensorloom.sources.dataset import Dataset
from tests.compare import assert_same_rows
from tests.rows import (
    START,
    collect_dicts,
    frame,
    make_message,
    raw_message,
    collect_sorted_tuples,
)


def topic(spark, payloads):
    return frame(
        spark, itertools.starmap(raw_message, enumerate(payloads)), schemas.MESSAGES
    )


def parse_field_literals(spark, field: str, column: str, literals) -> dict:
    """Parse each JSON literal as ``field`` and map it to the resulting ``column`` value."""
    payloads = [
        f'{{"device_id":"a","sensor_type":"t","{field}":{text}}}' for text in literals
    ]
    readings = collect_dicts(
        messages.parse(topic(spark, payloads)).orderBy("msg_offset")
    )
    return {text: row[column] for text, row in zip(literals, readings, strict=True)}


@pytest.mark.parametrize("field", ["value", "battery_level"])
def test_numeric_fields_are_parsed_leniently(spark, field):
    expected = {
        "12.5": 12.5,
        "-1E2": -100,
        "1e999": math.inf,
        '"12.5"': 12.5,
        '" 7 "': 7,
        '"NaN"': math.nan,
        '"Infinity"': math.inf,
        '"-Infinity"': -math.inf,
        "true": 1,
        "false": 0,
        '"true"': 0,
        '"abc"': 0,
        '"12,5"': 0,
        '"0x1p3"': 0,
        '"inf"': 0,
        '""': 0,
        "[1]": 0,
        "null": 0,
    }
    assert parse_field_literals(spark, field, field, expected) == pytest.approx(
        expected, nan_ok=True
    )


def test_short_strings_parse_as_numbers_only_if_decimal(spark):
    alphabet = "1.-+e dx\x01"
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    decimal_pattern = re.compile(r" *[+-]?(1+\.?1*|\.1+)(e[+-]?1+)? *")
    expected = {
        json.dumps(text): float(text) if decimal_pattern.fullmatch(text) else 0
        for text in texts
    }
    assert parse_field_literals(spark, "value", "value", expected) == expected


def test_timestamps_parse_as_epoch_millis_and_default_to_received_at(spark):
    expected = {
        "1000": EPOCH + SECOND,
        "1000.9": EPOCH + SECOND,
        '"1000"': EPOCH + SECOND,
        "253402300799999": EPOCH + timedelta(milliseconds=253402300799999),
        "253402300800000": EPOCH,
        "-1": EPOCH,
        '"NaN"': EPOCH,
        '"2025-03-04T00:00:00"': EPOCH,
        "null": START,
    }
    assert (
        parse_field_literals(spark, "timestamp", "reading_time", expected) == expected
    )


def test_string_fields_are_preserved(spark):
    expected = {
        '""': "",
        '" Lab "': " Lab ",
        r'"\u00fc\n"': "ü\n",
        '"[1]"': "[1]",
        "7": "7",
        "true": "true",
        "[1]": "",
        '{"a":1}': "",
        "null": None,
    }
    assert parse_field_literals(spark, "location", "location", expected) == expected


def test_rejected_messages_get_first_applicable_reason(spark):
    expected = {
        None: "empty",
        " \t\r\n": "empty",
        "not json": "not_json_object",
        "[]": "not_json_object",
        '{"device_id":"a","sensor_type":"t"': "not_json_object",
        "{'device_id':'a','sensor_type':'t'}": "not_json_object",
        '{"device_id":"a","sensor_type":"t","value":NaN}': "not_json_object",
        "{}": "no_device_id",
        '{"sensor_id":"old","temperature":20}': "no_device_id",
        '{"device_id":"a","sensor_type":"t","device_id":null}': "no_device_id",
        '{"device_id":"a"}': "no_sensor_type",
        ' {"device_id":"","sensor_type":""} trailing text': None,
    }
    validated = messages.validate(topic(spark, expected))
    assert dict(collect_sorted_tuples(validated, "payload", "reason")) == expected


def test_fail_policy_includes_bad_message_in_error(spark):
    messages_df = frame(
        spark, [make_message(1, 0, 20), raw_message(2, "not json")], schemas.MESSAGES
    )
    with pytest.raises(PySparkException, match="message 2 is rejected .*: not json"):
        messages.parse(messages_df, on_bad=OnBadMessage.FAIL).collect()


def test_future_dated_readings_are_rejected_when_max_lead_is_set(spark):
    messages_df = frame(
        spark, [make_message(1, 60, 20), make_message(2, 60.001, 20)], schemas.MESSAGES
    )
    assert messages.parse(messages_df).count() == 2
    validated = messages.validate(messages_df, (), max_lead=MINUTE)
    assert collect_sorted_tuples(validated, "msg_offset", "reason") == [
        (1, None),
        (2, "dated_ahead"),
    ]
    assert messages.recover_readings(messages.select_rejected(validated)).isEmpty()


def test_recovery_ignores_possibly_truncated_numbers(spark):
    payload = '{"sensor_type":"t","timestamp":1000,"value":123.5,"location":"lab"}'
    truncated_payloads = [payload[:length] for length in range(len(payload))]
    recovered = messages.recover_readings(
        messages.select_rejected(messages.validate(topic(spark, truncated_payloads)))
    )
    assert set(collect_sorted_tuples(recovered, "device_id", "value")) == {("a", 123.5)}


@pytest.mark.parametrize("fleet", ["small_dir", "awkward_dir"])
def test_readings_round_trip_through_encode_and_parse(spark, request, fleet):
    data_dir = request.getfixturevalue(fleet)
    readings = Dataset(spark, data_dir).readings
    encoded = ingest.encode_messages(spark, data_dir)
    times_by_id = dict(collect_sorted_tuples(readings, "reading_id", "reading_time"))
    for row in collect_dicts(encoded):
        fields = json.loads(row["payload"], parse_constant=pytest.fail)
        assert sorted(fields) == sorted(messages.PAYLOAD_FIELDS)
        assert (
            EPOCH + fields["timestamp"] * MILLISECOND == times_by_id[row["reading_id"]]
        )
        assert row["msg_key"] == fields["device_id"]
        assert "\n" not in row["payload"]

    received = encoded.withColumns(
        {"msg_offset": col("reading_id"), "received_at": now()}
    )
    parsed = messages.parse(received).withColumnRenamed("msg_offset", "reading_id")
    # Timestamps before 1970 are encoded exactly, but the parser clamps them to the epoch.
    expected = readings.withColumn(
        "reading_time", greatest("reading_time", timestamp_literal(EPOCH))
    )
    assert_same_rows(parsed, expected, tolerance=0)

"""Synthetic edge-case test data for a small device fleet.

The data covers key skew (one device sends a third of the rows), a heavily duplicated reading,
gaps exactly at the jobs' thresholds, and boundary ids, timestamps and values.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from sensorloom.functions.times import EPOCH
from sensorloom.functions.values import ABOVE_THRESHOLD, BELOW_THRESHOLD
from tests.rows import encode_payload, raw_message

# The last two ids sort in opposite orders by code point and by UTF-16 code unit.
DEVICES = [
    "",
    "7",
    "dev",
    "Dev",
    "dev ",
    'q"\\\n',
    "{x}",
    "x" * 400,
    "～",
    "\U0001f321",
]
BUSY_DEVICE = "rig-0001"
EDGE_CASE_VALUES = [
    0.0,
    -0.0,
    100.0,
    5.0,
    95.0,
    -0.01,
    100.01,
    math.nan,
    math.inf,
    -math.inf,
    1e9,
]
GAPS_MS = [
    0,
    1,
    999,
    5000,
    10_000,
    30_000,
    30_001,
    60_000,
    120_000,
    120_001,
    300_000,
    600_000,
]

# Synthetic payloads that are deliberately malformed or unusual.
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "not json",
    "5",
    "null",
    "[]",
    "{}",
    '[{"device_id":"a","sensor_type":"t"}]',
    '{"device_id":"a","sensor_type":"t"',
    '{"device_id":"a","sensor_type":"t",}',
    "{'device_id':'a','sensor_type':'t'}",
    '{"device_id":"a","sensor_type":"t","value":NaN}',
    '{"Device_ID":"a","sensor_type":"t"}',
    '{"device_id":"a","device_id":null,"sensor_type":"t"}',
    '{"device_id":"a"}',
    '{"x":{"device_id":"a"},"sensor_type":"t"}',
    '\n {"device_id":7,"sensor_type":true,"value":true,"timestamp":true} tail}',
    '{"device_id":{"a":1,"a":2},"sensor_type":[1],"location":{},"value":"true"}',
    '{"device_id":"[1]","sensor_type":"{}","value":" 1e3 ","timestamp":"abc"}',
    '{"device_id":"a","sensor_type":"t","value":1,"value":-5,"timestamp":1000.9}',
    '{"device_id":"a","sensor_type":"t","value":"12d","battery_level":"0x10","timestamp":-1}',
    '{"device_id":"a","sensor_type":"t","value":"inf","timestamp":253402300800000}',
    '{"device_id":"a","sensor_type":"t","value":"-Infinity","timestamp":"NaN"}',
    '{"sensor_id":"old","temperature":"21.5","humidity":null,"timestamp":1741132800123}',
    '{"sensor\\u005fid":9,"device_id":null,"temperature":[1],"humidity":40}',
    '{"sensor_id":"old"}',
]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    aggregates = _generate_aggregates(rng)
    return {
        "sensor_readings": _generate_readings(
            rng, datetime(2025, 3, 3, 17, 50, tzinfo=UTC), 6
        ),
        "sensor_messages": _generate_messages(rng),
        "stored_aggregates": aggregates,
        "stored_anomalies": _generate_anomalies(rng, aggregates),
        "threshold_rules": _rules(rng),
    }


def _generate_burst(rng: random.Random, device_id: str, start: datetime) -> list[dict]:
    """Generate one device's readings with level shifts, flatlines, spikes and location changes."""
    rows = []
    time = start
    battery = rng.uniform(40, 100)
    mean = 50.0
    stddev = 0.3
    location = rng.choice(["lab", "lab", "lab", "Lab", ""])
    for _ in range(45):
        time += timedelta(
            milliseconds=rng.choice(GAPS_MS if rng.random() < 0.15 else GAPS_MS[:5])
        )
        if rng.random() < 0.1:
            mean = rng.choice([20, 50, 52, 110, -8])
            stddev = rng.choice([0, 0.3, 0.3, 2])
        if rng.random() < 0.03:
            location = rng.choice(["lab", "yard"])
            battery = 100.0
        battery -= rng.random() / 3
        is_edge_case = rng.random() < 0.08
        rows.append(
            {
                "device_id": device_id,
                "sensor_type": rng.choices(["temperature", "humidity", ""], [10, 9, 1])[
                    0
                ],
                "value": (
                    rng.choice(EDGE_CASE_VALUES)
                    if is_edge_case
                    else round(rng.gauss(mean, stddev), 1)
                ),
                "reading_time": time,
                "location": None if rng.random() < 0.05 else location,
                "battery_level": (
                    rng.choice([0.0, -1.0, 255.0, math.nan])
                    if is_edge_case
                    else battery
                ),
            }
        )
    return rows


def _generate_readings(
    rng: random.Random, start: datetime, interval_hours: int
) -> list[dict]:
    start_times = [start + timedelta(hours=interval_hours * step) for step in range(3)]
    device_ids = DEVICES + [BUSY_DEVICE] * 5
    rows = [
        row
        for device_id in device_ids
        for time in start_times
        for row in _generate_burst(rng, device_id, time)
    ]
    for gap_ms in (1_800_000, 1_800_001):
        for time in (start, start + timedelta(milliseconds=gap_ms)):
            rows.append(
                {**rows[0], "device_id": f"quiet {gap_ms}", "reading_time": time}
            )
    rows += rng.sample(rows, 40) + [{**rows[-5], "value": 50.0}] * 120

    def sample_arrival_time(row: dict) -> datetime:
        (delay,) = rng.choices([0, 6, 70, 4000], [90, 4, 4, 2])
        return row["reading_time"] + timedelta(seconds=delay)

    rows.sort(key=sample_arrival_time)
    clock_reset_rows = _generate_burst(rng, "dev", EPOCH - timedelta(minutes=2))
    for sensor_type in ("temperature", "humidity"):
        clock_reset_rows.append(
            {
                **rows[0],
                "sensor_type": sensor_type,
                "value": -3.0,
                "reading_time": EPOCH,
            }
        )
    for row in clock_reset_rows:
        rows.insert(rng.randrange(len(rows)), row)
    ids = [
        -(2**63),
        *sorted(rng.sample(range(-(2**61), 2**61), len(rows) - 2)),
        2**63 - 1,
    ]
    return [{**row, "reading_id": reading_id} for reading_id, row in zip(ids, rows)]


def _generate_messages(rng: random.Random) -> list[dict]:
    messages = []
    readings = _generate_readings(rng, datetime(2025, 3, 4, 22, 56, tzinfo=UTC), 1)
    max_event_time = max(row["reading_time"] for row in readings[:5])
    for position, row in enumerate(readings):
        max_event_time = max(max_event_time, row["reading_time"])
        stringified_fields = {
            name: json.dumps(row[name])
            for name in ("value", "battery_level")
            if not math.isfinite(row[name]) or rng.random() < 0.05
        }
        is_edge_case = position % 25 == 24
        payload = (
            EDGE_CASE_PAYLOADS[position // 25 % len(EDGE_CASE_PAYLOADS)]
            if is_edge_case
            else encode_payload(row | stringified_fields)
        )
        key = rng.choices([row["device_id"], None, "gateway"], [95, 2, 3])[0]
        received_at = max_event_time + timedelta(
            microseconds=rng.randrange(-2_000_000, 4_000_000)
        )
        messages.append(
            raw_message(
                row["reading_id"], payload, msg_key=key, received_at=received_at
            )
        )
    return messages


def _generate_aggregates(rng: random.Random) -> list[dict]:
    days = [
        datetime(2025, 2, 22, tzinfo=UTC) + timedelta(days=day)
        for day in (0, 1, 2, 5, 7, 8, 9)
    ]
    rows = []
    for insert_seq in rng.sample(range(-(2**61), 2**61), 1200):
        offset = timedelta(
            hours=rng.choice([0, 17, 23]),
            minutes=rng.choice([0, 51, 59]),
            seconds=rng.choice([0, 59]),
        )
        low, mean, high = sorted(rng.uniform(-5, 105) for _ in range(3))
        values = {"min_value": low, "max_value": high, "avg_value": mean}
        if rng.random() < 0.08:
            values[rng.choice(list(values))] = rng.choice(EDGE_CASE_VALUES)
        rows.append(
            {
                "insert_seq": insert_seq,
                "event_time": rng.choices([*days, EPOCH], [20] * len(days) + [1])[0]
                + offset,
                "device_id": rng.choices([BUSY_DEVICE, *DEVICES], [30, *range(1, 11)])[
                    0
                ],
                "sensor_type": rng.choice(["temperature", "humidity"]),
                "reading_count": rng.choice([0, 1, 2, 3, 60]),
                **values,
            }
        )
    return rows


def _generate_anomalies(rng: random.Random, aggregates: list[dict]) -> list[dict]:
    rows = []
    for aggregate in rng.sample(aggregates, 400):
        value = rng.choice([-1.0, 101.0, 150.0, math.inf, -math.inf])
        delay = timedelta(seconds=rng.choice([0, 1, -1, 86_400, 86_401]))
        rows.append(
            {
                "anomaly_time": aggregate["event_time"] + delay,
                "device_id": aggregate["device_id"],
                "sensor_type": aggregate["sensor_type"],
                "sensor_value": value,
                "threshold_min": 0.0,
                "threshold_max": 100.0,
                "anomaly_reason": BELOW_THRESHOLD if value < 0 else ABOVE_THRESHOLD,
            }
        )
    return rows + [rows[0]] * 200


def _rules(rng: random.Random) -> list[dict]:
    start_times = [
        datetime(2025, 3, 3, 17, 52, tzinfo=UTC) + timedelta(hours=h)
        for h in (0, 6, 12, 900)
    ]
    return [
        {
            "rule_id": rule_id,
            "sensor_type": rng.choice(
                ["temperature", "temperature", "humidity", "wind", None]
            ),
            "valid_from": rng.choice([*start_times, None]),
            "threshold_min": rng.choice([None, math.nan, 20.0, 60.0]),
            "threshold_max": rng.choice([None, math.nan, 50.0, 120.0]),
        }
        for rule_id in rng.sample(range(100), 24)
    ]

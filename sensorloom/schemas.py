"""Explicit input schemas. Schema inference is never used."""

# A series is one sensor of one device.
SERIES = ("device_id", "sensor_type")

# Readings are ordered by device timestamp, with arrival order as the tiebreaker.
TIME_ORDER = ("reading_time", "reading_id")

MESSAGES = "msg_offset bigint, msg_key string, payload string, received_at timestamp"

READINGS = (
    "reading_id bigint, device_id string, sensor_type string, value double, "
    "reading_time timestamp, location string, battery_level double"
)

VALUE_STATISTICS = (
    "min_value double, max_value double, avg_value double, reading_count bigint"
)

AGGREGATES = (
    f"event_time timestamp, device_id string, sensor_type string, {VALUE_STATISTICS}"
)

# Full insert history of the aggregate table, including superseded versions.
AGGREGATE_VERSIONS = f"insert_seq bigint, {AGGREGATES}"

AGGREGATE_KEY = (*SERIES, "event_time")

ANOMALIES = (
    "anomaly_time timestamp, device_id string, sensor_type string, sensor_value double, "
    "threshold_min double, threshold_max double, anomaly_reason string"
)

THRESHOLD_RULES = (
    "rule_id bigint, sensor_type string, valid_from timestamp, "
    "threshold_min double, threshold_max double"
)

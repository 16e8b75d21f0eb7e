"""Ingest data quality metrics: rejected messages, duplicates, defaulted values, unknown fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    json_object_keys,
    lit,
    min_by,
    octet_length,
    sha2,
    struct,
    unhex,
)

from sensorloom.analytics.messages import (
    PAYLOAD_FIELDS,
    select_accepted_with_fields,
    validate,
)
from sensorloom.functions.payload import Field, is_json_object, with_fields
from sensorloom.functions.times import HOUR, floor_time
from sensorloom.functions.values import sum_or_zero

NUMERIC_FIELDS = ("value", "timestamp", "battery_level")


def profile_numeric_fields(messages: DataFrame) -> DataFrame:
    """Per device and numeric field, how often it was missing, a number, or something else."""
    counts = (
        select_accepted_with_fields(messages, *NUMERIC_FIELDS)
        .groupBy("device_id")
        .agg(
            count("*").alias("message_count"),
            *(
                count_if(Field(f).is_missing()).alias(f"missing_{f}")
                for f in NUMERIC_FIELDS
            ),
            *(
                count_if(Field(f).is_numeric()).alias(f"numeric_{f}")
                for f in NUMERIC_FIELDS
            ),
        )
    )
    field_structs = [
        struct(
            lit(name).alias("field_name"),
            "message_count",
            col(f"missing_{name}").alias("missing_count"),
            col(f"numeric_{name}").alias("numeric_count"),
        )
        for name in NUMERIC_FIELDS
    ]
    other_count = col("message_count") - col("missing_count") - col("numeric_count")
    field_counts = counts.select("device_id", inline(array(*field_structs)))
    return field_counts.withColumn("other_count", other_count)


def compute_hourly_ingest_metrics(messages: DataFrame) -> DataFrame:
    """Compute volume, rejects, duplicate payloads and key/device ID mismatches per ingest hour."""
    hour = floor_time("received_at", HOUR).alias("hour_start")
    is_key_mismatch = col("reason").isNull() & ~col("msg_key").eqNullSafe(
        col("device_id")
    )
    hourly_metrics = (
        validate(messages, ["device_id"])
        .groupBy(hour)
        .agg(
            count("*").alias("message_count"),
            sum_or_zero(octet_length("payload")).alias("payload_bytes"),
            count("reason").alias("rejected_count"),
            count("payload").alias("payloads"),
            count_if(is_key_mismatch).alias("key_mismatch_count"),
        )
    )
    # Deduplicate by SHA-256 to shuffle 32 bytes per payload instead of the full text.
    first_seen_counts = (
        messages.filter(col("payload").isNotNull())
        .groupBy(unhex(sha2("payload", 256)))
        .agg(min_by("received_at", "msg_offset").alias("received_at"))
        .groupBy(hour)
        .agg(count("*").alias("first_sends"))
    )
    return hourly_metrics.join(first_seen_counts, "hour_start", "left").select(
        "hour_start",
        "message_count",
        "payload_bytes",
        "rejected_count",
        (col("payloads") - coalesce("first_sends", lit(0))).alias("resent_count"),
        "key_mismatch_count",
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Return message and sender counts and first/last seen times per top-level JSON field.

    Fields with ``is_parsed`` false, such as those added by a firmware change, are dropped by the job.
    """
    field_name = explode(array_distinct(json_object_keys("payload"))).alias(
        "field_name"
    )
    return (
        with_fields(messages, ["device_id"])
        .filter(is_json_object())
        .select("msg_key", "received_at", field_name)
        .groupBy("field_name")
        .agg(
            col("field_name").isin(*PAYLOAD_FIELDS).alias("is_parsed"),
            count("*").alias("message_count"),
            count_distinct("msg_key").alias("sender_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )

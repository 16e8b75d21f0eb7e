"""Tests for topic sources that do not require a Kafka broker."""

import gzip

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from sensorloom import schemas
from sensorloom.session import preferring
from sensorloom.sources import topics
from sensorloom.sources.lines import read_lines
from sensorloom.sources.topics import FolderTopic, KafkaTopic, Start, resolve_topic
from tests.compare import assert_same_rows
from tests.rows import START, frame, raw_message, collect_sorted_tuples


def test_uri_resolves_to_kafka_or_folder_topic():
    assert resolve_topic("kafka://one:9092,two:9092/fleet") == KafkaTopic(
        "one:9092,two:9092", "fleet"
    )
    assert resolve_topic("hdfs:///landing/fleet") == FolderTopic(
        "hdfs:///landing/fleet"
    )
    with pytest.raises(ValueError, match="expected kafka://"):
        resolve_topic("kafka://one:9092")


def test_kafka_options_include_starting_offsets_and_min_partitions():
    topic = resolve_topic("kafka://one:9092/fleet?groupIdPrefix=ingest", tasks=64)
    assert topic.reader_options(Start.LATEST) == {
        "kafka.bootstrap.servers": "one:9092",
        "groupIdPrefix": "ingest",
        "subscribe": "fleet",
        "startingOffsets": "latest",
        "minPartitions": "64",
    }


@pytest.mark.parametrize("key, payload", [("зонд", '{"location":"Süd"}'), (None, None)])
def test_messages_round_trip_through_kafka_records(spark, key, payload):
    messages_df = frame(spark, [raw_message(7, payload, msg_key=key)], schemas.MESSAGES)
    records_df = topics.to_kafka_records(messages_df)
    assert records_df.dtypes == [("key", "binary"), ("value", "binary")]
    consumed_df = records_df.withColumns(
        {"offset": lit(7).cast("bigint"), "timestamp": lit(START)}
    )
    assert_same_rows(topics.from_kafka_records(consumed_df), messages_df)


def test_single_file_topic_is_partitioned_across_tasks(spark, tmp_path):
    messages_df = frame(
        spark, [raw_message(offset, "{}") for offset in range(100)], schemas.MESSAGES
    )
    topic = FolderTopic(str(tmp_path / "topic"), tasks=4)
    topic.publish(messages_df.coalesce(1))
    assert_same_rows(topic.read(spark), messages_df)
    assert topic.read(spark).select(spark_partition_id()).distinct().count() == 4


def test_read_lines_preserves_order_across_files_and_splits(spark, tmp_path):
    # The payloads are synthetic test data; two are intentionally malformed.
    keys = ["зонд", None, None, *map(str, range(60))]
    lines = [f'{{"device_id":"{key}"}}' for key in keys]
    lines[1:3] = ["", "not json"]
    (tmp_path / "1.jsonl").write_bytes("\r\n".join(lines[:5]).encode())
    (tmp_path / "2.jsonl").write_bytes("\n".join(lines[5:50]).encode() + b"\n")
    (tmp_path / "3.jsonl.gz").write_bytes(gzip.compress("\n".join(lines[50:]).encode()))
    with preferring(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        messages_df = read_lines(spark, str(tmp_path), first_offset=10)
    actual = collect_sorted_tuples(messages_df, "msg_offset", "msg_key", "payload")
    assert actual == list(zip(range(10, 10 + len(lines)), keys, lines))

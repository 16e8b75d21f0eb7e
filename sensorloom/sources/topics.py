"""Message topics backed by Kafka or by a folder of Parquet files.

Both read and write rows with the ``schemas.MESSAGES`` schema.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, unix_millis

from sensorloom import schemas
from sensorloom.files import Folder
from sensorloom.operators.top import get_smallest_n
from sensorloom.sources.parquet import stream_parquet


class Start(StrEnum):
    """Starting position for a new job. An existing checkpoint always takes precedence."""

    LATEST = "latest"
    EARLIEST = "earliest"


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by an append-only folder of immutable Parquet files.

    Parsing costs several times as much as a shuffle. If there are too few files to use all cores,
    set ``tasks`` to repartition the messages before parsing.
    """

    path: str
    files_per_delivery: int | None = None
    tasks: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available messages without affecting any checkpoint."""
        return self._spread(self._stored(spark))

    def peek(self, spark: SparkSession, count: int) -> DataFrame:
        """Return the first ``count`` messages without affecting any checkpoint."""
        return get_smallest_n(self._stored(spark), "msg_offset", count)

    def stream(
        self, spark: SparkSession, start: Start, checkpoint_dir: str
    ) -> DataFrame:
        """Read the topic as a stream, saving the initial start position in ``checkpoint_dir``."""
        cutoff = self._backlog(spark, Start(start), Folder(spark, checkpoint_dir))
        messages = stream_parquet(
            spark, self.path, schemas.MESSAGES, self.files_per_delivery
        )
        if cutoff:
            # Filtering on file metadata prunes backlog files without opening them.
            ms_before_cutoff = cutoff["modified_ms"] - unix_millis(
                "_metadata.file_modification_time"
            )
            is_new_name = ~col("_metadata.file_name").isin(cutoff["newest_files"])
            messages = messages.filter(
                (ms_before_cutoff < 0) | (ms_before_cutoff == 0) & is_new_name
            )
        return self._spread(messages)

    def publish(self, messages: DataFrame) -> None:
        """Append messages. ``msg_offset`` is required; ``received_at`` defaults to now."""
        if "received_at" not in messages.columns:
            messages = messages.withColumn("received_at", current_timestamp())
        columns = ("msg_offset", "msg_key", "payload", "received_at")
        messages.select(*columns).write.mode("append").parquet(self.path)

    def _stored(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.MESSAGES).parquet(self.path)

    def _spread(self, messages: DataFrame) -> DataFrame:
        return (
            messages.repartition(self.tasks, "msg_offset") if self.tasks else messages
        )

    def _backlog(self, spark: SparkSession, start: Start, checkpoint: Folder) -> dict:
        """Return the backlog cutoff, fixed on the first run; empty if no files are skipped."""
        if (saved_json := checkpoint.read_text("start.json")) is not None:
            return json.loads(saved_json)
        cutoff = {}
        if start is Start.LATEST:
            topic_folder = Folder(spark, self.path)
            topic_folder.create()
            for file in topic_folder.data_files():
                if not cutoff or file.modified_ms > cutoff["modified_ms"]:
                    cutoff = {"modified_ms": file.modified_ms, "newest_files": []}
                if file.modified_ms == cutoff["modified_ms"]:
                    cutoff["newest_files"].append(file.name)
        checkpoint.write_text("start.json", json.dumps(cutoff))
        return cutoff


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.

    Offsets order messages within a partition. Messages are keyed by device, so offsets give each
    device's arrival order. If set, ``tasks`` is the approximate number of Spark input partitions.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    tasks: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available messages without affecting any checkpoint."""
        options = {**self.reader_options(Start.EARLIEST), "endingOffsets": "latest"}
        return from_kafka_records(spark.read.format("kafka").options(**options).load())

    def peek(self, spark: SparkSession, count: int) -> DataFrame:
        """Return ``count`` messages from the earliest offsets without affecting any checkpoint."""
        return self.read(spark).limit(count)

    def stream(
        self, spark: SparkSession, start: Start, checkpoint_dir: str
    ) -> DataFrame:
        """Read the topic as a stream. Spark saves starting offsets in each query's checkpoint."""
        reader = spark.readStream.format("kafka").options(**self.reader_options(start))
        return from_kafka_records(reader.load())

    def publish(self, messages: DataFrame) -> None:
        """Publish messages; the broker assigns offsets and receipt timestamps."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        to_kafka_records(messages).write.format("kafka").options(**options).save()

    def reader_options(self, start: Start) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": Start(start).value,
            **({"minPartitions": str(self.tasks)} if self.tasks else {}),
            **self.options,
        }


Topic = FolderTopic | KafkaTopic


def resolve_topic(uri: str, tasks: int | None = None) -> Topic:
    """Resolve a ``kafka://host:port[,host:port]/name`` URI or a folder path to a topic.

    Kafka source options can be passed as query parameters, e.g. ``?maxOffsetsPerTrigger=100000``.
    """
    parts = urlsplit(uri)
    if parts.scheme != "kafka":
        return FolderTopic(uri, tasks=tasks)
    if not parts.netloc or not parts.path.strip("/"):
        raise ValueError(f"expected kafka://host:port/topic, got {uri}")
    return KafkaTopic(
        parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query)), tasks
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        col("offset").alias("msg_offset"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
        col("timestamp").alias("received_at"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    return messages.select(
        col("msg_key").cast("binary").alias("key"),
        col("payload").cast("binary").alias("value"),
    )

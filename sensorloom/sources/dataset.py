"""A folder of Parquet telemetry tables, each a file or subfolder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom import schemas
from sensorloom.sources.parquet import stream_parquet
from sensorloom.sources.topics import FolderTopic

TABLES = {
    "sensor_messages": schemas.MESSAGES,
    "sensor_readings": schemas.READINGS,
    "stored_aggregates": schemas.AGGREGATE_VERSIONS,
    "stored_anomalies": schemas.ANOMALIES,
    "threshold_rules": schemas.THRESHOLD_RULES,
}


class Dataset:
    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def path(self, table_name: str) -> str:
        return f"{self._folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        return self._spark.read.schema(TABLES[table_name]).parquet(
            self.path(table_name)
        )

    def stream(self, table_name: str) -> DataFrame:
        """Read a table as a stream, with all rows available at startup."""
        return stream_parquet(self._spark, self.path(table_name), TABLES[table_name])

    @property
    def messages(self) -> DataFrame:
        """One row per raw message."""
        return self.read("sensor_messages")

    @property
    def readings(self) -> DataFrame:
        """Parsed readings; ``reading_id`` gives their arrival order."""
        return self.read("sensor_readings")

    @property
    def aggregates(self) -> DataFrame:
        """Full insert history of the minute aggregate table, including superseded versions."""
        return self.read("stored_aggregates")

    @property
    def anomalies(self) -> DataFrame:
        """The append-only anomaly table, which may contain duplicates."""
        return self.read("stored_anomalies")

    @property
    def rules(self) -> DataFrame:
        """Manually maintained thresholds per sensor type."""
        return self.read("threshold_rules")

    @property
    def topic(self) -> FolderTopic:
        """The raw messages as a file-backed topic."""
        return FolderTopic(self.path("sensor_messages"))

    def reading_stream(self) -> DataFrame:
        return self.stream("sensor_readings")

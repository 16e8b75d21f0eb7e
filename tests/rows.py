"""Helpers for building small test inputs."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sensorloom import schemas
from sensorloom.functions.times import EPOCH, MILLISECOND
from sensorloom.sources.dataset import TABLES
from sensorloom.sources.parquet import stream_parquet

START = datetime(2025, 3, 4, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def time_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_reading(
    reading_id: int, seconds: float, value: float, device_id: str = "a", **others
) -> dict:
    return {
        "reading_id": reading_id,
        "device_id": device_id,
        "sensor_type": "temperature",
        "value": float(value),
        "reading_time": time_at(seconds),
        "location": "room",
        "battery_level": 80.0,
        **others,
    }


def encode_payload(row: dict) -> str:
    fields = {
        name: value for name, value in row.items() if not name.startswith("reading_")
    }
    return json.dumps(
        {**fields, "timestamp": (row["reading_time"] - EPOCH) // MILLISECOND}
    )


def raw_message(offset: int, payload: str | None, **others) -> dict:
    return {
        "msg_offset": offset,
        "msg_key": "a",
        "payload": payload,
        "received_at": START,
        **others,
    }


def make_message(
    offset: int, seconds: float, value: float, device_id: str = "a"
) -> dict:
    return raw_message(
        offset, encode_payload(make_reading(offset, seconds, value, device_id))
    )


def arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    columns = (column.split() for column in schema.split(","))
    return pa.Table.from_pylist(
        list(rows), pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    )


def frame(
    spark: SparkSession, rows: Iterable[dict], schema: str = schemas.READINGS
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns).orderBy(*columns))
    ]


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write a Parquet dataset and return its directory. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class FileFeed:
    """A streaming source directory to which tests add one Parquet file at a time."""

    def __init__(
        self, spark: SparkSession, parent_dir: Path, schema: str = schemas.READINGS
    ):
        self._spark = spark
        self._schema = schema
        self._sent = 0
        self.path = parent_dir / "feed"
        self.path.mkdir()

    def send(self, *rows: dict) -> DataFrame:
        """Write any given rows to a new file and return a streaming DataFrame over the directory."""
        if rows:
            self._sent += 1
            temp_file = self.path / ".draft"
            pq.write_table(arrow_table(rows, self._schema), temp_file)
            temp_file.rename(self.path / f"{self._sent}.parquet")
        return stream_parquet(self._spark, str(self.path), self._schema)

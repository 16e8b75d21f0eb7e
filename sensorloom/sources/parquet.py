"""Streaming source for Parquet files."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a Parquet folder, oldest files first, or a single Parquet file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file source rejects a path to a single file but accepts a glob that matches it.
    escaped_path = re.sub(r"([*?\[\]{}\\])", r"\\\1", path.rstrip("/"))
    return reader.parquet(escaped_path + "{}")

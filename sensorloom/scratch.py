"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from sensorloom.files import Folder
from sensorloom.session import preferring, is_single_machine

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Spark's default timestamp encoding has no Parquet statistics, which prevents data skipping on
# time filters.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Folders tracked for cleanup, per materialized DataFrame and for the innermost ``passing_scratch``.
_materialized_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_intermediate_folders: ContextVar[list[Folder] | None] = ContextVar(
    "passing", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory on a single machine."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{Path(tempfile.gettempdir()).as_posix()}"


@cache
def _application_folder(spark: SparkSession, parent: str) -> str:
    return Folder(spark, parent).create_temporary("sensorloom")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder that is deleted when the application exits."""
    path = f"{_application_folder(spark, shared_folder(spark))}/{prefix}-{uuid4().hex[:12]}"
    if (scoped_folders := _intermediate_folders.get()) is not None:
        scoped_folders.append(Folder(spark, path))
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and read them back to truncate the lineage."""
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    with preferring(spark, PARQUET_SETTINGS):
        rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_folders[materialized_df] = Folder(spark, path)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Others are ignored."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove()


@contextmanager
def passing_scratch() -> Iterator[None]:
    """Delete all scratch paths allocated inside the block when it exits."""
    token = _intermediate_folders.set(scoped_folders := [])
    try:
        yield
    finally:
        _intermediate_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

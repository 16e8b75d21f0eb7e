"""Spark helpers shared by the text operators.

Task code is serialized along with the modules it references, so it must not reference this module.
"""

import os
import pickle
from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)
from pyspark.sql.types import StructType

from sensorloom.llm.texts import CHUNK_BYTES, chunk_by_bytes
from sensorloom.scratch import scratch_path
from sensorloom.session import preferring

Batches = Iterator[pa.RecordBatch]

# Several copies of each batch are held off-heap and in Python. At Spark's default batch size of
# 64 MB, these copies use more memory than the computation itself.
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22

# Maximum row count for broadcasting a narrow table, such as a table of digests (roughly 10 MB).
BROADCAST_ROWS = 100_000

_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# By default Parquet buffers 100 rows before checking the page size, and one row can be megabytes.
_LARGE_ROW_OPTIONS = {"parquet.page.size.row.check.min": "1"}

# Upstream shuffle files are no longer needed once a table has been written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitize_text(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of each row's text, for use as a join key."""
    # Keep the column non-nullable, or Spark rehashes each text to filter out null join keys.
    return coalesce(unhex(sha2(sanitize_text(), 256)), lit(b""))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def map_batches(
    rows: DataFrame, compute: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` on small batches, then release the worker's unused Arrow memory."""

    def compute_and_release(batches: Batches) -> Batches:
        yield from compute(batches)
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(compute_and_release, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset. It stays on the session because evaluation is lazy."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def make_chunked_udf(
    spark: SparkSession,
    compute: Callable[..., pa.Array],
    result_type: str,
    portion_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create a UDF from ``compute``, which maps Arrow arrays to an array of the same length.

    Batches are chunked by the byte size of the first column, which must be non-null string or binary.
    """

    def compute_in_chunks(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in chunk_by_bytes(columns[0], portion_bytes):
                yield compute(*(column[chunk] for column in columns))
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(spark)
    # Spark would re-evaluate a deterministic UDF for each filter on its result.
    return arrow_udf(compute_in_chunks, result_type).asNondeterministic()


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    name = temp_column_name()
    with_struct = rows.withColumn(name, struct)
    fields = with_struct.schema[name].dataType.names
    return with_struct.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )


def write_table(rows: DataFrame, path: str, **options) -> None:
    """Write ``rows`` as Parquet. The path must not exist unless a ``mode`` is given."""
    with preferring(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(**_COMPRESSION_OPTIONS, **_LARGE_ROW_OPTIONS).parquet(
            path, **options
        )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared scratch directory as compressed Parquet and read them back."""
    path = scratch_path(rows.sparkSession, purpose)
    write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_for_join(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a narrow table and add a broadcast hint if it is small enough.

    Larger tables are shuffled. Since the input is then a plain scan, Spark can split skewed join keys.
    """
    table = materialize(rows, purpose)
    return broadcast(table) if table.count() <= BROADCAST_ROWS else table


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class BroadcastObject:
    """A bounded-size object that is broadcast once per executor and deserialized once per worker.

    Unlike a plain broadcast, its class is serialized too, so executors do not need it installed.
    """

    def __init__(self, spark: SparkSession, value: object):
        self._parcel = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self):
        payload = self._parcel.value
        if "value" not in payload:
            payload["value"] = pickle.loads(payload.pop("packed"))
        return payload["value"]

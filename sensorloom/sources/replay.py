"""Replay a stored table through a streaming job, for example to backfill a new job."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from sensorloom.scratch import PARQUET_SETTINGS, scratch_path
from sensorloom.session import preferring
from sensorloom.sources.parquet import stream_parquet
from sensorloom.sources.topics import FolderTopic

# Messages from the same time range tend to be stored together. With Spark's default of one input
# split per core, a single task would copy them all.
_SPLITS_PER_CORE = 16


def replay(df: DataFrame, arrival_col: str, num_batches: int) -> Iterator[DataFrame]:
    """Publish ``df`` in roughly equal batches by ``arrival_col``, yielding the stream after each.

    Let the job process each batch before advancing the iterator. Batches are written lazily, so
    ordering does not depend on file modification times, which are unreliable on object stores.
    """
    if num_batches < 1:
        raise ValueError("a replay needs at least one delivery")
    spark = df.sparkSession
    quantiles = [(i + 1) / num_batches for i in range(num_batches)]
    (upper_bounds,) = df.agg(percentile_approx(arrival_col, quantiles)).first()
    path = scratch_path(spark, "replay")

    def publish(batch_df: DataFrame) -> DataFrame:
        with preferring(spark, PARQUET_SETTINGS):
            batch_df.write.mode("append").parquet(path)
        return stream_parquet(spark, path, batch_df.schema)

    for upper_bound in (upper_bounds or [])[:-1]:
        yield publish(df.filter(col(arrival_col) <= upper_bound))
        df = df.filter(col(arrival_col) > upper_bound)
    yield publish(df)


def republish(messages: DataFrame, path: str) -> FolderTopic:
    """Append stored messages to the folder topic at ``path`` and return that topic.

    The returned topic repartitions on read, so consumers parse and write each batch on all cores
    regardless of the file count.
    """
    spark = messages.sparkSession
    min_partitions = _SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    with preferring(spark, {"spark.sql.files.minPartitionNum": str(min_partitions)}):
        FolderTopic(path).publish(messages)
    return FolderTopic(path, tasks=spark.sparkContext.defaultParallelism)

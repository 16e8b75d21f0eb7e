"""Apply broadcast hints based on a DataFrame's estimated size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, to_json, zeroifnull
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

BROADCAST_BYTES_SETTING = "spark.sensorloom.broadcastBytes"

_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_FIELD = 8
_BYTES_PER_ROW = 40


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold.

    This triggers a Spark job, so materialize ``df`` first.
    """
    fixed_row_bytes = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns))
    (total_bytes,) = df.agg(
        F.sum(sum(map(_estimate_variable_field_bytes, df.schema), fixed_row_bytes))
    ).first()
    return (total_bytes or 0) <= broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if fits_broadcast(df) else df


def _estimate_variable_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return zeroifnull(octet_length(field.name))
    if isinstance(field.dataType, AtomicType):
        return lit(0)
    # Scale by 4: a number takes 8 bytes in memory and at least 2 in JSON, including its comma.
    return 4 * zeroifnull(octet_length(to_json(field.name)))

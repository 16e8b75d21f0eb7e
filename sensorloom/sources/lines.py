"""Source for newline-delimited payloads, such as gateway logs and console consumer dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object

from sensorloom.operators.numbering import number_in_file_order


def read_lines(spark: SparkSession, path: str, first_offset: int = 0) -> DataFrame:
    """Read each line as a message, assigning offsets in file name and line order.

    The message key is the payload's ``device_id``; ``received_at`` is the file modification time.
    """
    messages = spark.read.text(path).select(
        get_json_object("value", "$.device_id").alias("msg_key"),
        col("value").alias("payload"),
        col("_metadata.file_modification_time").alias("received_at"),
    )
    return number_in_file_order(messages, "msg_offset", first_offset)

"""Assign row numbers in file order without a global sort of the rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from sensorloom.operators.lookup import join_lookup
from sensorloom.scratch import materialize

_FILE_SPLIT_COLUMNS = ("_file", "_split_start")


def number_in_file_order(df: DataFrame, output_col: str, start: int = 0) -> DataFrame:
    """Add consecutive row numbers to a file scan, ordered by file path and position in the file."""
    indexed_df = materialize(
        df.select(
            "*",
            col("_metadata.file_path").alias("_file"),
            col("_metadata.file_block_start").alias("_split_start"),
            monotonically_increasing_id().alias("_place"),
        )
    )
    # IDs are consecutive within a file split, so one offset per split is enough to number all rows.
    splits_df = indexed_df.groupBy(*_FILE_SPLIT_COLUMNS).agg(
        F.min("_place").alias("least"), count("*").alias("size")
    )
    preceding_count = F.sum("size").over(Window.orderBy(*_FILE_SPLIT_COLUMNS)) - col(
        "size"
    )
    offsets_df = splits_df.select(
        *_FILE_SPLIT_COLUMNS, (start + preceding_count - col("least")).alias("_shift")
    )
    row_number = (col("_place") + col("_shift")).alias(output_col)
    return join_lookup(indexed_df, offsets_df, _FILE_SPLIT_COLUMNS, ["_place"]).select(
        row_number, *df.columns
    )

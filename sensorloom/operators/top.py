"""Top-N queries over large columnar tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
)


def get_smallest_n(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the smallest values of ``order_col``.

    Only that column is read in full. The resulting bound is pushed down to skip most other data.
    """
    if top_rows := df.select(order_col).orderBy(order_col).take(n):
        df = df.filter(col(order_col) <= top_rows[-1][0])
    return df.orderBy(order_col).limit(n)


def get_latest_n(
    df: DataFrame, time_col: str, tie_breakers: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the latest ``n`` rows by ``time_col``, ranked, with pushdown as in ``get_smallest_n``."""
    micros = unix_micros(time_col).alias("micros")
    if top_rows := df.select(micros).orderBy(desc("micros")).take(n):
        df = df.filter(col(time_col) >= timestamp_micros(lit(top_rows[-1][0])))
    ordering = [desc(time_col), *tie_breakers]
    rank = row_number().over(Window.orderBy(*ordering))
    return df.orderBy(*ordering).limit(n).select(rank.alias("row_rank"), "*")

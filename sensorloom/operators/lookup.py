"""Join a large table to a lookup table that has one row per key and grows with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from sensorloom.operators.broadcasting import broadcast_if_small, fits_broadcast
from sensorloom.operators.slicing import Slicing
from sensorloom.scratch import materialize


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    order_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` with ``lookup_df`` on ``join_keys``.

    ``lookup_df`` is materialized first to check its size. If small, it is broadcast to avoid
    shuffling ``df``. Otherwise, skewed keys are range-partitioned into slices by ``order_cols``.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return Slicing.of(df, join_keys, order_cols).attach(df, lookup_df, how)


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose join keys occur in ``keys_df``.

    Intended for a large table sorted by its first key, a string column. A range filter on that
    key is pushed down to the scan. A small key set is broadcast to avoid shuffling ``df``.
    """
    min_key, max_key = keys_df.agg(F.min(join_keys[0]), F.max(join_keys[0])).first()
    distinct_df = broadcast_if_small(keys_df.select(*join_keys).distinct())
    return df.filter(col(join_keys[0]).between(min_key, max_key)).join(
        distinct_df, list(join_keys), "left_semi"
    )

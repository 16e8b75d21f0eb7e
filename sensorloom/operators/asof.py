"""As-of join, which Spark does not provide natively."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from sensorloom.operators.folds import max_aggregator
from sensorloom.operators.slicing import WindowFrame, Slicing

_ORDER = ("_time", "_turn", "_spread")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    output_col: str,
    allow_exact_matches: bool = True,
    right_source: DataFrame | None = None,
) -> DataFrame:
    """Join each left row to the latest preceding right row with the same key, as a nullable struct.

    Timestamp ties are broken by the remaining right columns, in descending order. Both sides are
    unioned into one timeline and scanned once, avoiding a pairwise join. If ``right`` is expensive
    to compute, pass its source table as ``right_source`` to plan slices from that instead.
    Each task of ``left`` must produce rows in the same order when recomputed, as a scan does.
    """
    # Left rows are independent of each other, so duplicates can be salted by row position.
    probes = left.withColumns(
        {
            "_time": col(left_time_col),
            "_turn": lit(0),
            "_spread": monotonically_increasing_id(),
        }
    )
    order_cols = [
        col(right_time_col).alias("_time"),
        lit(-1 if allow_exact_matches else 1).alias("_turn"),
        lit(0).cast("bigint").alias("_spread"),
    ]
    value_cols = [name for name in right.columns if name not in (*keys, right_time_col)]
    candidates = right.select(
        *keys, *order_cols, struct(right_time_col, *value_cols).alias("_candidate")
    )

    planning_df = (right if right_source is None else right_source).select(
        *keys, *order_cols
    )
    slicing = Slicing.of(
        probes.select(*keys, *_ORDER).unionByName(planning_df), keys, _ORDER
    )
    timeline = probes.unionByName(candidates, allowMissingColumns=True)
    with_matches = slicing.scan(
        timeline, **{output_col: (max_aggregator("_candidate"), WindowFrame.THROUGH)}
    )
    return with_matches.filter(col("_turn") == 0).select(*left.columns, output_col)

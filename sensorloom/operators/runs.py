"""Find runs of consecutive readings with the same value in a column (gaps and islands)."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lag, lead, lit, when

from sensorloom.functions.times import to_micros, micros_between
from sensorloom.operators.folds import Aggregator, in_group, sum_aggregator
from sensorloom.operators.slicing import SLICE, Slicing


def find_runs(
    readings_df: DataFrame,
    slicing: Slicing,
    level: str,
    max_gap: timedelta | None = None,
    measures: Mapping[str, Aggregator] | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Return each key's maximal runs of readings with equal ``level`` and no gap over ``max_gap``.

    ``slicing`` must order by a timestamp and then an ID. Each run is one row with the keys,
    ``level``, ``measures``, ``first_reading_id``, ``start_time``, ``end_time`` and
    ``reading_count``; ``keep`` filters on these. Runs are computed per slice. Only a slice's first
    and last runs can cross a boundary, so only those two are shuffled together for merging.
    """
    time_col, id_col = slicing.order
    measures = {"reading_count": sum_aggregator(lit(1)), **(measures or {})}
    keep = lit(True) if keep is None else keep

    spans_df = slicing.assign(readings_df).withColumns(
        {
            "first_reading_id": col(id_col),
            "start_time": col(time_col),
            "end_time": col(time_col),
        }
    )
    runs_df = _merge_adjacent_spans(
        spans_df,
        slicing.group,
        level,
        max_gap,
        may_continue=lit(True),
        aggregates=[
            agg.of_rows(in_group).alias(name) for name, agg in measures.items()
        ],
    )
    if slicing.cuts:
        is_first_run = col("_run") == 1
        is_boundary_run = is_first_run | col("_closes")
        partial_runs_df = runs_df.filter(is_boundary_run | keep).withColumns(
            {
                SLICE: when(is_boundary_run, -1).otherwise(col(SLICE)),
                "_opens": is_first_run,
            }
        )
        runs_df = _merge_adjacent_spans(
            partial_runs_df,
            slicing.group,
            level,
            max_gap,
            may_continue=col("_opens"),
            aggregates=[
                agg.of_parts(col(name), in_group).alias(name)
                for name, agg in measures.items()
            ],
        )
    return runs_df.filter(keep).drop(SLICE, "_run", "_closes")


def _merge_adjacent_spans(
    spans_df: DataFrame,
    group_cols: Sequence[str],
    level: str,
    max_gap: timedelta | None,
    may_continue: Column,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Merge consecutive spans that belong to the same run within each group."""
    window = Window.partitionBy(*group_cols).orderBy("start_time", "first_reading_id")
    gap = micros_between(lag("end_time").over(window), "start_time")
    within_max_gap = gap.isNotNull() if max_gap is None else gap <= to_micros(max_gap)
    is_same_run = (
        may_continue & within_max_gap & lag(level).over(window).eqNullSafe(col(level))
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spans_df.withColumns(
            {
                "_starts": when(is_same_run, False).otherwise(True),
                "_closes": lead("start_time").over(window).isNull(),
            }
        )
        .withColumn("_run", count_if("_starts").over(cumulative_window))
        .groupBy(*group_cols, "_run", level)
        .agg(
            F.max(when(col("_starts"), col("first_reading_id"))).alias(
                "first_reading_id"
            ),
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            bool_or("_closes").alias("_closes"),
            *aggregates,
        )
    )

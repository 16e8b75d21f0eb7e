"""Ordered per-key operations that stay parallel when a skewed key is too large for one task.

A window partitioned by device sends all rows of the busiest device to one task. ``Slicing``
range-partitions skewed keys into slices of roughly equal size, and leaves other keys unsplit.
Windows then run per slice. State needed from other slices, such as the previous row or a running
sum, comes from a summary table with one row per slice of a split key. Slices are capped at about
two million rows regardless of input size.

Boundaries are sampled and only affect load balancing: results are exact for any boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from enum import Enum
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    get,
    lit,
    reverse,
    row_number,
    sequence,
    sort_array,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import TimestampType

from sensorloom.operators.broadcasting import broadcast_if_small
from sensorloom.operators.cuts import RangeBoundaries
from sensorloom.operators.folds import Aggregator, in_group
from sensorloom.scratch import materialize
from sensorloom.session import get_shuffle_partitions

SLICE = "_slice"

# Overrides the number of rows per slice, otherwise derived from the input size and session config.
SLICE_ROWS_SETTING = "spark.sensorloom.sliceRows"

_MIN_SLICE_ROWS = 2**14
_MAX_SLICE_ROWS = 2**21
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 32


class WindowFrame(Enum):
    """The rows of a key that an aggregate covers, relative to the current row."""

    BEFORE = "before"
    THROUGH = "through"
    AFTER = "after"
    ALL = "all"

    def frame(self, partition_cols: Sequence[str], order: Sequence[str]) -> WindowSpec:
        window = Window.partitionBy(*partition_cols)
        if self is WindowFrame.ALL:
            return window
        # Spark recomputes shrinking frames per row, so AFTER uses a growing frame in reverse order.
        ordering = [
            desc(name) if self is WindowFrame.AFTER else asc(name) for name in order
        ]
        frame_end = Window.currentRow if self is WindowFrame.THROUGH else -1
        return window.orderBy(*ordering).rowsBetween(
            Window.unboundedPreceding, frame_end
        )


@dataclass(frozen=True)
class CrossSliceWindow:
    """Expressions for computing window columns across the slices of a key.

    ``local`` computes the columns within a slice. ``summary`` aggregates the slice's rows matching
    ``relevant``, after the ``helpers`` are added. ``carried`` derives each slice's incoming state
    from the key's summaries, and ``completed`` merges that state into the local columns.
    """

    local: dict[str, Column]
    summary: dict[str, Column]
    carried: dict[str, Column]
    completed: dict[str, Column]
    helpers: dict[str, Column] = field(default_factory=dict)
    relevant: Column = field(default_factory=lambda: lit(True))


@dataclass(frozen=True)
class Slicing:
    """A range partitioning of a table's skewed keys. Key and order columns must not be null."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: RangeBoundaries | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        num_slices: int | None = None,
    ) -> "Slicing":
        """Choose slice boundaries by counting and sampling ``rows``.

        This scans the key and order columns, so pass a table rather than an expensive plan; the
        boundaries apply to any DataFrame derived from it. Rows that tie in ``order`` share a slice.
        Increase ``num_slices`` when rows are expensive to process.
        """
        unsplit = cls(tuple(keys), tuple(order))
        row_count = rows.count()
        rows_per_slice = _get_rows_per_slice(rows, row_count, num_slices)
        if row_count <= rows_per_slice:
            return unsplit

        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        sample_df = rows.select(*keys, *order).sample(
            fraction=stride / rows_per_slice, seed=1
        )
        sample_df = sample_df.select(unsplit._position(rows).alias("cut"))
        rank = row_number().over(Window.partitionBy("cut._hash").orderBy("cut"))
        boundaries_df = sample_df.withColumn("rank", rank).filter(
            col("rank") % stride == 0
        )
        return cls(
            unsplit.keys, unsplit.order, RangeBoundaries(boundaries_df.select("cut"))
        )

    @property
    def group(self) -> list[str]:
        """The columns that identify a slice."""
        return [*self.keys, SLICE]

    @property
    def window(self) -> WindowSpec:
        """A window partitioned by slice and sorted by the order columns."""
        return Window.partitionBy(*self.group).orderBy(*self.order)

    def is_cut(self) -> Column:
        """Return whether a row's key is split into multiple slices. Requires ``assign`` first."""
        return col(SLICE) > 0

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the slice ID if missing: 0 for unsplit keys, otherwise increasing in sort order."""
        if SLICE in rows.columns:
            return rows
        if not self.cuts:
            return rows.withColumn(SLICE, lit(0))
        # This cast only makes the fields nullable; it avoids an implicit cast in every comparison.
        position = self._position(rows).cast(self.cuts.struct_type)
        indexed_df = self.cuts.count_passed(
            rows.withColumns({"_position": position, "_hash": self._hash()}),
            SLICE,
            lambda boundary: boundary <= col("_position"),
            beside="_hash",
        )
        # The generator blocks predicate pushdown. Otherwise Spark pushes slice filters through the
        # binary search, doubling the expression size at each step.
        slice_id = explode(array(zeroifnull(col(SLICE) + 1)))
        return indexed_df.withColumn(SLICE, slice_id).drop("_position", "_hash")

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by slice. Once cached, they are not reshuffled by ``attach``."""
        if not self.cuts:
            return rows.repartition(*self.keys)
        return self.assign(rows).repartition(*self.group)

    def attach(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to a lookup with one row per key, replicating that row to each slice."""
        if not self.cuts:
            return rows.join(lookup_df, list(self.keys), how)
        ranges_df = lookup_df.withColumn("_hash", self._hash())
        ranges_df = self.cuts.count_passed(
            ranges_df, "_first", lambda boundary: boundary["_hash"] < col("_hash")
        )
        ranges_df = self.cuts.count_passed(
            ranges_df, "_last", lambda boundary: boundary["_hash"] <= col("_hash")
        )
        first = col("_first") + 1
        last = col("_last") + 1
        slice_ids = when(first < last, sequence(first, last)).otherwise(array(lit(0)))
        replicated_df = ranges_df.select(
            *lookup_df.columns, explode(slice_ids).alias(SLICE)
        )
        return self.assign(rows).join(replicated_df, self.group, how).drop(SLICE)

    def scan(
        self, rows: DataFrame, **aggregations: tuple[Aggregator, WindowFrame]
    ) -> DataFrame:
        """Add one column per aggregation, equivalent to a window aggregate partitioned by key."""
        return self.add(rows, self.folded(**aggregations))

    def lag(self, rows: DataFrame, columns: Sequence[str], *names: str) -> DataFrame:
        """Add ``columns`` of the preceding rows as one struct per name, nearest row first."""
        return self.add(rows, self.neighbours(WindowFrame.BEFORE, columns, *names))

    def lead(self, rows: DataFrame, columns: Sequence[str], *names: str) -> DataFrame:
        """Add ``columns`` of the following rows as one struct per name, nearest row first."""
        return self.add(rows, self.neighbours(WindowFrame.AFTER, columns, *names))

    def add(self, rows: DataFrame, *specs: CrossSliceWindow) -> DataFrame:
        """Add the columns of several cross-slice windows, summarizing the slices in one pass."""

        def merge_exprs(attr: str) -> dict[str, Column]:
            return reduce(or_, (getattr(spec, attr) for spec in specs))

        rows = self.assign(rows)
        local_df = rows.withColumns(merge_exprs("local"))
        if not self.cuts:
            return local_df
        summary_filter = reduce(or_, (spec.relevant for spec in specs))
        summaries_df = self.summarise(
            rows.withColumns(merge_exprs("helpers")).filter(summary_filter),
            *(summary.alias(name) for name, summary in merge_exprs("summary").items()),
        )
        state_df = summaries_df.withColumns(merge_exprs("carried")).drop(
            *merge_exprs("summary")
        )
        result_df = self.hand_over(local_df, state_df).withColumns(
            merge_exprs("completed")
        )
        return result_df.drop(*merge_exprs("carried"))

    def folded(
        self, **aggregations: tuple[Aggregator, WindowFrame]
    ) -> CrossSliceWindow:
        """Build the cross-slice window for ``scan``."""
        spec = CrossSliceWindow({}, {}, {}, {})
        for name, (agg, frame) in aggregations.items():
            summary_window = (
                WindowFrame.BEFORE if frame is WindowFrame.THROUGH else frame
            ).frame(self.keys, [SLICE])
            merge = coalesce if frame is WindowFrame.ALL else agg.of_two
            state_col = f"_outside_{name}"
            spec.local[name] = agg.of_rows(
                _window_scope(frame.frame(self.group, self.order))
            )
            spec.summary[name] = agg.of_rows(in_group)
            spec.carried[state_col] = agg.of_parts(
                col(name), _window_scope(summary_window)
            )
            spec.completed[name] = merge(col(state_col), col(name))
        return spec

    def neighbours(
        self, direction: WindowFrame, columns: Sequence[str], *names: str
    ) -> CrossSliceWindow:
        """Build the cross-slice window for ``lag`` (``BEFORE``) or ``lead`` (``AFTER``)."""
        row, max_offset = struct(*columns), len(names)
        is_lead = direction is WindowFrame.AFTER
        offset_fn, row_sort, slice_sort = (
            (F.lead, asc, desc) if is_lead else (F.lag, desc, asc)
        )
        rank_col, edge_col, state_col = (
            f"_{prefix}_{names[0]}" for prefix in ("depth", "edge", "outside")
        )

        # A slice may have fewer than max_offset rows, so concatenate the boundary rows of up to
        # max_offset neighbouring slices, nearest first.
        boundary_window = Window.partitionBy(*self.group).orderBy(
            *map(row_sort, self.order)
        )
        is_boundary_row = col(rank_col) <= max_offset
        boundary_rows = collect_list(
            when(is_boundary_row, struct(rank_col, row.alias("row")))
        )
        summary_window = (
            Window.partitionBy(*self.keys)
            .orderBy(slice_sort(SLICE))
            .rowsBetween(-max_offset, -1)
        )
        num_local = sum(col(name).isNotNull().cast("int") for name in names)
        return CrossSliceWindow(
            local={
                name: offset_fn(row, i + 1).over(self.window)
                for i, name in enumerate(names)
            },
            summary={edge_col: sort_array(boundary_rows)["row"]},
            carried={
                state_col: flatten(reverse(collect_list(edge_col).over(summary_window)))
            },
            completed={
                n: coalesce(n, get(state_col, i - num_local))
                for i, n in enumerate(names)
            },
            helpers={rank_col: row_number().over(boundary_window)},
            relevant=is_boundary_row,
        )

    def summarise(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Return one row of aggregates for each slice of a split key."""
        return rows.filter(self.is_cut()).groupBy(*self.group).agg(*aggregates)

    def hand_over(self, rows: DataFrame, state_df: DataFrame) -> DataFrame:
        """Left join state with at most one row per slice of a split key; unmatched rows get nulls.

        ``state_df`` is materialized eagerly so that downstream steps do not recompute it.
        """
        return rows.join(broadcast_if_small(materialize(state_df)), self.group, "left")

    def _hash(self) -> Column:
        return xxhash64(*self.keys) if self.keys else lit(0).cast("bigint")

    def _position(self, rows: DataFrame) -> Column:
        """Build the sort key for boundary comparisons, with integer timestamps for lossless JSON."""
        types = {field.name: field.dataType for field in rows.schema}
        sort_exprs = [
            unix_micros(name) if isinstance(types[name], TimestampType) else col(name)
            for name in self.order
        ]
        sort_fields = (
            expr.alias(f"place{index}") for index, expr in enumerate(sort_exprs)
        )
        return struct(self._hash().alias("_hash"), *sort_fields)


def _window_scope(window: WindowSpec) -> Callable[[Column], Column]:
    return lambda aggregate: aggregate.over(window)


def _get_rows_per_slice(rows: DataFrame, row_count: int, num_slices: int | None) -> int:
    if override := rows.sparkSession.conf.get(SLICE_ROWS_SETTING, None):
        return max(int(override), 1)
    if num_slices:
        return min(row_count // num_slices + 1, _MAX_SLICE_ROWS)
    default_num_slices = (
        get_shuffle_partitions(rows.sparkSession) * _SLICES_PER_PARTITION
    )
    return min(max(row_count // default_num_slices, _MIN_SLICE_ROWS), _MAX_SLICE_ROWS)

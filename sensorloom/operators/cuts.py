"""Locate rows among sorted range boundaries using a binary search built from column expressions."""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    to_json,
    when,
    xxhash64,
)

from sensorloom.operators.broadcasting import fits_broadcast
from sensorloom.scratch import materialize
from sensorloom.session import get_shuffle_partitions

# Every task deserializes the plan, so cap the number of boundaries that are collected and inlined
# as literals. These pivots index into pages of boundaries, which stay in a DataFrame.
_MAX_PIVOTS = 2**9 - 1


class RangeBoundaries:
    """A search index over any number of range boundaries, read from the struct column ``cut``."""

    def __init__(self, boundaries_df: DataFrame):
        self.struct_type = boundaries_df.schema["cut"].dataType.simpleString()
        pivots_df = (
            boundaries_df.orderBy(xxhash64("cut")).limit(_MAX_PIVOTS).orderBy("cut")
        )
        self._guides = [
            pivot for (pivot,) in pivots_df.select(to_json("cut")).collect()
        ]
        self._pages, self._page_sizes = None, [len(self._guides)]
        if len(self._guides) == _MAX_PIVOTS:
            paged_df = self._search_guides(
                boundaries_df, "_number", lambda pivot: pivot < col("cut")
            )
            page = sort_array(collect_list("cut")).alias("_page")
            self._pages = materialize(paged_df.groupBy("_number").agg(page))
            sizes = dict(self._pages.select("_number", size("_page")).collect())
            self._page_sizes = [
                sizes.get(page_number, 0) for page_number in range(_MAX_PIVOTS + 1)
            ]
            self._is_small = fits_broadcast(self._pages)

    def __len__(self) -> int:
        return sum(self._page_sizes)

    def count_passed(
        self,
        df: DataFrame,
        output_col: str,
        predicate: Callable[[Column], Column],
        beside: str = "",
    ) -> DataFrame:
        """Add ``output_col``, the number of leading boundaries that satisfy ``predicate`` per row.

        If set, ``beside`` names a column of ``df`` that is also the first field of the boundaries.
        The count is then null for rows whose value in that column matches no boundary.
        """
        df = self._search_guides(df, output_col, predicate, beside)
        if self._pages is not None:
            df = self._with_pages(
                df.withColumns({"_number": col(output_col), output_col: lit(0)})
            )
            for level in reversed(range(max(self._page_sizes).bit_length())):
                midpoint = get("_page", (col(output_col) * 2 + 1) * 2**level - 1)
                df = _binary_search_step(df, output_col, midpoint, predicate, beside)
            page_offsets = from_json(
                lit(str([0, *accumulate(self._page_sizes)])), "array<int>"
            )
            df = df.withColumn(
                output_col, get(page_offsets, "_number") + col(output_col)
            )
        if beside:
            df = df.withColumn(output_col, when(col("_is_beside"), col(output_col)))
        return df.drop("_number", "_page", "_is_beside")

    def _search_guides(
        self,
        df: DataFrame,
        output_col: str,
        predicate: Callable[[Column], Column],
        beside: str = "",
    ) -> DataFrame:
        df = df.withColumns({output_col: lit(0), "_is_beside": lit(False)})
        for level in reversed(range(len(self._guides).bit_length())):
            midpoints_json = lit(
                f"[{','.join(self._guides[2**level - 1 :: 2 ** (level + 1)])}]"
            )
            midpoint = get(
                from_json(midpoints_json, f"array<{self.struct_type}>"), output_col
            )
            df = _binary_search_step(df, output_col, midpoint, predicate, beside)
        return df

    def _with_pages(self, df: DataFrame) -> DataFrame:
        if self._is_small:
            return df.join(broadcast(self._pages), "_number", "left")
        # The page count is capped, so salt the join key to spread the work across all tasks.
        num_salts = get_shuffle_partitions(df.sparkSession) // _MAX_PIVOTS + 1
        pages_df = self._pages.withColumn(
            "_copy", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        salted_df = df.withColumn("_copy", pmod(xxhash64(*df.columns), lit(num_salts)))
        return salted_df.join(pages_df, ["_number", "_copy"], "left").drop("_copy")


def _binary_search_step(
    df: DataFrame,
    output_col: str,
    midpoint: Column,
    predicate: Callable[[Column], Column],
    beside: str,
) -> DataFrame:
    """Apply one binary search step. A full search visits both boundaries adjacent to the row."""
    updates = {
        output_col: col(output_col) * 2 + when(predicate(midpoint), 1).otherwise(0)
    }
    if beside:
        updates["_is_beside"] = col("_is_beside") | midpoint[beside].eqNullSafe(
            col(beside)
        )
    return df.withColumns(updates)

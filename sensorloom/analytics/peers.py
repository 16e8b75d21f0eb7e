"""Compare sensors with their peers in the same room."""

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from sensorloom.functions.times import (
    DAY,
    MINUTE,
    QUARTER_HOUR,
    floor_time,
    period_number,
)
from sensorloom.functions.values import NORMAL_BOUNDS, Bounds, clamp
from sensorloom.operators.folds import (
    between_group_comoment,
    max_aggregator,
    sum_aggregator,
)
from sensorloom.operators.ranks import midpoint
from sensorloom.operators.slicing import WindowFrame, Slicing
from sensorloom.scratch import materialize

ROOM_KEY = ("location", "sensor_type")
ROOM_WINDOW_KEY = (*ROOM_KEY, "window_start")

_PAIR_KEY = (*ROOM_KEY, "device_a", "device_b")
_PAIR_MOMENTS = (
    "mean_a",
    "mean_b",
    "aa",
    "bb",
    "ab",
    "min_a",
    "max_a",
    "min_b",
    "max_b",
)
_PAIR_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in _PAIR_KEY),
        "n bigint",
        *(f"{name} double" for name in _PAIR_MOMENTS),
    ]
)

# Number of per-minute means a task compares with the other block of its tile in one batch.
_MEANS_PER_BATCH = 2**13

_RANK_AND_SIZE = {"rank": WindowFrame.THROUGH, "size": WindowFrame.ALL}


def compute_device_means(
    readings: DataFrame, window_size: timedelta, bounds: Bounds = NORMAL_BOUNDS
) -> DataFrame:
    """Average each device's in-bounds values as ``device_avg`` per location, sensor type and window."""
    return (
        readings.filter(bounds.contain() & col("location").isNotNull())
        .groupBy(
            *ROOM_KEY,
            floor_time("reading_time", window_size).alias("window_start"),
            "device_id",
        )
        .agg(avg("value").alias("device_avg"))
    )


def _with_rank_and_size(slicing: Slicing, df: DataFrame) -> DataFrame:
    return slicing.scan(
        df,
        **{
            name: (sum_aggregator(lit(1)), frame)
            for name, frame in _RANK_AND_SIZE.items()
        },
    )


def compare_with_peers(
    readings: DataFrame, window_size: timedelta = QUARTER_HOUR, min_peers: int = 2
) -> DataFrame:
    """Return each device's mean per window with the exact median of the other devices in its room.

    Every leave-one-out median can be derived from the three middle values of the whole room.
    """
    means = materialize(compute_device_means(readings, window_size))
    slicing = Slicing.of(means, ROOM_WINDOW_KEY, ["device_avg", "device_id"])
    ranked = _with_rank_and_size(slicing, means).filter(col("size") > min_peers)

    rank_offset = col("rank") - floor(col("size") / 2)
    middle_value_aggs = {
        f"middle{step}": (
            max_aggregator(when(rank_offset == step, col("device_avg"))),
            WindowFrame.ALL,
        )
        for step in range(3)
    }
    lower = when(rank_offset > 0, col("middle0")).otherwise(col("middle1"))
    upper = when(rank_offset > 1, col("middle1")).otherwise(col("middle2"))
    peer_median = when(col("size") % 2 == 0, lower).otherwise(midpoint(lower, upper))
    return slicing.scan(ranked, **middle_value_aggs).select(
        *ROOM_WINDOW_KEY,
        "device_id",
        "device_avg",
        peer_median.alias("peer_median"),
        (col("size") - 1).alias("peer_count"),
    )


def compute_room_correlations(
    readings: DataFrame,
    min_minutes: int = 5,
    min_value_range: float = 1e-6,
    block_size: int = 256,
) -> DataFrame:
    """Compute the pairwise Pearson correlation of per-minute means for devices in the same room.

    To avoid a self-join on readings, each device's day is collected into one row, a room's devices
    are split into blocks, and each tile (a pair of blocks) is reduced to co-moments independently.
    A task therefore holds at most two blocks of 1440 minutes, regardless of the room's device count.
    Devices with fewer than ``min_minutes`` minutes of data are filtered out first.
    """
    room_day_key = (*ROOM_KEY, "day")
    point = struct(period_number("window_start", MINUTE).alias("minute"), "device_avg")
    total_minutes = F.sum(size("points")).over(
        Window.partitionBy(*ROOM_KEY, "device_id")
    )
    device_days = materialize(
        compute_device_means(readings, MINUTE)
        .groupBy(
            *ROOM_KEY, period_number("window_start", DAY).alias("day"), "device_id"
        )
        .agg(collect_list(point).alias("points"))
        .withColumn("all_minutes", total_minutes)
        .filter(col("all_minutes") >= min_minutes)
        .select(*room_day_key, "device_id", "points.minute", "points.device_avg")
    )
    block, last_block = (floor((col(name) - 1) / block_size) for name in _RANK_AND_SIZE)
    tiles = (
        _with_rank_and_size(
            Slicing.of(device_days, room_day_key, ["device_id"]), device_days
        )
        .filter(col("size") > 1)
        .withColumns({"block": block, "other": explode(sequence(lit(0), last_block))})
        .withColumns(
            {"block_a": least("block", "other"), "block_b": greatest("block", "other")}
        )
        .groupBy(*room_day_key, "block_a", "block_b")
    )

    def merge_comoments(within_group: str, x: str, y: str) -> Column:
        return F.sum(within_group) + between_group_comoment(col("n"), col(x), col(y))

    both_vary = (
        least(*(F.max(f"max_{side}") - F.min(f"min_{side}") for side in "ab"))
        >= min_value_range
    )
    denominator = sqrt(
        merge_comoments("aa", "mean_a", "mean_a")
        * merge_comoments("bb", "mean_b", "mean_b")
    )
    pearson = try_divide(merge_comoments("ab", "mean_a", "mean_b"), denominator)
    correlation = when(both_vary, clamp(pearson, -1.0, 1.0))
    return (
        tiles.applyInArrow(_compute_tile_moments, _PAIR_SCHEMA)
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("n").alias("shared_minutes"), correlation.alias("correlation"))
        .filter(col("shared_minutes") >= min_minutes)
    )


def _compute_tile_moments(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
    """Compute co-moments over the shared minutes of each overlapping device pair in the tile.

    A pair may produce several rows, each covering a disjoint set of minutes.
    """
    location, sensor_type, _, block_a, block_b = key
    blocks = tile["block"].to_numpy()
    ranks = tile["rank"].to_numpy()
    minutes = tile["minute"].combine_chunks()
    row_indices = minutes.value_parent_indices().to_numpy()
    _, col_indices = np.unique(minutes.flatten().to_numpy(), return_inverse=True)
    values = tile["device_avg"].combine_chunks().flatten().to_numpy()
    means = np.full((len(tile), col_indices.max() + 1), np.nan)
    means[row_indices, col_indices] = values
    block_b_mask = ~np.isnan(means) & (blocks == block_b.as_py())[:, None]

    tables = []
    block_a_indices = np.flatnonzero(blocks[row_indices] == block_a.as_py())
    for batch in np.split(
        block_a_indices, range(_MEANS_PER_BATCH, len(block_a_indices), _MEANS_PER_BATCH)
    ):
        pair_mask = block_b_mask[:, col_indices[batch]] & (
            ranks[:, None] > ranks[row_indices[batch]]
        )
        rows_b, batch_positions = np.nonzero(pair_mask)
        value_indices = batch[batch_positions]
        rows_a = row_indices[value_indices]
        starts = np.flatnonzero(np.diff(rows_b * len(tile) + rows_a, prepend=-1))
        key_columns = (
            pa.repeat(location, len(starts)),
            pa.repeat(sensor_type, len(starts)),
            tile["device_id"].take(rows_a[starts]),
            tile["device_id"].take(rows_b[starts]),
        )
        moments = _compute_run_moments(
            values[value_indices], means[rows_b, col_indices[value_indices]], starts
        )
        tables.append(
            pa.table([*key_columns, *moments], [*_PAIR_KEY, "n", *_PAIR_MOMENTS])
        )
    return pa.concat_tables(tables)


def _compute_run_moments(
    x: np.ndarray, y: np.ndarray, starts: np.ndarray
) -> list[np.ndarray]:
    """Return the size and ``_PAIR_MOMENTS`` of each run of ``x`` and ``y``, split at ``starts``."""
    sizes = np.diff(starts, append=len(x))
    mean_x, mean_y = (np.add.reduceat(values, starts) / sizes for values in (x, y))
    dx = x - np.repeat(mean_x, sizes)
    dy = y - np.repeat(mean_y, sizes)
    comoments = [
        np.add.reduceat(product, starts) for product in (dx * dx, dy * dy, dx * dy)
    ]
    extrema = [
        ufunc.reduceat(values, starts)
        for values in (x, y)
        for ufunc in (np.minimum, np.maximum)
    ]
    return [sizes, mean_x, mean_y, *comoments, *extrema]

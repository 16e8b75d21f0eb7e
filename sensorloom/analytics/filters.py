"""Recursive per-series filters (EWMA, CUSUM) using window functions instead of row-by-row loops."""

import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    get,
    lag,
    lead,
    least,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from sensorloom.functions.values import NORMAL_BOUNDS, Bounds
from sensorloom.operators.folds import (
    max_aggregator,
    min_aggregator,
    moments_aggregator,
    sample_stddev,
)
from sensorloom.operators.slicing import SLICE, WindowFrame, Slicing
from sensorloom.schemas import SERIES, TIME_ORDER

# Terms with a smaller weight are lost to double-precision rounding.
_NEGLIGIBLE_WEIGHT = 2.0**-70
_SCAN_FAN_IN = 4

_DIRECTIONS = {"up": 1, "down": -1}


def compute_ewma(
    readings: DataFrame, alpha: float = 0.2, bounds: Bounds = NORMAL_BOUNDS
) -> DataFrame:
    """Compute the exponentially weighted moving average of each series' in-range readings.

    The residual (average minus value) follows residual = decay * (previous residual - change).
    Computing the average from the residual keeps a constant series exactly constant.
    """
    if not 0 < alpha < 1:
        raise ValueError("the weight of a new reading must lie between 0 and 1")
    decay = 1 - alpha
    lookback = math.ceil(math.log(_NEGLIGIBLE_WEIGHT, decay))
    slicing = Slicing.of(readings, SERIES, TIME_ORDER)
    sliced = slicing.assign(readings.filter(bounds.contain()))
    decrease = coalesce(lag("value").over(slicing.window), "value") - col("value")

    if slicing.cuts:
        # Seed each slice with the average at the end of the preceding slices.
        sliced = slicing.hand_over(
            sliced, _compute_initial_averages(sliced, slicing, decay, lookback)
        )
        decrease = coalesce(
            lag("value").over(slicing.window), "entering", "value"
        ) - col("value")
    residuals = _compute_decayed_sum(
        sliced.withColumn("term", decrease * decay), slicing.window, decay, lookback
    )
    smoothed = (col("value") + col("term")).alias("smoothed_value")
    return residuals.select("reading_id", *SERIES, "reading_time", "value", smoothed)


def _compute_decayed_sum(
    df: DataFrame, window: WindowSpec, decay: float, lookback: int
) -> DataFrame:
    """Compute a decayed prefix sum of ``term``. Each pass multiplies the span by the fan-in."""
    span = 1
    while span < lookback:
        offsets = range(span, span * _SCAN_FAN_IN, span)
        lagged = (
            lag("term", offset, 0.0).over(window) * decay**offset for offset in offsets
        )
        df = df.withColumn("term", sum(lagged, col("term")))
        span *= _SCAN_FAN_IN
    return df


def _compute_initial_averages(
    df: DataFrame, slicing: Slicing, decay: float, lookback: int
) -> DataFrame:
    """Compute the EWMA just before each slice of a split series (null for the first slice)."""
    newest_first = Window.partitionBy(*slicing.group).orderBy(*map(desc, slicing.order))
    tail_rows = (
        df.filter(slicing.is_cut())
        .withColumn("age", row_number().over(newest_first))
        .filter(col("age") <= lookback)
    )
    tail_values = sort_array(collect_list(struct("age", "value")), asc=False)["value"]
    slice_window = Window.partitionBy(*slicing.keys).orderBy(SLICE)
    # Position is a running count of tail readings, so the range frame includes just enough slices
    # to cover the lookback.
    position = F.sum(size("tail")).over(
        WindowFrame.THROUGH.frame(slicing.keys, [SLICE])
    )
    lookback_window = (
        Window.partitionBy(*slicing.keys).orderBy("position").rangeBetween(-lookback, 0)
    )
    final_average = aggregate(
        "history",
        get("history", 0),
        lambda average, value: value + (average - value) * decay,
    )
    return (
        slicing.summarise(tail_rows, tail_values.alias("tail"))
        .withColumn("position", position)
        .withColumn("history", flatten(collect_list("tail").over(lookback_window)))
        .select(*slicing.group, lag(final_average).over(slice_window).alias("entering"))
    )


def cusum_alarms(
    readings: DataFrame,
    slack: float = 0.5,
    limit: float = 5.0,
    bounds: Bounds = NORMAL_BOUNDS,
) -> DataFrame:
    """Return readings where the two-sided CUSUM of z-scores (Page, 1954) crosses above ``limit``.

    A cumulative sum clamped at zero equals the unclamped running sum minus its running minimum,
    so two window functions replace the recursion.
    """
    slicing = Slicing.of(readings, SERIES, TIME_ORDER)
    with_stats = slicing.scan(
        readings.filter(bounds.contain()),
        series=(moments_aggregator("value"), WindowFrame.ALL),
        lowest=(min_aggregator("value"), WindowFrame.ALL),
        highest=(max_aggregator("value"), WindowFrame.ALL),
    ).filter(col("lowest") < col("highest"))
    z = try_divide(col("value") - col("series.mean"), sample_stddev(col("series")))

    running_window = WindowFrame.THROUGH.frame(slicing.group, slicing.order)
    running_sums = with_stats.withColumns(
        {
            f"{name}_walk": F.sum(z * sign - slack).over(running_window)
            for name, sign in _DIRECTIONS.items()
        }
    )
    if slicing.cuts:
        running_sums = slicing.hand_over(
            running_sums, _compute_initial_cusums(running_sums, slicing)
        )
    initial_cusums = {
        name: coalesce(f"{name}_entering", lit(0.0)) if slicing.cuts else lit(0.0)
        for name in _DIRECTIONS
    }
    cusums = running_sums.withColumns(
        {
            name: col(f"{name}_walk")
            - least(F.min(f"{name}_walk").over(running_window), -start)
            for name, start in initial_cusums.items()
        }
    )
    crossings = [
        when(
            (col(name) > limit)
            & (coalesce(lag(name).over(slicing.window), start) <= limit),
            struct(lit(name).alias("direction"), col(name).alias("cumulative_sum")),
        )
        for name, start in initial_cusums.items()
    ]
    return (
        cusums.withColumn("crossing", coalesce(*crossings))
        .filter(col("crossing").isNotNull())
        .select("reading_id", *SERIES, "reading_time", "crossing.*")
    )


def _compute_initial_cusums(running_sums: DataFrame, slicing: Slicing) -> DataFrame:
    """Compute the upper and lower CUSUM just before each slice of a split series."""
    # Apply the same running-minimum identity across slices. The running sums are unbounded, so use
    # decimals to avoid losing precision when subtracting them.
    decimal_type = "decimal(27, 12)"
    is_last = lead(SLICE).over(slicing.window).isNull()
    summaries = slicing.summarise(
        running_sums.withColumn("is_last", is_last),
        *(
            max_by(f"{name}_walk", "is_last").cast(decimal_type).alias(f"{name}_end")
            for name in _DIRECTIONS
        ),
        *(
            F.min(f"{name}_walk").cast(decimal_type).alias(f"{name}_low")
            for name in _DIRECTIONS
        ),
    )
    preceding_window = WindowFrame.BEFORE.frame(slicing.keys, [SLICE])
    slice_starts = summaries.withColumns(
        {
            f"{name}_start": coalesce(
                F.sum(f"{name}_end").over(preceding_window), lit(0)
            ).cast(decimal_type)
            for name in _DIRECTIONS
        }
    )
    initial_cusums = []
    for name in _DIRECTIONS:
        start = col(f"{name}_start")
        running_min = least(
            F.min(start + col(f"{name}_low")).over(preceding_window), lit(0)
        )
        initial_cusums.append(
            (start - running_min).cast("double").alias(f"{name}_entering")
        )
    return slice_starts.select(*slicing.group, *initial_cusums)

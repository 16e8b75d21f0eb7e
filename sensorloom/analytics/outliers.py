"""Detect outliers, jumps, stuck values and drift relative to each sensor's own history."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    date_add,
    explode,
    floor,
    get,
    isnan,
    lit,
    struct,
    try_divide,
    when,
)

from sensorloom.functions.times import (
    MINUTE,
    to_micros,
    micros_between,
    micros_into_period,
    period_number,
    seconds_between,
    utc_date,
)
from sensorloom.functions.values import NORMAL_BOUNDS, Bounds, is_finite
from sensorloom.operators.folds import moments_aggregator, sample_stddev, sum_aggregator
from sensorloom.operators.lookup import join_lookup
from sensorloom.operators.ranks import FREQUENCY, histogram, median, with_ranks
from sensorloom.operators.runs import find_runs
from sensorloom.operators.slicing import SLICE, WindowFrame, Slicing
from sensorloom.schemas import SERIES, TIME_ORDER
from sensorloom.scratch import materialize
from sensorloom.session import SHUFFLE_PARTITIONS

OUTLIER_COLUMNS = ("reading_id", *SERIES, "reading_time", "value")

# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_PER_STDDEV = 0.6745

# Each reading has three roles: it is scored, and it contributes to the baselines in its own time
# block and in the next.
_JUDGED, _IN_OWN_BLOCK, _IN_NEXT_BLOCK = _ROLES = range(3)
_ROLE_FLAGS = ("is_judged", "is_in_own_block", "is_in_next_block")

# Blocks in a time bucket (the "stretch" column) share a task unless sliced, so only readings in the
# last block are shuffled twice. Larger buckets would save little more and increase task skew.
_BLOCKS_PER_TIME_BUCKET = 4


def find_rolling_outliers(
    readings: DataFrame,
    lookback: timedelta = 10 * MINUTE,
    z_threshold: float = 3.000001,
    min_count: int = 10,
    min_stddev: float = 0.001,
    bounds: Bounds = NORMAL_BOUNDS,
) -> DataFrame:
    """Find in-bounds readings whose absolute rolling z-score per series exceeds ``z_threshold``.

    A sliding window frame would rescan the whole baseline for every reading. Instead, time is split
    into blocks of length ``lookback``. A reading's baseline combines its own block up to its offset
    with the previous block from that offset onward. Both are running aggregates, so the cost per
    reading does not depend on how dense a series is.
    """
    in_bounds = readings.filter(bounds.contain()).select(*OUTLIER_COLUMNS)
    role = col("role")
    keys = (*SERIES, "stretch", "block")
    order_by = ("offset", "role", "reading_id")
    exploded_roles = explode(lit(list(_ROLES)))
    slicing = Slicing.of(_entries(in_bounds, exploded_roles, lookback), keys, order_by)
    entries = (
        _entries(
            _replicate_to_slices(in_bounds, slicing, lookback), exploded_roles, lookback
        )
        .filter(get(array(*_ROLE_FLAGS), role))
        .drop(*_ROLE_FLAGS)
    )
    current_agg = moments_aggregator(when(role == _IN_OWN_BLOCK, col("value")))
    previous_agg = moments_aggregator(when(role == _IN_NEXT_BLOCK, col("value")))
    scanned = slicing.scan(
        entries,
        recent=(current_agg, WindowFrame.BEFORE),
        older=(previous_agg, WindowFrame.AFTER),
    )
    baselines = scanned.filter(role == _JUDGED).withColumn(
        "baseline", current_agg.of_two(col("older"), col("recent"))
    )
    deviation = col("value") - col("baseline_avg")
    return (
        baselines.select(
            *OUTLIER_COLUMNS,
            col("baseline.n").alias("baseline_count"),
            col("baseline.mean").alias("baseline_avg"),
            sample_stddev(col("baseline")).alias("baseline_stddev"),
        )
        .withColumn("z_score", try_divide(deviation, "baseline_stddev"))
        .filter(
            (col("baseline_count") >= min_count)
            & (col("baseline_stddev") > min_stddev)
            & (F.abs("z_score") > z_threshold)
        )
    )


def _entries(readings: DataFrame, role: Column, lookback: timedelta) -> DataFrame:
    """Add ``role``, ``block`` and ``offset``, plus the ``stretch`` time bucket if it is missing."""
    block = period_number("reading_time", lookback) + (
        col("role") == _IN_NEXT_BLOCK
    ).cast("int")
    block_columns = {
        "block": block,
        "offset": micros_into_period("reading_time", lookback),
    }
    if "stretch" not in readings.columns:
        block_columns["stretch"] = floor(block / _BLOCKS_PER_TIME_BUCKET)
    return readings.withColumn("role", role).withColumns(block_columns)


def _replicate_to_slices(
    readings: DataFrame, slicing: Slicing, lookback: timedelta
) -> DataFrame:
    """Shuffle one copy of a reading to each time bucket and slice that needs it, with role flags."""
    targets = [f"target{role}" for role in _ROLES]
    for role, target in zip(_ROLES, targets):
        assigned = slicing.assign(_entries(readings, lit(role), lookback))
        readings = assigned.select(
            *readings.columns, struct("stretch", SLICE).alias(target)
        )
    replicated = readings.withColumn("target", explode(array_distinct(array(*targets))))
    flags = {
        flag: col(target) == col("target") for flag, target in zip(_ROLE_FLAGS, targets)
    }
    replicated = replicated.withColumns(flags).select(
        *OUTLIER_COLUMNS, "target.*", *flags
    )
    # Rows are exploded after the shuffle, so AQE must not coalesce partitions by size. Time buckets
    # distribute less evenly than blocks would, so double the partition count to compensate.
    num_partitions = 2 * int(readings.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return replicated.repartition(num_partitions, *SERIES, "stretch", SLICE)


def find_mad_outliers(readings: DataFrame, score_threshold: float = 3.5) -> DataFrame:
    """Find readings far from their series' median using the Iglewicz-Hoaglin modified z-score.

    The median and MAD are both exact, and are computed from value counts rather than raw rows.
    """
    finite = readings.filter(is_finite()).select(*OUTLIER_COLUMNS)
    value_counts = histogram(finite, SERIES, "value")
    ranked = with_ranks(value_counts, SERIES, "value")
    medians = ranked.groupBy(*SERIES).agg(median("value").alias("median_value"))
    abs_deviations = materialize(
        Slicing.of(value_counts, SERIES, ["value"])
        .attach(value_counts, medians)
        .select(
            *SERIES,
            "median_value",
            FREQUENCY,
            F.abs(col("value") - col("median_value")).alias("distance"),
        )
    )
    mad_stats = (
        with_ranks(abs_deviations, SERIES, "distance")
        .groupBy(*SERIES, "median_value")
        .agg(median("distance").alias("mad"))
        .filter(col("mad") > 0)
    )
    score = try_divide(_MAD_PER_STDDEV * (col("value") - col("median_value")), "mad")
    return (
        join_lookup(finite, mad_stats, SERIES, ["reading_id"])
        .select(*OUTLIER_COLUMNS, "median_value", "mad", score.alias("robust_score"))
        .filter((F.abs("robust_score") > score_threshold) & ~isnan("robust_score"))
    )


def find_value_jumps(
    readings: DataFrame, min_change: float = 10, max_gap: timedelta = MINUTE
) -> DataFrame:
    """Find changes above ``min_change`` between consecutive readings at most ``max_gap`` apart."""
    lagged = Slicing.of(readings, SERIES, TIME_ORDER).lag(
        readings.filter(is_finite()), ["reading_time", "value"], "previous"
    )
    change = col("value") - col("previous.value")
    gap = seconds_between("previous.reading_time", "reading_time")
    return lagged.filter(
        (F.abs(change) > min_change) & (gap <= max_gap.total_seconds())
    ).select(
        *OUTLIER_COLUMNS,
        col("previous.value").alias("previous_value"),
        change.alias("value_change"),
        gap.alias("gap_seconds"),
        try_divide(change, gap).alias("change_per_second"),
    )


def find_stuck_periods(
    readings: DataFrame,
    min_readings: int = 5,
    min_duration: timedelta = MINUTE,
    max_gap: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Find periods in which a series repeated exactly the same value."""
    meets_min_duration = micros_between("start_time", "end_time") >= to_micros(
        min_duration
    )
    runs = find_runs(
        readings.filter(is_finite()),
        Slicing.of(readings, SERIES, TIME_ORDER),
        level="value",
        max_gap=max_gap,
        keep=(col("reading_count") >= min_readings) & meets_min_duration,
    )
    return runs.select(
        "first_reading_id",
        *SERIES,
        col("value").alias("stuck_value"),
        "start_time",
        "end_time",
        "reading_count",
    )


def compute_daily_drift(readings: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive days of each series."""
    keys = (*SERIES, "reading_date")
    with_date = readings.filter(is_finite()).withColumn(
        "reading_date", utc_date("reading_time")
    )
    # Each value is used twice: for its own day and as the baseline for the next day.
    entries = (
        histogram(with_date, keys, "value")
        .withColumn("age", explode(array(lit(0), lit(1))))
        .withColumn("reading_date", date_add("reading_date", "age"))
    )
    slicing = Slicing.of(entries, keys, ["value"])
    counts = (
        slicing.assign(slicing.arrange(entries))
        .groupBy(*slicing.group, "value")
        .agg(
            F.sum((1 - col("age")) * col(FREQUENCY)).alias("today"),
            F.sum(col("age") * col(FREQUENCY)).alias("before"),
        )
    )
    cumulative_counts = slicing.scan(
        counts,
        today_up_to=(sum_aggregator("today"), WindowFrame.THROUGH),
        before_up_to=(sum_aggregator("before"), WindowFrame.THROUGH),
        reading_count=(sum_aggregator("today"), WindowFrame.ALL),
        previous_count=(sum_aggregator("before"), WindowFrame.ALL),
    )
    current_cdf = try_divide("today_up_to", "reading_count")
    distance = F.abs(current_cdf - try_divide("before_up_to", "previous_count"))
    return (
        cumulative_counts.filter(
            (col("reading_count") > 0) & (col("previous_count") > 0)
        )
        .groupBy(*keys, "reading_count", "previous_count")
        .agg(F.max(distance).alias("drift"))
    )

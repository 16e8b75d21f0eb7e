"""Day-ahead forecasts of hourly means based on each series' daily seasonality.

A forecast is the sum of the series' level, the hour-of-day effect of its sensor type, and a
series-specific deviation from that effect. Effects are smoothed with a circular kernel and shrunk
towards zero where data is sparse, so a sensor that rarely reports falls back on the fleet pattern.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    exp,
    explode,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from sensorloom.analytics.aggregates import current_aggregates
from sensorloom.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    as_utc,
    timestamp_literal,
    period_number,
    period_start,
)
from sensorloom.functions.values import NORMAL_BOUNDS, Bounds, clamp, weighted_average
from sensorloom.operators.lookup import join_lookup
from sensorloom.schemas import SERIES
from sensorloom.scratch import materialize

_HOURS_PER_DAY = DAY // HOUR
_KERNEL_WIDTH_HOURS = 2.0
_SHRINKAGE_HOURS = 1.0


def forecast_day(
    aggregate_versions: DataFrame, start: datetime, bounds: Bounds = NORMAL_BOUNDS
) -> DataFrame:
    """Forecast the 24 hours from ``start`` using earlier data, including actuals where available."""
    start = as_utc(start)
    first_hour, remainder = divmod(start - EPOCH, HOUR)
    if remainder:
        raise ValueError("a forecast starts on a whole hour")

    is_normal = (
        bounds.contain("min_value")
        & bounds.contain("max_value")
        & bounds.contain("avg_value")
    )
    hourly_stats = (
        current_aggregates(
            aggregate_versions.filter(
                col("event_time") < timestamp_literal(start + DAY)
            )
        )
        .filter(is_normal & (col("reading_count") > 0))
        .groupBy(
            *SERIES, (period_number("event_time", HOUR) - first_hour).alias("hour")
        )
        .agg(
            weighted_average().alias("mean"),
            F.sum("reading_count").alias("readings"),
            count("*").alias("rows"),
        )
    )
    slots = _build_hourly_slots(hourly_stats)

    # Every window partition below holds the 24 hourly slots of one series or one sensor type.
    series_window = Window.partitionBy(*SERIES)
    slots = slots.withColumns(
        {
            "training_rows": F.sum("rows").over(series_window),
            "training_avg": try_divide(
                F.sum("total").over(series_window),
                F.sum("readings").over(series_window),
            ),
            "level": try_divide(
                F.sum("means").over(series_window), F.sum("days").over(series_window)
            ),
        }
    )
    slots = materialize(slots.filter(col("training_rows") > 0))
    type_slots = slots.groupBy("sensor_type", "slot").agg(
        F.sum(col("means") - col("level") * col("days")).alias("residual"),
        F.sum("days").alias("days"),
    )
    type_patterns = _add_hourly_effect(type_slots, ["sensor_type"], "type_pattern")
    join_keys = ("sensor_type", "slot")
    type_patterns = type_patterns.select(*join_keys, "type_pattern")
    slots = join_lookup(slots, type_patterns, join_keys, ["device_id"])

    # Refit the level on deseasonalized values; otherwise a night-only series would be biased low.
    deseasonalized = col("means") - col("type_pattern") * col("days")
    slots = slots.withColumn(
        "level",
        F.sum(deseasonalized).over(series_window) / F.sum("days").over(series_window),
    )
    slots = slots.withColumn("residual", deseasonalized - col("level") * col("days"))
    forecast = col("level") + col("type_pattern") + col("own_pattern")
    return _add_hourly_effect(slots, SERIES, "own_pattern").select(
        *SERIES,
        period_start(col("slot") + first_hour, HOUR).alias("hour_start"),
        "training_rows",
        "training_avg",
        "actual_avg",
        F.round(clamp(forecast, bounds.low, bounds.high), 6).alias("forecast_avg"),
    )


def _build_hourly_slots(hourly_stats: DataFrame) -> DataFrame:
    """Return 24 rows per series, one per hour of day, with historical sums and the actual mean."""

    def sum_history(column):
        return F.sum(when(col("hour") < 0, column))

    slot_stats = struct(
        sum_history(lit(1)).alias("days"),
        sum_history(col("mean")).alias("means"),
        sum_history(col("mean") * col("readings")).alias("total"),
        sum_history(col("readings")).alias("readings"),
        sum_history(col("rows")).alias("rows"),
        F.max(when(col("hour") >= 0, col("mean"))).alias("actual_avg"),
    )
    return (
        hourly_stats.groupBy(
            *SERIES, pmod("hour", lit(_HOURS_PER_DAY)).cast("int").alias("slot")
        )
        .agg(slot_stats.alias("sums"))
        .groupBy(*SERIES)
        .agg(map_from_entries(collect_list(struct("slot", "sums"))).alias("seen"))
        .withColumn("slot", explode(sequence(lit(0), lit(_HOURS_PER_DAY - 1))))
        .withColumn("sums", try_element_at("seen", "slot"))
        .select(*SERIES, "slot", "sums.*")
    )


def _add_hourly_effect(
    slots: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the kernel-smoothed mean ``residual`` per day, with shrinkage, for each key's 24 slots."""
    observed_slot = when(col("days") > 0, struct("slot", "residual", "days"))
    with_neighbours = slots.withColumn(
        "around", collect_list(observed_slot).over(Window.partitionBy(*keys))
    )

    def accumulate(acc, neighbour):
        hour_offset = (
            pmod(
                neighbour["slot"] - col("slot") + _HOURS_PER_DAY // 2,
                lit(_HOURS_PER_DAY),
            )
            - _HOURS_PER_DAY // 2
        )
        weight = exp(hour_offset * hour_offset / (-2 * _KERNEL_WIDTH_HOURS**2))
        return array(
            acc[0] + weight * neighbour["residual"], acc[1] + weight * neighbour["days"]
        )

    prior = array(lit(0.0), lit(_SHRINKAGE_HOURS))
    effect = aggregate("around", prior, accumulate, lambda acc: acc[0] / acc[1])
    return with_neighbours.withColumn(output_col, effect).drop("around")

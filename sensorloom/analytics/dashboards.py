"""Dashboard queries: recent records, drill-downs, summaries and chart data."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    get,
    grouping_id,
    isnan,
    least,
    lit,
    max_by,
    percentile_approx,
    struct,
    try_divide,
    unix_micros,
    when,
)

from sensorloom.analytics.aggregates import current_aggregates
from sensorloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    QUARTER_HOUR,
    floor_time,
    timestamp_literal,
    micros_into_period,
    period_number,
    utc_date,
)
from sensorloom.functions.values import (
    NORMAL_BOUNDS,
    STATISTIC_COLUMNS,
    Bounds,
    channel_average,
    is_finite,
    merged_statistics,
    sum_or_zero,
    value_statistics,
    weighted_average,
)
from sensorloom.operators.top import get_latest_n
from sensorloom.schemas import SERIES

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def get_recent_aggregates(
    versions: DataFrame, limit: int = 10, version: str = "insert_seq"
) -> DataFrame:
    """Return the most recent aggregate rows as stored, including superseded versions."""
    return get_latest_n(versions, "event_time", [*SERIES, desc(version)], limit)


def get_recent_anomalies(anomalies: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recent anomalies. Duplicate rows each count toward ``limit``."""
    tiebreakers = [
        *SERIES,
        "sensor_value",
        "threshold_min",
        "threshold_max",
        "anomaly_reason",
    ]
    return get_latest_n(anomalies, "anomaly_time", tiebreakers, limit)


def get_series_history(
    versions: DataFrame,
    readings: DataFrame,
    device_id: str,
    sensor_type: str,
    start: datetime,
    end: datetime,
    cutoff: datetime,
) -> DataFrame:
    """Return minute statistics for one series in ``[start, end)``.

    Uses stored aggregates before ``cutoff`` and raw readings from then on.
    """

    def group_by_minute(df: DataFrame, time_col: str, predicate: Column):
        in_series = (col("device_id") == device_id) & (
            col("sensor_type") == sensor_type
        )
        in_range = (col(time_col) >= timestamp_literal(start)) & (
            col(time_col) < timestamp_literal(end)
        )
        filtered = df.filter(in_series & in_range & predicate)
        return filtered.groupBy(floor_time(time_col, MINUTE).alias("minute_start"))

    stored = group_by_minute(
        versions, "event_time", col("event_time") < timestamp_literal(cutoff)
    ).agg(
        *(max_by(name, "insert_seq").alias(name) for name in STATISTIC_COLUMNS),
        lit("stored").alias("origin"),
    )
    raw = group_by_minute(
        readings, "reading_time", col("reading_time") >= timestamp_literal(cutoff)
    ).agg(*value_statistics(), lit("raw").alias("origin"))
    return stored.unionByName(raw)


def summarize_fleet(versions: DataFrame) -> DataFrame:
    """Summarize devices and values by day and sensor type, with subtotals and a grand total."""
    has_finite_stats = (
        is_finite("min_value") & is_finite("max_value") & is_finite("avg_value")
    )
    daily_stats = (
        current_aggregates(versions)
        .filter(has_finite_stats)
        .groupBy(utc_date("event_time").alias("event_date"), *SERIES)
        .agg(
            *merged_statistics(),
            F.sum(col("avg_value") * col("reading_count")).alias("total"),
        )
    )
    # cube() emits no grand total for empty input. An all-null row forces one and affects no metric.
    null_row = versions.sparkSession.sql("SELECT CAST(NULL AS string) AS device_id")
    grains = array(*map(lit, ("day_type", "day", "type", "all")))
    return (
        daily_stats.unionByName(null_row, allowMissingColumns=True)
        .cube("event_date", "sensor_type")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            count_distinct("device_id").alias("device_count"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            try_divide(F.sum("total"), F.sum("reading_count")).alias("avg_value"),
            sum_or_zero("reading_count").alias("reading_count"),
        )
        .filter((col("device_count") > 0) | (col("grain") == "all"))
        .select(
            "grain", "event_date", "sensor_type", "device_count", *STATISTIC_COLUMNS
        )
    )


def summarize_room_climate(readings: DataFrame) -> DataFrame:
    """Average temperature and humidity per location and hour, weighting devices equally."""
    device_stats = (
        readings.filter(col("location").isNotNull())
        .groupBy(
            "location",
            floor_time("reading_time", HOUR).alias("hour_start"),
            "device_id",
        )
        .agg(
            count("*").alias("readings"),
            channel_average("temperature").alias("temperature"),
            channel_average("humidity").alias("humidity"),
        )
    )
    return device_stats.groupBy("location", "hour_start").agg(
        count("*").alias("device_count"),
        F.sum("readings").alias("reading_count"),
        avg("temperature").alias("avg_temperature"),
        avg("humidity").alias("avg_humidity"),
    )


def compute_hourly_histogram(
    readings: DataFrame, num_buckets: int = 20, bounds: Bounds = NORMAL_BOUNDS
) -> DataFrame:
    """Count readings per sensor type, hour and value bucket.

    The normal range is split into ``num_buckets`` equal-width buckets, numbered from 0. Underflow
    goes to bucket -1, overflow to ``num_buckets`` and NaN to ``num_buckets + 1``.
    """
    value = col("value")
    width = (bounds.high - bounds.low) / num_buckets
    bucket = (
        when(isnan(value), num_buckets + 1)
        .when(value > bounds.high, num_buckets)
        .when(value < bounds.low, -1)
        .otherwise(
            least(floor((value - bounds.low) / width).cast("int"), lit(num_buckets - 1))
        )
    )
    hour = floor_time("reading_time", HOUR).alias("hour_start")
    hourly_total = F.sum("reading_count").over(
        Window.partitionBy("sensor_type", "hour_start")
    )
    return (
        readings.groupBy("sensor_type", hour, bucket.alias("bucket_number"))
        .agg(count("*").alias("reading_count"))
        .withColumn("hour_share", col("reading_count") / hourly_total)
    )


def estimate_daily_percentiles(
    readings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate value percentiles per location, sensor type and day using mergeable sketches."""
    estimates = percentile_approx(
        "value", list(PERCENTILES.values()), round(1 / rank_error)
    )
    return (
        readings.filter(is_finite())
        .groupBy(
            "location", "sensor_type", utc_date("reading_time").alias("reading_date")
        )
        .agg(count("*").alias("reading_count"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(PERCENTILES)}
        )
        .drop("estimates")
    )


def downsample_m4(
    readings: DataFrame, bucket_width: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Return the first, last, minimum and maximum reading per series and time bucket.

    A line chart of these points renders the same pixels as the full series (M4, Jugel et al. 2014).
    """
    time_micros = unix_micros("reading_time")
    sort_keys = {
        "is_first": time_micros,
        "is_last": -time_micros,
        "is_min": col("value"),
        "is_max": -col("value"),
    }
    point = struct("reading_id", "reading_time", "value").alias("point")
    extrema = (
        readings.filter(is_finite())
        .groupBy(
            *SERIES, floor_time("reading_time", bucket_width).alias("bucket_start")
        )
        .agg(
            *(
                F.min(struct(key, point))["point"].alias(name)
                for name, key in sort_keys.items()
            )
        )
    )
    return extrema.withColumn(
        "point", explode(array_distinct(array(*sort_keys)))
    ).select(
        "point.reading_id",
        *SERIES,
        "bucket_start",
        "point.reading_time",
        "point.value",
        *(
            (col(f"{name}.reading_id") == col("point.reading_id")).alias(name)
            for name in sort_keys
        ),
    )


def compute_same_hour_baseline(
    versions: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Return hourly means per series with same-hour baselines over the prior ``lookback_days``."""
    hourly_means = (
        current_aggregates(versions)
        .filter(is_finite("avg_value") & (col("reading_count") > 0))
        .groupBy(*SERIES, floor_time("event_time", HOUR).alias("hour_start"))
        .agg(weighted_average().alias("avg_value"))
    )
    # Each window partition has at most one row per day, regardless of the series' volume.
    lookback_window = (
        Window.partitionBy(*SERIES, micros_into_period("hour_start", DAY))
        .orderBy(period_number("hour_start", DAY))
        .rangeBetween(-lookback_days, -1)
    )
    agg_funcs = {"days": count, "avg": avg, "min": F.min, "max": F.max}
    return hourly_means.withColumns(
        {
            f"baseline_{name}": func("avg_value").over(lookback_window)
            for name, func in agg_funcs.items()
        }
    )

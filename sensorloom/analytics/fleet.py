"""Fleet analytics: device availability, active device counts, location history and ID variants."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    lower,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
    zip_with,
)

from sensorloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    period_number,
    period_start,
    utc_date,
)
from sensorloom.operators.folds import min_aggregator, sum_aggregator
from sensorloom.operators.runs import find_runs
from sensorloom.operators.slicing import WindowFrame, Slicing
from sensorloom.schemas import TIME_ORDER
from sensorloom.scratch import materialize

_MINUTES_PER_DAY = DAY // MINUTE
_HOURS_PER_DAY = DAY // HOUR

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def compute_daily_availability(versions: DataFrame) -> DataFrame:
    """Compute each device's daily active minutes and longest gap since it first reported.

    Only days on which at least one device reported are included, so an ingest-wide outage does
    not count as device downtime.
    """
    minute_of_day = pmod(period_number("event_time", MINUTE), lit(_MINUTES_PER_DAY))
    active_days = versions.groupBy(
        "device_id", utc_date("event_time").alias("day")
    ).agg(
        sort_array(collect_set(minute_of_day)).alias("minutes"),
        F.max("event_time").alias("last_seen"),
    )
    gap_lengths = zip_with(
        array_append("minutes", _MINUTES_PER_DAY),
        array_prepend("minutes", -1),
        lambda current, previous: current - previous - 1,
    )

    # Expand each active day to also cover the inactive days before the device's next active day.
    # The calendar array and each device's window partition hold at most one entry per day.
    calendar = versions.agg(collect_set(utc_date("event_time"))).scalar()
    next_day = lead("day").over(Window.partitionBy("device_id").orderBy("day"))
    date_ranges = active_days.withColumn("next_day", next_day).withColumn(
        "calendar", calendar
    )
    dates_in_range = F.filter(
        "calendar",
        lambda date: (date >= col("day")) & coalesce(date < col("next_day"), lit(True)),
    )
    is_active = col("event_date") == col("day")
    return date_ranges.withColumn("event_date", explode(dates_in_range)).select(
        "device_id",
        "event_date",
        when(is_active, size("minutes"))
        .otherwise(0)
        .cast("bigint")
        .alias("active_minutes"),
        when(is_active, array_max(gap_lengths))
        .otherwise(_MINUTES_PER_DAY)
        .alias("longest_silence_minutes"),
        "last_seen",
    )


def estimate_active_devices(versions: DataFrame) -> DataFrame:
    """Estimate hourly and trailing 24-hour distinct device counts per sensor type."""
    # HLL sketches ignore empty strings, so hash the ID to count an empty ID as a device.
    hourly = versions.groupBy(
        "sensor_type", period_number("event_time", HOUR).alias("hour")
    ).agg(
        count("*").alias("stored_rows"),
        hll_sketch_agg(xxhash64("device_id"), _SKETCH_BITS).alias("devices"),
    )
    is_current_hour = col("age") == 0
    return (
        hourly.withColumn("age", explode(sequence(lit(0), lit(_HOURS_PER_DAY - 1))))
        .groupBy(
            "sensor_type",
            period_start(col("hour") + col("age"), HOUR).alias("hour_start"),
        )
        .agg(
            F.max(when(is_current_hour, col("stored_rows"))).alias("stored_rows"),
            F.max(when(is_current_hour, hll_sketch_estimate("devices"))).alias(
                "active_devices"
            ),
            hll_sketch_estimate(hll_union_agg("devices")).alias("active_devices_24h"),
        )
        .filter(col("stored_rows").isNotNull())
    )


def build_location_history(readings: DataFrame) -> DataFrame:
    """Return each device's locations as numbered validity intervals, the last one open-ended."""
    slicing = Slicing.of(readings, ["device_id"], TIME_ORDER)
    runs = find_runs(
        readings.filter(col("location").isNotNull()), slicing, level="location"
    )
    # A device that flaps between rooms has one interval per reading, so slice the intervals too.
    intervals = materialize(
        runs.withColumnsRenamed(
            {"start_time": "reading_time", "first_reading_id": "reading_id"}
        )
    )
    return slicing.scan(
        intervals,
        stay_number=(sum_aggregator(lit(1)), WindowFrame.THROUGH),
        valid_to=(min_aggregator("reading_time"), WindowFrame.AFTER),
    ).select(
        "device_id",
        "stay_number",
        "location",
        col("reading_time").alias("valid_from"),
        "valid_to",
        "reading_count",
    )


def find_device_id_variants(readings: DataFrame) -> DataFrame:
    """Find device IDs that differ from another only in case or surrounding spaces.

    All jobs treat these as separate devices. ``main_device_id`` is the most frequent variant.
    """
    devices = (
        readings.groupBy("device_id")
        .agg(
            count("*").alias("reading_count"),
            F.min("reading_time").alias("first_time"),
            F.max("reading_time").alias("last_time"),
        )
        .withColumn("folded", lower(trim("device_id")))
    )
    most_frequent_id = F.min(struct(-col("reading_count"), "device_id"))["device_id"]
    variant_groups = devices.groupBy("folded").agg(
        most_frequent_id.alias("main_device_id"), count("*").alias("spelling_count")
    )
    return devices.join(
        variant_groups.filter(col("spelling_count") > 1), "folded"
    ).select(
        "device_id",
        "main_device_id",
        "spelling_count",
        "reading_count",
        "first_time",
        "last_time",
    )

"""Cluster devices by fault rate, reporting rate and battery level."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    ln,
    stddev_pop,
    struct,
    when,
)

from sensorloom.functions.values import NORMAL_BOUNDS, Bounds, has_battery_level
from sensorloom.operators.kmeans import fit_centroids, find_nearest_centroid
from sensorloom.scratch import materialize

FEATURES = ("anomaly_share", "log_readings", "avg_battery")

# A standard deviation at or below this is treated as rounding error in a constant feature.
_MIN_STDDEV = 1e-12


def segment_devices(
    readings: DataFrame, num_clusters: int = 4, bounds: Bounds = NORMAL_BOUNDS
) -> DataFrame:
    """Run k-means on standardized features and return each device's features and ``cluster_id``."""
    avg_battery = avg(when(has_battery_level(), col("battery_level")))
    device_features = materialize(
        readings.groupBy("device_id").agg(
            (count_if(bounds.broken_by()) / count("*")).alias("anomaly_share"),
            ln(count("*")).alias("log_readings"),
            coalesce(avg_battery, lit(0.0)).alias("avg_battery"),
        )
    )
    feature_stats = device_features.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled_cols = {
        f"scaled_{name}": _standardize(name, *stats)
        for name, stats in zip(FEATURES, feature_stats)
    }
    standardized = device_features.withColumns(scaled_cols)
    centroids = fit_centroids(standardized, list(scaled_cols), num_clusters)
    return standardized.select(
        "device_id",
        *FEATURES,
        find_nearest_centroid(list(scaled_cols), centroids).alias("cluster_id"),
    )


def _standardize(feature: str, mean: float | None, stddev: float | None) -> Column:
    if stddev is None or stddev <= _MIN_STDDEV:
        return lit(0.0)
    return (col(feature) - mean) / stddev

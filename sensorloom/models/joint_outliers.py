"""Multivariate outlier detection on temperature, humidity, battery level and reporting rate.

Features are standardized per device because rooms and duty cycles differ. Each minute is scored by
its Mahalanobis distance over its non-null features, using one fleet-wide correlation matrix. The
matrix is fitted twice, the second time excluding outliers flagged by the first fit, so that faults
do not contaminate the baseline.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    element_at,
    from_json,
    get,
    greatest,
    lit,
    sqrt,
    stddev,
    when,
)

from sensorloom.functions.times import MINUTE, floor_time
from sensorloom.functions.values import channel_average, has_battery_level
from sensorloom.scratch import materialize

# Minimum standard deviation for each feature, in that feature's units. Without this floor,
# tiny fluctuations on a low-variance device would be flagged as faults.
MIN_STDDEV = {
    "temperature": 0.1,
    "humidity": 0.25,
    "battery_level": 0.5,
    "reading_count": 1.0,
}
FEATURES = tuple(MIN_STDDEV)

# The 99.9th percentiles of the chi-squared distributions with 1 to 4 degrees of freedom.
_CHI_SQUARED_LIMITS = (10.828, 13.816, 16.266, 18.467)

# Pairwise correlations use different subsets of rows, so the matrix may not be invertible.
_MIN_EIGENVALUE = 0.01

_PAIRS = tuple(combinations_with_replacement(range(len(FEATURES)), 2))


def score_minutes(readings: DataFrame) -> DataFrame:
    """Return features, ``outlier_score``, ``is_outlier`` and ``main_factor`` per device and minute.

    Values outside the fixed thresholds are excluded from the features, as threshold checks
    already catch them.
    """
    minute_start = floor_time("reading_time", MINUTE).alias("minute_start")
    minute_features = readings.groupBy("device_id", minute_start).agg(
        channel_average("temperature").alias("temperature"),
        channel_average("humidity").alias("humidity"),
        avg(when(has_battery_level(), col("battery_level"))).alias("battery_level"),
        count("*").alias("reading_count"),
    )
    device_stats = minute_features.groupBy("device_id").agg(
        *(avg(name).alias(f"mean_{name}") for name in FEATURES),
        *(
            greatest(stddev(name), lit(min_stddev)).alias(f"unit_{name}")
            for name, min_stddev in MIN_STDDEV.items()
        ),
    )
    # Join skew is bounded because each device has at most one row per minute.
    standardized = materialize(
        minute_features.join(device_stats, "device_id").select(
            *minute_features.columns,
            *(
                ((col(name) - col(f"mean_{name}")) / col(f"unit_{name}")).alias(
                    f"z{index}"
                )
                for index, name in enumerate(FEATURES)
            ),
        )
    )
    initial_scores = _add_outlier_scores(
        standardized, _compute_correlation_matrix(standardized)
    )
    scored = _add_outlier_scores(
        standardized,
        _compute_correlation_matrix(initial_scores.filter(~col("is_outlier"))),
    )
    return scored.select(
        *minute_features.columns, "outlier_score", "is_outlier", "main_factor"
    )


def _compute_correlation_matrix(standardized: DataFrame) -> np.ndarray:
    """Compute the feature correlation matrix, clipping eigenvalues to make it positive definite."""
    mean_products = standardized.agg(
        *(avg(col(f"z{i}") * col(f"z{j}")) for i, j in _PAIRS)
    ).first()
    matrix = np.zeros((len(FEATURES), len(FEATURES)))
    for (i, j), mean_product in zip(_PAIRS, mean_products):
        matrix[i, j] = matrix[j, i] = round(mean_product or 0.0, 9)
    scale = np.sqrt(np.maximum(np.diag(matrix), _MIN_EIGENVALUE))
    matrix /= np.outer(scale, scale)
    np.fill_diagonal(matrix, 1.0)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return (eigenvectors * np.maximum(eigenvalues, _MIN_EIGENVALUE)) @ eigenvectors.T


def _add_outlier_scores(standardized: DataFrame, correlations: np.ndarray) -> DataFrame:
    """Score each row using the inverse of the correlation submatrix for its non-null features."""
    num_features = len(FEATURES)
    inverses = np.zeros((2**num_features, num_features, num_features))
    for mask in range(1, 2**num_features):
        feature_indices = [index for index in range(num_features) if mask >> index & 1]
        submatrix_index = np.ix_(feature_indices, feature_indices)
        inverses[mask][submatrix_index] = np.linalg.inv(correlations[submatrix_index])

    non_null_mask = sum(
        col(f"z{index}").isNotNull().cast("int") * 2**index
        for index in range(num_features)
    )
    inverse_lookup = from_json(
        lit(str(inverses.reshape(2**num_features, -1).tolist())), "array<array<double>>"
    )
    z = [coalesce(f"z{index}", lit(0.0)) for index in range(num_features)]
    contributions = [
        z[i]
        * sum(col("inverse")[i * num_features + j] * z[j] for j in range(num_features))
        for i in range(num_features)
    ]
    squared_distance = greatest(
        sum(col("shares")[index] for index in range(num_features)), lit(0.0)
    )
    threshold = element_at(lit(list(_CHI_SQUARED_LIMITS)), bit_count("known"))
    top_feature_position = array_position("shares", array_max("shares")).cast("int")
    return (
        standardized.withColumn("known", non_null_mask)
        .withColumn("inverse", get(inverse_lookup, "known"))
        .withColumn("shares", array(*contributions))
        .withColumns(
            {
                "outlier_score": sqrt(squared_distance),
                "is_outlier": squared_distance > threshold,
                "main_factor": element_at(lit(list(FEATURES)), top_feature_position),
            }
        )
    )

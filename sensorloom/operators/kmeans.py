"""Deterministic k-means that produces the same non-empty clusters regardless of partitioning.

MLlib's initialization samples per partition, and its clusters may end up empty. This version
initializes from hashes of the points and collects only the centroids to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    log,
    pmod,
    xxhash64,
)

Centroid = tuple[float, ...]

# Round centroids so that floating-point summation order cannot change a cluster assignment.
_DIGITS = 10


def fit_centroids(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    tolerance: float = 0.002,
    max_iterations: int = 100,
) -> list[Centroid]:
    """Run Lloyd's algorithm until the fraction of reassigned points is at most ``tolerance``.

    Every returned centroid has at least one point assigned. Fewer than ``k`` are returned only if
    there are fewer distinct points. Raises RuntimeError if not converged in ``max_iterations``.
    """
    centroids = _init_centroids(points_df, feature_cols, [], k)
    previous = None
    for _ in range(max_iterations):
        if not centroids:
            return centroids
        cluster_id = find_nearest_centroid(feature_cols, centroids)
        is_reassigned = (
            lit(True)
            if previous is None
            else cluster_id != find_nearest_centroid(feature_cols, previous)
        )
        cluster_stats = sorted(
            points_df.groupBy(cluster_id)
            .agg(count("*"), count_if(is_reassigned), *map(avg, feature_cols))
            .collect()
        )
        num_points, num_reassigned = (
            sum(row[index] for row in cluster_stats) for index in (1, 2)
        )
        if previous is not None and num_reassigned <= tolerance * num_points:
            return previous
        means = [
            tuple(round(mean, _DIGITS) for mean in row[3:]) for row in cluster_stats
        ]
        previous = centroids if len(means) == len(centroids) else None
        centroids = _init_centroids(points_df, feature_cols, means, len(centroids))
    raise RuntimeError(
        f"the clusters have not settled after {max_iterations} iterations"
    )


def find_nearest_centroid(
    feature_cols: Sequence[str], centroids: Sequence[Centroid]
) -> Column:
    """Return the zero-based index of the nearest centroid."""
    if not centroids:
        return lit(0)
    distances = _squared_distances(feature_cols, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _squared_distances(
    feature_cols: Sequence[str], centroids: Sequence[Centroid]
) -> Column:
    distance_exprs = (
        " + ".join(
            f"power(`{name}` - {coord!r}D, 2)"
            for name, coord in zip(feature_cols, centroid)
        )
        for centroid in centroids
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _init_centroids(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    centroids: Sequence[Centroid],
    k: int,
) -> list[Centroid]:
    """Extend ``centroids`` up to ``k`` with points sampled by squared distance, as in k-means++."""
    centroids = list(centroids)
    while len(centroids) < k:
        weight = (
            array_min(_squared_distances(feature_cols, centroids))
            if centroids
            else lit(1.0)
        )
        point_hash = xxhash64(
            lit(len(centroids)), *(col(name).cast("float") for name in feature_cols)
        )
        sampling_key = -log((pmod(point_hash, lit(2**32)) + 0.5) / 2**32) / weight
        sampled = (
            points_df.filter(weight > 0)
            .orderBy(sampling_key, *feature_cols)
            .select(*feature_cols)
            .first()
        )
        if sampled is None:
            break
        centroids.append(tuple(sampled))
    return centroids

"""Aggregates whose partial results can be merged, for use with ``Slicing.scan``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

# Determines whether an aggregate function is evaluated over a group or a window frame.
Scope = Callable[[Column], Column]


def in_group(aggregate: Column) -> Column:
    return aggregate


@dataclass(frozen=True)
class Aggregator:
    """Functions to aggregate rows and merge many or two partial results. Empty input gives null."""

    of_rows: Callable[[Scope], Column]
    of_parts: Callable[[Column, Scope], Column]
    of_two: Callable[[Column, Column], Column]


def sum_aggregator(column: Column | str) -> Aggregator:
    return Aggregator(
        lambda scope: scope(F.sum(column)),
        lambda parts, scope: scope(F.sum(parts)),
        lambda one, other: coalesce(one + other, one, other),
    )


def max_aggregator(column: Column | str) -> Aggregator:
    return Aggregator(
        lambda scope: scope(F.max(column)),
        lambda parts, scope: scope(F.max(parts)),
        greatest,
    )


def min_aggregator(column: Column | str) -> Aggregator:
    return Aggregator(
        lambda scope: scope(F.min(column)),
        lambda parts, scope: scope(F.min(parts)),
        least,
    )


def moments_aggregator(column: Column | str) -> Aggregator:
    """Build an aggregator for a struct of count ``n``, ``mean`` and summed squared deviations ``m2``.

    Partial results are merged with the Chan-Golub-LeVeque update, which is numerically stable
    even when the variance is very small relative to the mean.
    """

    def aggregate_rows(scope: Scope) -> Column:
        n = scope(count(column))
        return _build_moments_struct(n, scope(avg(column)), scope(var_pop(column)) * n)

    return Aggregator(aggregate_rows, _merge_many_moments, _merge_two_moments)


def sample_stddev(moments: Column) -> Column:
    """Return the sample standard deviation from ``moments_aggregator``; null for a single value."""
    return sqrt(try_divide(moments["m2"], moments["n"] - 1))


def _build_moments_struct(n: Column, mean: Column, m2: Column) -> Column:
    return when(n > 0, struct(n.alias("n"), mean.alias("mean"), m2.alias("m2")))


def _merge_two_moments(one: Column, other: Column) -> Column:
    n = one["n"] + other["n"]
    delta = other["mean"] - one["mean"]
    weight = other["n"] / n
    merged = _build_moments_struct(
        n,
        one["mean"] + delta * weight,
        one["m2"] + other["m2"] + delta * delta * one["n"] * weight,
    )
    return coalesce(merged, one, other)


def _merge_many_moments(parts: Column, scope: Scope) -> Column:
    size, mean = parts["n"], parts["mean"]
    n = scope(F.sum(size))
    between_m2 = greatest(between_group_comoment(size, mean, mean, scope), lit(0.0))
    return _build_moments_struct(
        n, scope(F.sum(size * mean)) / n, scope(F.sum(parts["m2"])) + between_m2
    )


def between_group_comoment(
    size: Column, x: Column, y: Column, scope: Scope = in_group
) -> Column:
    """Return the between-group term of the co-moment, given the group means ``x`` and ``y``.

    Spark has no weighted covariance, and raw sums of products risk catastrophic cancellation. With
    deviations dx and dy from the unweighted means, avg(size * dx) is cov(size, x), and
    avg(size * dx * dy) is cov(size * x, y) - avg(x) * cov(size, y). Spark computes these stably.
    """
    cov_size_x = scope(covar_pop(size, x))
    cov_size_y = scope(covar_pop(size, y))
    mean_product = scope(covar_pop(size * x, y)) - scope(avg(x)) * cov_size_y
    return (mean_product - cov_size_x * cov_size_y / scope(avg(size))) * scope(
        count(size)
    )

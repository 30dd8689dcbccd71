"""Aggregates that return null for short or constant series instead of errors or floating-point noise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum number of data points required to report a correlation or trend.
MIN_POINTS = 3

# Absolute tolerance for treating a result as equal to zero or a threshold.
TOLERANCE = 1e-9

# Digits beyond this decimal place depend on the order in which partitions are summed.
_STABLE_PLACES = 12


def mean(values: Column | str) -> Column:
    """Return the mean as a double, avoiding the limited scale of ``avg`` on decimal columns."""
    return F.try_divide(F.sum(values).cast("double"), F.count(values))


def has_variance(values: Column | str) -> Column:
    """Check whether the values in a group differ by more than floating-point noise."""
    return (
        F.max(values).cast("double") - F.min(values).cast("double")
        > 10.0**-_STABLE_PLACES
    )


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute Pearson's r, clamped to [-1, 1]. In each row, both values must be non-null or both null.

    Returns null for fewer than ``MIN_POINTS`` points or if either series is constant.
    Spark's built-in ``corr`` raises on a constant series in ANSI mode.
    """
    r = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    is_defined = (F.count(x) >= MIN_POINTS) & has_variance(x) & has_variance(y)
    return F.when(is_defined, clamp(r, -1.0, 1.0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the given bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def snap_to_thresholds(value: Column, *thresholds: float) -> Column:
    """Snap ``value`` to zero or a threshold if it is within ``TOLERANCE``; otherwise return it unchanged."""
    snapped = F.when(F.abs(value) < TOLERANCE, 0.0)
    for threshold in thresholds:
        snapped = snapped.when(F.abs(value - threshold) < TOLERANCE, threshold)
    return snapped.otherwise(value)


def round_float_noise(value: Column | str) -> Column:
    """Round off floating-point noise so that ties compare and round consistently."""
    return F.round(value, _STABLE_PLACES)


def round_half_away(value: Column | str, places: int) -> Column:
    """Round half away from zero regardless of summation order, e.g. 0.3375 to 0.338."""
    return F.round(round_float_noise(value), places)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)

"""Numeric expressions that handle missing values and give the same result with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and +/-infinity, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), _to_column(value))


def finite_or_zero(value: Column | str) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return finite_or_null(value).otherwise(0.0)


def reported_or_null(value: Column | str) -> Column:
    """Replace zero and non-finite values with null. Silver stores missing values as 0."""
    return F.nullif(finite_or_null(value), F.lit(0.0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without clamping, returning 0 for a zero divisor, a missing operand or an overflow."""
    return finite_or_zero(F.try_divide(numerator, denominator))


def has_multiple_values(value: Column | str) -> Column:
    """Return an aggregate that checks whether a group has at least two distinct values.

    Variance is unreliable for this, since rounding can make it slightly positive for a constant column.
    """
    return F.min(value) < F.max(value)


def sample_stddev(value: Column | str, count: Column | None = None) -> Column:
    """Return a group's sample standard deviation; exactly 0 if constant, null for fewer than two values."""
    value_count = F.count(value) if count is None else count
    return F.when(has_multiple_values(value), F.stddev_samp(value)).when(
        value_count > 1, 0.0
    )


def pearson(covariance: Column, stddev_a: Column, stddev_b: Column) -> Column:
    """Return the Pearson correlation, clamped to [-1, 1] to absorb rounding error; null if either stddev is 0."""
    coefficient = F.try_divide(covariance, stddev_a * stddev_b)
    return F.when(
        is_finite(coefficient),
        F.greatest(F.least(coefficient, F.lit(1.0)), F.lit(-1.0)),
    )

"""Numeric expressions that stay well defined on dirty or degenerate input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences below this are treated as rounding error; a series with a smaller range is considered constant.
TOLERANCE = 1e-6


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def geometric_sum(ratio: Column, num_terms: Column) -> Column:
    """Compute ``1 + ratio + ... + ratio ** (num_terms - 1)``, numerically stable for ratios at or near 1."""
    rate = ratio - 1
    return (
        F.when(rate == 0, num_terms.cast("double"))
        .when(ratio > 0.5, F.expm1(num_terms * F.log1p(rate)) / rate)
        .otherwise((F.pow(ratio, num_terms) - 1) / rate)
    )

"""Relative changes and exact threshold comparisons.

In floating point, 0.4 - 0.3 is greater than 0.1, so rounding error would decide whether a value
exactly at a threshold passes. These comparisons cross-multiply and use decimal arithmetic instead.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

Threshold = float | int | str | Decimal


def to_fraction(threshold: Threshold) -> Fraction:
    """Convert a threshold to an exact fraction: 0.1 becomes 1/10, not the nearest double."""
    return Fraction(str(threshold))


def _multiply(value: Column, factor: int) -> Column:
    return value * F.lit(Decimal(factor))


def relative_change(current: Column, previous: Column) -> Column:
    """Return ``(current - previous) / |previous|``, or null when ``previous`` is null or 0."""
    return F.try_divide(
        (current - previous).cast("double"), F.abs(previous).cast("double")
    )


def change_exceeds_threshold(
    current: Column, previous: Column, threshold: Threshold
) -> Column:
    """Return whether ``|current - previous| > threshold * |previous|``; false if either is null."""
    limit = to_fraction(threshold)
    scaled_change = _multiply(F.abs(current - previous), limit.denominator)
    return F.coalesce(
        scaled_change > _multiply(F.abs(previous), limit.numerator), F.lit(False)
    )


def make_ratio(count: Column, total: Column) -> Column:
    """Build a ratio as a struct of numerator and denominator, for exact comparison."""
    return F.struct(
        count.cast("bigint").alias("part"), total.cast("bigint").alias("whole")
    )


def ratio_or_zero(ratio: Column) -> Column:
    """Replace a null ratio with 0/1."""
    return F.coalesce(ratio, make_ratio(F.lit(0), F.lit(1)))


def ratio_to_double(ratio: Column) -> Column:
    """Convert a ratio to a double, or null if its denominator is 0."""
    return F.try_divide(ratio["part"], ratio["whole"])


def increase_within_threshold(
    current: Column, baseline: Column, threshold: Threshold
) -> Column:
    """Return whether ratio ``current`` exceeds ratio ``baseline`` by at most ``threshold``.

    A null ratio, or a zero denominator in ``current``, can't be compared and returns false.
    """
    limit = to_fraction(threshold)
    count, total = (current[name].cast("decimal(19,0)") for name in ("part", "whole"))
    increase = _multiply(
        count * baseline["whole"] - total * baseline["part"], limit.denominator
    )
    max_increase = _multiply(total * baseline["whole"], limit.numerator)
    return F.coalesce((total > 0) & (increase <= max_increase), F.lit(False))

"""Aggregation helpers for reports, where empty or all-null input sums to 0 instead of null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    return or_zero(F.sum(value))

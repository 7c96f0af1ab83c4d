"""Threshold alerts for period-over-period changes and restatements of reported totals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.ratios import (
    Threshold,
    change_exceeds_threshold,
    relative_change,
)
from feedmill.functions.totals import sum_or_zero


def period_totals(
    rows: DataFrame,
    period: str = "period",
    value: str = "amount",
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the ``entries`` count and ``total`` per period, ignoring null periods and values."""
    return (
        rows.filter(F.col(period).isNotNull() & F.col(value).isNotNull())
        .groupBy(*by, period)
        .agg(F.count("*").alias("entries"), F.sum(value).alias("total"))
    )


def flag_changes(
    totals_df: DataFrame,
    period: str = "period",
    threshold: Threshold = 0.05,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare each ``total`` with that of the previous available period.

    Adds ``previous``, ``ratio_change`` and ``alert``. Any change from 0 triggers an alert; a change
    equal to the threshold does not, nor does the first period. Totals are compared in their
    original data type before being cast to double.

    Each window partition has one row per period, so its size does not grow with data volume.
    """
    total = F.col("total")
    previous = F.col("previous")
    period_window = Window.partitionBy(*by).orderBy(period)
    return totals_df.withColumn(
        "previous", F.lag(total).over(period_window)
    ).withColumns(
        {
            "total": total.cast("double"),
            "previous": previous.cast("double"),
            "ratio_change": relative_change(total, previous),
            "alert": change_exceeds_threshold(total, previous, threshold),
        }
    )


def ratio_change_alert(
    rows: DataFrame,
    period: str = "period",
    value: str = "amount",
    threshold: Threshold = 0.05,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum ``value`` per period and flag periods whose relative change exceeds ``threshold``."""
    totals_df = period_totals(rows, period, value, by).drop("entries")
    return flag_changes(totals_df, period, threshold, by)


def revenue_restatements(
    revenue: DataFrame, report_hour: int = 4, threshold: Threshold = 0.05
) -> DataFrame:
    """Compare each day's total as of ``report_hour`` on the next day with its final total."""
    report_cutoff = F.col("period").cast("timestamp_ntz") + F.lit(
        timedelta(1, hours=report_hour)
    )
    is_late = F.coalesce(F.col("booked_at") >= report_cutoff, F.lit(False))
    totals_df = (
        revenue.filter(F.col("period").isNotNull() & F.col("amount").isNotNull())
        .groupBy("period")
        .agg(
            sum_or_zero(F.when(~is_late, F.col("amount"))).alias("first"),
            F.sum("amount").alias("final"),
            F.count_if(is_late).alias("late_entries"),
        )
    )
    first_total = F.col("first")
    final_total = F.col("final")
    return totals_df.select(
        "period",
        first_total.cast("double").alias("first_total"),
        final_total.cast("double").alias("final_total"),
        "late_entries",
        relative_change(final_total, first_total).alias("ratio_change"),
        change_exceeds_threshold(final_total, first_total, threshold).alias("alert"),
    )

"""Streaming jobs that maintain daily alerts.

State is only one row per day, so each batch re-evaluates all days. A late-arriving row therefore
updates both its own day and the next day with data, which uses that day as its baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmill.functions.ratios import (
    Threshold,
    ratio_to_double,
    increase_within_threshold,
    make_ratio,
    ratio_or_zero,
)
from feedmill.quality.alerts import flag_changes, period_totals
from feedmill.storage.warehouse import Warehouse
from feedmill.streaming.runner import IdempotentBatchWriter, start_stream

REVENUE_ALERTS = "live_revenue_alerts"
NULL_SPIKES = "live_null_spikes"


def stream_revenue_alert(
    revenue: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    threshold: Threshold = 0.05,
) -> StreamingQuery:
    """Maintain daily revenue totals, flagging those that changed by more than ``threshold``."""

    def write_batch(totals: DataFrame, writer: IdempotentBatchWriter) -> None:
        writer.replace(REVENUE_ALERTS, flag_changes(totals, threshold=threshold))

    return start_stream(
        period_totals(revenue),
        warehouse,
        REVENUE_ALERTS,
        write_batch,
        "complete",
        every,
    )


def stream_null_spike_monitor(
    rows: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    watched: str = "user_id",
    time_column: str = "updated_at",
    max_increase: Threshold = 0.1,
) -> StreamingQuery:
    """Track the daily null rate of the ``watched`` column and check it against the previous day."""
    daily_nulls = (
        rows.filter(F.col(time_column).isNotNull())
        .groupBy(F.to_date(time_column).alias("activity_date"))
        .agg(make_ratio(F.count_if(F.isnull(watched)), F.count("*")).alias("nulls"))
    )

    def write_batch(batch_df: DataFrame, writer: IdempotentBatchWriter) -> None:
        null_ratio = F.col("nulls")
        baseline = F.col("baseline")
        previous_ratio = F.lag(null_ratio).over(Window.orderBy("activity_date"))
        results = batch_df.withColumn("baseline", ratio_or_zero(previous_ratio)).select(
            "activity_date",
            null_ratio["whole"].alias("num_records"),
            ratio_to_double(null_ratio).alias("null_rate"),
            ratio_to_double(baseline).alias("baseline_rate"),
            increase_within_threshold(null_ratio, baseline, max_increase).alias(
                "passed"
            ),
        )
        writer.replace(NULL_SPIKES, results)

    return start_stream(
        daily_nulls, warehouse, NULL_SPIKES, write_batch, "complete", every
    )

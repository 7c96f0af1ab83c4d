"""Estimate the expected range of daily revenue from history instead of using fixed thresholds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.quality.alerts import period_totals

# Z-score for a two-sided 98% interval of a normal distribution.
_INTERVAL_Z_SCORE = 2.33
# Four standard deviations, expressed in median absolute deviations (MAD).
_OUTLIER_DEVIATIONS = 4 * 1.4826


def revenue_expected_range(revenue: DataFrame, eval_days: int = 28) -> DataFrame:
    """Check the latest ``eval_days`` daily totals against a range predicted from earlier days.

    The model is a linear trend plus day-of-week offsets. An initial median-based fit identifies
    outliers, which are excluded from the final least-squares fit. Returns
    ``period, total, expected, low, high, plausible``, or no rows if there are fewer training days
    than evaluation days.

    Revenue is aggregated first, so the windows only process one row per day.
    """
    global_window = Window.partitionBy()
    daily_totals = (
        period_totals(revenue)
        .select(
            "period",
            F.col("total").cast("double"),
            (F.row_number().over(Window.orderBy(F.desc("period"))) > eval_days).alias(
                "past"
            ),
            F.count("*").over(global_window).alias("num_days"),
        )
        .filter(F.col("num_days") >= 2 * eval_days)
    )
    is_training = F.col("past")
    total = F.col("total")
    expected = F.col("expected")
    abs_error = F.abs(total - expected)
    median_abs_error = F.median(F.when(is_training, abs_error)).over(global_window)
    inlier_condition = is_training & (
        abs_error <= _OUTLIER_DEVIATIONS * median_abs_error
    )
    daily_totals = _fit_seasonal_trend(daily_totals, is_training, F.median).withColumn(
        "usual", inlier_condition
    )

    is_inlier = F.col("usual")
    stddev = F.least(
        F.sqrt(F.avg(F.when(is_inlier, abs_error * abs_error)).over(global_window)),
        F.stddev_pop(F.when(is_training, total)).over(global_window),
    )
    low = expected - F.col("margin")
    high = expected + F.col("margin")
    return (
        _fit_seasonal_trend(daily_totals, is_inlier, F.avg)
        .withColumn("margin", _INTERVAL_Z_SCORE * stddev)
        .filter(~is_training)
        .select(
            "period",
            total,
            expected,
            low.alias("low"),
            high.alias("high"),
            total.between(low, high).alias("plausible"),
        )
    )


def _fit_seasonal_trend(
    df: DataFrame, is_training: Column, offset_agg: Callable[[Column], Column]
) -> DataFrame:
    """Add ``expected``, a linear trend plus weekday offsets fitted on the ``is_training`` rows.

    ``offset_agg`` aggregates each weekday's detrended totals into its offset.
    """
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(F.dayofweek("period"))
    epoch_day = F.unix_date("period")
    total = F.col("total")
    trend = F.col("trend")

    def aggregate_by_weekday(
        agg_func: Callable[[Column], Column], value: Column
    ) -> Column:
        agg_expr = agg_func(F.when(is_training, value))
        return F.coalesce(agg_expr.over(weekday_window), agg_expr.over(global_window))

    # Centre dates on their weekday's mean so that weekday offsets don't bias the slope.
    slope = F.regr_slope(F.when(is_training, total), "ahead").over(global_window)
    return (
        df.withColumn("ahead", epoch_day - aggregate_by_weekday(F.avg, epoch_day))
        .withColumn("trend", F.coalesce(slope, F.lit(0.0)) * F.col("ahead"))
        .withColumn("expected", trend + aggregate_by_weekday(offset_agg, total - trend))
    )

"""Approximate aggregations that shuffle only fixed-size, per-task sketches instead of rows.

A sketch takes a few hundred kilobytes, so a single task could not merge a million of them.
They are merged in two stages instead: first within each of up to 1,024 buckets, then across them.

Distinct counts use theta sketches. They are exact up to 16,384 values, have a standard error of
0.8% beyond that and, unlike ``hll_sketch_agg``, are unaffected by row order or duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedmill.functions.fingerprint import row_fingerprint
from feedmill.functions.text import column
from feedmill.functions.totals import sum_or_zero

_NUM_BUCKETS = 1024
_THETA_LOG2_SIZE = 14
_KLL_SIZE = 8192


def frequent_values(df: DataFrame, col_name: str, min_share: float = 0.01) -> DataFrame:
    """Find the heavy hitters among a column's non-null values in a single pass.

    Includes every value with at least ``min_share`` of the non-null rows, and none with less than
    half that share. Returns ``key_value``, ``estimated_rows`` and the exact ``total_rows``.
    """
    # The sketch's error is at most 3.5 / max_tracked of the rows: under a tenth of ``min_share``.
    k = ceil(2 / min_share)
    max_tracked = ceil(40 / min_share)
    sketch = F.call_function(
        "approx_top_k_accumulate", column(col_name), F.lit(max_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(k))
    return (
        df.filter(column(col_name).isNotNull())
        .groupBy(_partition_bucket())
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Group by a constant so empty input yields no group; Spark can't merge zero sketches.
        .groupBy(F.lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(F.inline(top_k).alias("key_value", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows"))
    )


def trailing_distinct(
    df: DataFrame, day: Column, value: Column, days: int = 7
) -> DataFrame:
    """Estimate distinct values per day and over a window of that day and the prior ``days - 1``.

    Returns ``day``, its exact ``num_records``, ``in_day`` and ``in_window``. Rows with a null day
    or value are dropped. The input is sketched once; each window only merges the daily sketches.
    """
    daily_df = (
        df.filter(day.isNotNull() & value.isNotNull())
        .groupBy(day.alias("day"), _partition_bucket())
        .agg(
            F.count("*").alias("rows"),
            _distinct_sketch(F.xxhash64(value)).alias("sketch"),
        )
        .groupBy("day")
        .agg(F.sum("rows").alias("rows"), _union_sketches("sketch").alias("sketch"))
    )
    is_current_day = F.col("age") == 0
    return (
        daily_df.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            F.max(F.when(is_current_day, F.col("rows"))).alias("num_records"),
            F.max(F.when(is_current_day, F.theta_sketch_estimate("sketch"))).alias(
                "in_day"
            ),
            F.theta_sketch_estimate(_union_sketches("sketch")).alias("in_window"),
        )
        .filter(F.col("num_records").isNotNull())
    )


def quantiles_by(
    df: DataFrame,
    group: Column,
    value: Column,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of an integer ``value`` for each non-null group using KLL sketches.

    Each estimate is an actual value from the group, with rank error below 0.0004 at 99% confidence.
    Returns ``group``, ``percentile``, the group's exact ``num_values`` and ``value``.
    """
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = F.kll_sketch_get_quantile_bigint("sketch", ranks)
    pairs = F.inline(F.arrays_zip(F.lit(list(percentiles)), quantiles)).alias(
        "percentile", "value"
    )
    return (
        df.filter(group.isNotNull() & value.isNotNull())
        .groupBy(group.alias("group"), _partition_bucket())
        .agg(
            F.count("*").alias("rows"),
            F.kll_sketch_agg_bigint(value, _KLL_SIZE).alias("sketch"),
        )
        .groupBy("group")
        .agg(
            F.sum("rows").alias("num_values"),
            F.kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
        )
        .select("group", "num_values", pairs)
        .select("group", "percentile", "num_values", "value")
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row count, null count, max string length and distinct estimate.

    Each table is scanned once.
    """
    buckets_df = reduce(
        DataFrame.union, [_profile_buckets(name, df) for name, df in tables.items()]
    )
    return buckets_df.groupBy("table_name", "column_name").agg(
        sum_or_zero("rows").alias("num_records"),
        sum_or_zero("nulls").alias("null_count"),
        F.max("chars").alias("max_chars"),
        F.theta_sketch_estimate(_union_sketches("sketch")).alias("distinct_estimate"),
    )


def _profile_buckets(table_name: str, df: DataFrame) -> DataFrame:
    def build_column_stats(field: StructField) -> Column:
        value = column(field.name)
        text = (
            value
            if isinstance(field.dataType, StringType)
            else F.lit(None).cast("string")
        )
        digest = F.when(value.isNotNull(), row_fingerprint(StructType([field])))
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("rows"),
            F.count_if(value.isNull()).alias("nulls"),
            F.max(F.length(text)).alias("chars"),
            _distinct_sketch(digest).alias("sketch"),
        )

    column_stats = F.array(*map(build_column_stats, df.schema)).alias("columns")
    buckets_df = df.groupBy(_partition_bucket()).agg(column_stats).select("columns")
    # Add an empty bucket so that an empty table still reports its columns.
    return buckets_df.union(df.limit(0).agg(column_stats)).select(F.inline("columns"))


def _partition_bucket() -> Column:
    return (F.spark_partition_id() % _NUM_BUCKETS).alias("_lane")


def _distinct_sketch(value: Column) -> Column:
    return F.theta_sketch_agg(value, _THETA_LOG2_SIZE)


def _union_sketches(sketch_col: str) -> Column:
    return F.theta_union_agg(sketch_col, _THETA_LOG2_SIZE)

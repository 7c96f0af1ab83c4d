"""Approximate aggregations stay within their error bounds of the exact results."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from feedmill.operators.sketches import frequent_values, quantiles_by, trailing_distinct
from feedmill.queries import estimates
from tests.awkward import day
from tests.compare import to_multiset, sql_rows


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_active_users(spark, folder):
    exact = sql_rows(
        folder,
        """
        WITH events AS (
            SELECT user_id, updated_at::DATE AS day
            FROM (FROM todos UNION ALL BY NAME FROM post_comments UNION ALL BY NAME FROM posts)
            WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
        )
        SELECT day, count(*), count(DISTINCT user_id),
            (SELECT count(DISTINCT user_id) FROM events WHERE day BETWEEN e.day - 6 AND e.day)
        FROM events e GROUP BY day ORDER BY day""",
    )
    estimated = sorted(estimates.approx_active_users(spark, folder).collect())
    for row, (date, num_records, daily_users, weekly_users) in zip(
        estimated, exact, strict=True
    ):
        assert (row.activity_date, row.num_records) == (date, num_records)
        assert is_close(row.day_users, daily_users) and is_close(
            row.week_users, weekly_users
        )


def test_large_distinct_counts_are_close_and_ignore_duplicates_and_order(spark):
    def estimate_distinct(df):
        date = F.date_add(F.lit(day(1)), (F.col("id") % 2).cast("int"))
        return sorted(
            trailing_distinct(df, date, F.col("id")).drop("num_records").collect()
        )

    users_df = spark.range(200_000)
    first, second = estimate_distinct(users_df)
    assert is_close(first.in_day, 100_000) and is_close(second.in_window, 200_000)
    assert estimate_distinct(
        users_df.union(users_df.filter("id > 5000")).repartition(7)
    ) == [first, second]


def test_photo_size_quantiles(spark, folder):
    sizes = dict(
        sql_rows(
            folder,
            """SELECT date_trunc('month', updated_at)::DATE, list(size_kb) FROM photos
            WHERE size_kb IS NOT NULL AND updated_at IS NOT NULL GROUP BY 1""",
        )
    )
    estimated = estimates.approx_photo_size_quantiles(spark, folder).collect()
    assert to_multiset([row[:2] for row in estimated]) == to_multiset(
        [(m, p) for m in sizes for p in (50, 90, 99)]
    )
    for month, percentile, count, size in estimated:
        assert count == len(sizes[month]) and size in sizes[month]
        assert sum(s < size for s in sizes[month]) <= (percentile / 100 + 0.001) * count
        assert (
            sum(s <= size for s in sizes[month]) >= (percentile / 100 - 0.001) * count
        )


def test_quantiles_when_input_exceeds_sketch_capacity(spark):
    count, base = 1_000_000, 2**60
    values_df = spark.range(base, base + count, numPartitions=5)
    for row in quantiles_by(values_df, F.lit("all"), F.col("id")).collect():
        assert abs((row.value - base) / count - row.percentile / 100) <= 0.001


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    n = F.col("id")
    key = F.when(n % 100 == 0, -1).when(n < 4900, -2).when(n > 700_000, -3).otherwise(n)
    df = spark.range(1_000_000, numPartitions=5).select(key.alias("key"))
    hot_keys = {
        row.key_value: row.estimated_rows
        for row in frequent_values(df, "key").collect()
    }
    assert set(hot_keys) == {-1, -3}
    assert abs(hot_keys[-1] - 10_000) <= 1000 and abs(hot_keys[-3] - 297_000) <= 1000


def test_hot_keys(spark, folder):
    estimated = estimates.approx_hot_keys(spark, folder).collect()
    for column in estimates.HOT_KEY_COLUMNS:
        query = (
            f"SELECT {column} FROM {column.split('.')[0]} WHERE {column} IS NOT NULL"
        )
        exact = Counter(value for (value,) in sql_rows(folder, query))
        total = exact.total()
        hot_keys = {row.key_value: row for row in estimated if row.subject == column}
        assert {key for key, count in exact.items() if 100 * count >= total} <= set(
            hot_keys
        )
        for key, row in hot_keys.items():
            assert row.total_rows == total and 200 * exact[key] >= total
            assert 200 * abs(row.estimated_rows - exact[key]) <= total


def test_column_profile(spark, folder):
    profile = estimates.approx_column_profile(spark, folder).collect()
    assert len({row[:2] for row in profile}) == len(profile) == 18
    for table, column, *exact_stats, estimate in profile:
        max_length_sql = (
            f"max(length({column}))" if column in ("title", "body", "url") else "NULL"
        )
        stats_sql = f"count(*), count(*) - count({column}), {max_length_sql}, count(DISTINCT {column})"
        ((*expected, distinct_count),) = sql_rows(
            folder, f"SELECT {stats_sql} FROM {table}"
        )
        assert exact_stats == expected
        assert is_close(estimate, distinct_count) and (estimate == 0) == (
            distinct_count == 0
        )


def test_review_sample(spark, folder):
    sample = estimates.review_sample(spark, folder).collect()
    population = sql_rows(
        folder,
        """SELECT 'todos' AS source, * FROM todos
        UNION ALL BY NAME SELECT 'post_comments' AS source, * FROM post_comments""",
    )
    assert to_multiset(sample) <= to_multiset(population)
    for source in ("todos", "post_comments"):
        timestamps = [row[5] for row in population if row[0] == source]
        sampled_timestamps = [row.updated_at for row in sample if row.source == source]
        assert len(sampled_timestamps) == min(200, len(timestamps))
        for cutoff in filter(None, sampled_timestamps):
            cdf_values = [
                sum(bool(t) and t < cutoff for t in ts) / len(ts)
                for ts in (timestamps, sampled_timestamps)
            ]
            assert abs(cdf_values[0] - cdf_values[1]) <= 0.2

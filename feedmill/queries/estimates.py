"""Approximate aggregates, samples and ML jobs, tested against bounds instead of reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.models import revenue_range, segments
from feedmill.models.completion import score_todos, train_completion_model
from feedmill.operators import sketches
from feedmill.operators.sampling import sample_rows
from feedmill.operators.stack import union_tables
from feedmill.queries.common import scratch_warehouse
from feedmill.queries.marts import load_activity
from feedmill.sources.tables import load_table, load_tables

HOT_KEY_COLUMNS = (
    "photos.album_id",
    "post_comments.post_id",
    "post_comments.user_id",
    "todos.user_id",
)
REVIEW_SAMPLE_SIZE = 200
TRAINING_CUTOFF = "2024-06-01"


def approx_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of active users for each day and its trailing week."""
    tables = load_tables(spark, sf_dir, "todos", "post_comments", "posts")
    active_users = sketches.trailing_distinct(
        union_tables(tables), F.to_date("updated_at"), F.col("user_id")
    )
    return active_users.toDF("activity_date", "num_records", "day_users", "week_users")


def approx_photo_size_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of photo size for each month."""
    month = F.trunc(F.to_date("updated_at"), "month")
    quantiles = sketches.quantiles_by(
        load_table(spark, sf_dir, "photos"), month, F.col("size_kb")
    )
    return quantiles.toDF("month_start", "percentile", "photo_count", "size_kb")


def approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the album, post and user ids that account for about 1% or more of a table's rows."""

    def find_hot_keys(qualified_name: str) -> DataFrame:
        table, key = qualified_name.split(".")
        hot_keys = sketches.frequent_values(load_table(spark, sf_dir, table), key)
        return hot_keys.select(F.lit(qualified_name).alias("subject"), "*")

    return union_tables(
        [find_hot_keys(qualified_name) for qualified_name in HOT_KEY_COLUMNS]
    )


def approx_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each column of the four raw tables: nulls, max length and approx. distinct count."""
    tables = load_tables(spark, sf_dir, "todos", "post_comments", "albums", "photos")
    return sketches.profile_columns(tables)


def review_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a uniform random sample of todos and another of comments for manual review."""
    tables = load_tables(spark, sf_dir, "todos", "post_comments")
    samples = union_tables(
        {name: sample_rows(df, REVIEW_SAMPLE_SIZE) for name, df in tables.items()},
        "source",
    )
    return samples.select("source", *samples.columns[:-1])


def todo_completion_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on labeled todos updated before the cutoff, save the model and score the rest."""
    todos = load_table(spark, sf_dir, "todos")
    warehouse = scratch_warehouse(spark)
    is_before_cutoff = F.col("updated_at") < F.lit(TRAINING_CUTOFF).cast(
        "timestamp_ntz"
    )
    is_training_row = (is_before_cutoff & F.col("completed").isNotNull()).eqNullSafe(
        True
    )
    train_completion_model(todos.filter(is_training_row), warehouse)
    return score_todos(todos.filter(~is_training_row).drop("updated_at"), warehouse)


def user_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster users into five segments by their todo, comment, post and album counts."""
    return segments.user_segments(load_activity(spark, sf_dir))


def revenue_expected_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the latest 28 daily revenue totals with the range predicted from earlier days."""
    return revenue_range.revenue_expected_range(load_table(spark, sf_dir, "revenue"))

"""User activity marts: todos and comments aggregated by source and by user."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.operators.stack import union_tables

ACTIVITY_COUNTS = ("todo_count", "completed_count", "comment_count")


def source_summary(
    merged: DataFrame, source_column: str = "source", user_column: str = "user_id"
) -> DataFrame:
    """Return the row count and exact distinct user count for each source in a unioned table."""
    return merged.groupBy(source_column).agg(
        F.count("*").alias("num_records"),
        F.count_distinct(user_column).alias("num_users"),
    )


def count_rows_per_user(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per non-null ``user_id``, with one count column named after each table."""
    events = union_tables(
        {name: table.select("user_id") for name, table in tables.items()}, "source"
    )
    counts = (F.count_if(F.col("source") == name).alias(name) for name in tables)
    return events.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(*counts)


def user_activity_mart(todos: DataFrame, comments: DataFrame) -> DataFrame:
    """Return todo, completed and comment counts and completion rate per user in either table."""
    return activity_by_user(
        todos.select("user_id", "completed"), comments.select("user_id")
    )


def activity_by_user(
    todos: DataFrame, comments: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Build the activity mart, adding ``extra_aggs`` over the columns of both inputs.

    Unioning the inputs avoids a join, needs only one shuffle after partial aggregation, and
    supports streaming DataFrames.
    """
    events = union_tables(
        [
            todos.withColumn("_is_todo", F.lit(True)),
            comments.withColumn("_is_todo", F.lit(False)),
        ]
    )
    todo_count = F.count_if("_is_todo")
    completed_count = F.count_if("completed")
    return (
        events.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            todo_count.alias("todo_count"),
            completed_count.alias("completed_count"),
            F.try_divide(completed_count, todo_count).alias("completion_rate"),
            F.count_if(~F.col("_is_todo")).alias("comment_count"),
            *extra_aggs,
        )
    )

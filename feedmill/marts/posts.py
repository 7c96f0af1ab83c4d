"""Post marts: author enrichment and post and comment metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.totals import or_zero
from feedmill.operators.joins import enrich_with_child_stats, lookup_join
from feedmill.storage.scratch import materialize


def enrich_posts(
    posts: DataFrame, users: DataFrame, keep_unmatched: bool = False
) -> DataFrame:
    """Join each post to its author's cleaned user record."""
    return lookup_join(posts, users, "user_id", "id", keep_unmatched, suffix="_user")


def user_stats(posts: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Return the post count and average post length in characters for each author.

    Pass the cleaned ``users`` as a lookup table unless ``posts`` is already enriched.
    """
    author_columns = ["user_id", "full_name", "company"]
    avg_chars = F.try_divide("total_chars", "body_count").alias("avg_chars")
    return _author_totals(posts, users, author_columns).select(
        *author_columns, "post_count", avg_chars
    )


def company_stats(posts: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Return the author count, post count and average post length for each company.

    Null companies form a single group. Takes the same inputs as ``user_stats``.
    """
    author_totals = _author_totals(posts, users, ["user_id", "company"])
    return author_totals.groupBy("company").agg(
        F.count_distinct("user_id").alias("user_count"),
        F.sum("post_count").alias("post_count"),
        F.try_divide(F.sum("total_chars"), F.sum("body_count")).alias("avg_chars"),
    )


def text_totals(count_alias: str) -> list[Column]:
    """Return additive aggregates: row count, non-null body count and total body length."""
    return [
        F.count("*").alias(count_alias),
        F.count("body").alias("body_count"),
        F.sum(F.length("body")).alias("total_chars"),
    ]


def _author_totals(
    posts: DataFrame, users: DataFrame | None, author_columns: list[str]
) -> DataFrame:
    """Aggregate posts per author before joining to users, to avoid shuffling post bodies."""
    if users is None:
        return posts.groupBy(author_columns).agg(*text_totals("post_count"))
    totals = posts.groupBy("user_id").agg(*text_totals("post_count"))
    return totals.join(users.withColumnRenamed("id", "user_id"), "user_id")


def posts_analytics(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return comment metrics per post and author.

    Includes comment, commenter and author reply counts, average comment length and the latest
    comment time. Comments are scanned once and pre-aggregated by post and commenter.
    """
    post_authors = posts.select(
        F.col("id").alias("post_id"), F.col("user_id").alias("author_id")
    )
    post_authors = post_authors.filter(F.col("post_id").isNotNull())
    commenter_totals = comments.groupBy("post_id", "user_id").agg(
        *text_totals("comments"), F.max("updated_at").alias("last_at")
    )
    commenter_totals = materialize(commenter_totals, "commenters")
    reply_counts = commenter_totals.select("post_id", "user_id", "comments")
    reply_counts = reply_counts.toDF("post_id", "author_id", "author_comments")
    post_stats = enrich_with_child_stats(
        post_authors.distinct().join(reply_counts, ["post_id", "author_id"], "left"),
        commenter_totals,
        parent_key="post_id",
        child_key="post_id",
        totals={"comment_count": F.sum("comments"), "commenters": F.count("user_id")},
        others={
            "avg_comment_chars": F.try_divide(
                F.sum("total_chars"), F.sum("body_count")
            ),
            "last_comment_at": F.max("last_at"),
        },
        keys_like=post_authors,
    )
    return post_stats.select(
        "post_id",
        "author_id",
        "comment_count",
        "commenters",
        or_zero("author_comments").alias("author_comments"),
        "avg_comment_chars",
        "last_comment_at",
    )

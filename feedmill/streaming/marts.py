"""Streaming jobs that update marts incrementally instead of rebuilding them nightly.

Each batch is partially aggregated before the shuffle, so a hot user or album key sends only a few
rows to the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmill.functions.totals import sum_or_zero
from feedmill.marts.activity import activity_by_user
from feedmill.marts.posts import enrich_posts, text_totals
from feedmill.marts.users import current_users
from feedmill.operators.joins import probe_join
from feedmill.operators.stack import union_tables
from feedmill.storage.scratch import materialize, materialized
from feedmill.storage.warehouse import Warehouse
from feedmill.streaming.runner import IdempotentBatchWriter, start_stream, start_upserts

USER_ACTIVITY = "live_user_activity"
ENRICHED_ALBUMS = "live_enriched_albums"
ENRICHED_POSTS = "live_enriched_posts"
COMPANY_STATS = "live_company_stats"
COMPANY_AUTHORS = "live_company_authors"

_COMPANY_SUMS = ("user_count", "post_count", "body_count", "total_chars")


def stream_user_activity_mart(
    todos: DataFrame,
    comments: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each user's todo and comment counts, completion rate and last activity time."""
    mart = activity_by_user(
        todos.select("user_id", "completed", "updated_at"),
        comments.select("user_id", "updated_at"),
        F.max("updated_at").alias("last_active_at"),
    )
    return start_upserts(mart, warehouse, USER_ACTIVITY, ["user_id"], every)


def stream_album_enrichment(
    albums: DataFrame, photos: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each album's latest owner and title, along with its photo count and total size.

    A stream-stream join would hold every photo in state. Aggregating the union needs only one
    state entry per album, which also accumulates photos that arrive before their album row.
    """
    events = union_tables(
        [
            albums.select(
                "id", F.struct("updated_at", "user_id", "title").alias("album")
            ),
            photos.select(F.col("album_id").alias("id"), "size_kb"),
        ]
    )
    enriched = (
        events.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.max("album").alias("newest"),
            F.count_if(F.isnull("album")).alias("photo_count"),
            sum_or_zero("size_kb").alias("total_kb"),
        )
        .filter(F.col("newest").isNotNull())
        .select("id", "newest.user_id", "newest.title", "photo_count", "total_kb")
    )
    return start_upserts(enriched, warehouse, ENRICHED_ALBUMS, ["id"], every)


def stream_company_stats(
    posts: DataFrame, users: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append incoming posts enriched with the author's company, and update company statistics.

    ``users`` is a static table, read once when the stream starts. Posts by unknown users are
    dropped. Statistics are stored as running totals, and a table of previously counted authors
    keeps ``user_count`` exact without collecting all of a company's authors in one place.
    """
    companies = materialize(current_users(users, "company"), "companies")

    def write_batch(batch_df: DataFrame, writer: IdempotentBatchWriter) -> None:
        version = writer.append(ENRICHED_POSTS, enrich_posts(batch_df, companies))
        authors = _aggregate_authors(warehouse.read_written([version]), warehouse)
        with materialized(authors, "authors") as authors:
            # Write the authors last, so a retried batch still identifies its own authors as new.
            writer.upsert(
                COMPANY_STATS, _merge_company_stats(authors, warehouse), ["company"]
            )
            writer.append(COMPANY_AUTHORS, authors.filter("is_new").select("author"))

    return start_stream(posts, warehouse, COMPANY_STATS, write_batch, every=every)


def _aggregate_authors(posts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compute per-author totals for a batch and flag authors not yet counted for their company."""
    authors = posts.groupBy(F.struct("user_id", "company").alias("author"))
    authors = authors.agg(*text_totals("post_count"))
    if not warehouse.exists(COMPANY_AUTHORS):
        return authors.withColumn("is_new", F.lit(True))
    existing_authors = warehouse.read(COMPANY_AUTHORS).withColumn(
        "is_new", F.lit(False)
    )
    return probe_join(authors, existing_authors, "author").fillna({"is_new": True})


def _merge_company_stats(authors: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add a batch's author totals to the stored statistics, returning only affected companies."""
    increments = authors.withColumns(
        {
            "company": F.col("author.company"),
            "user_count": F.col("is_new").cast("bigint"),
        }
    )
    existing_stats = (
        [warehouse.read(COMPANY_STATS)] if warehouse.exists(COMPANY_STATS) else []
    )
    sums = [F.sum(name).alias(name) for name in _COMPANY_SUMS]
    return (
        union_tables([increments, *existing_stats])
        .groupBy("company")
        .agg(*sums, F.count("author").alias("authors_in_batch"))
        .filter(F.col("authors_in_batch") > 0)
        .drop("authors_in_batch")
        .withColumn("avg_chars", F.try_divide("total_chars", "body_count"))
    )

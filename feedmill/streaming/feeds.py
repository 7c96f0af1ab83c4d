"""Streaming jobs that append to feed tables, upsert them, or load them from API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from feedmill.operators.latest import latest_per_key
from feedmill.operators.stack import union_tables
from feedmill.session import as_schema
from feedmill.sources.json_pages import parse_pages, cast_record
from feedmill.sources.responses import logged_dates, filter_by_endpoints
from feedmill.storage.scratch import materialized
from feedmill.storage.warehouse import DELETED, Warehouse
from feedmill.streaming.runner import IdempotentBatchWriter, start_stream, start_upserts

MERGED_FEED = "live_merged_feed"
LATEST_TODOS = "live_latest_todos"
COMMENTS = "live_comments"

_COMMENT_SCHEMA = "id bigint, user_id bigint, post_id bigint, body string"
_PAGE_KEY = ["run_date", "page_no"]
_RESPONSE_KEY = [*_PAGE_KEY, "attempt"]
_RESPONSE_COLUMNS = [*_RESPONSE_KEY, "url", "status", "problem"]


def stream_merged_feed(
    todos: DataFrame,
    comments: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append both streams to one table exactly once, tagging each row with its source name."""
    return start_stream(
        union_tables(
            {"todos": todos, "post_comments": comments}, source_column="source"
        ),
        warehouse,
        MERGED_FEED,
        lambda batch_df, writer: writer.append(MERGED_FEED, batch_df),
        every=every,
    )


def stream_latest_todos(
    todos: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each todo, regardless of arrival order."""
    latest_todos = latest_per_key(
        todos, ["id"], ["updated_at", "completed", "user_id", "title"]
    )
    return start_upserts(latest_todos, warehouse, LATEST_TODOS, ["id"], every)


def stream_comments(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the records from all pages of the comments endpoint; see ``stream_records``."""
    return stream_records(
        responses, warehouse, "comments", _COMMENT_SCHEMA, COMMENTS, every
    )


def responses_table_name(table: str) -> str:
    """Return the name of the table that tracks the responses processed by ``stream_records``."""
    return f"{table}_responses"


def stream_records(
    responses: DataFrame,
    warehouse: Warehouse,
    endpoint: str,
    schema: StructType | str,
    table: str,
    every: str | None = None,
) -> StreamingQuery:
    """Sync ``table`` with the records from an endpoint's valid pages as responses are logged.

    A higher attempt replaces its page's rows no matter how late it arrives, or deletes them if it
    is invalid. Lower attempts and duplicate deliveries leave the records unchanged. Each distinct
    response is recorded once in ``responses_table_name(table)``, with its ``problem`` if invalid.
    That table also tracks the latest attempt per page, so no response body is held in state. Each
    batch is read and parsed once, and touches only its own date partitions of the responses table.
    """
    schema, responses_table = as_schema(schema), responses_table_name(table)

    def write_batch(batch_df: DataFrame, writer: IdempotentBatchWriter) -> None:
        with materialized(_parse_batch(batch_df, schema), "batch") as parsed:
            attempts = parsed.filter(F.coalesce("position", F.lit(0)) == 0).select(
                *_RESPONSE_COLUMNS
            )
            run_dates = logged_dates(attempts)
            attempts = attempts.withColumn("is_new", F.lit(True))
            if warehouse.exists(responses_table):
                existing = warehouse.read(responses_table).filter(
                    F.col("run_date").isin(run_dates)
                )
                attempts = attempts.unionByName(
                    existing.withColumn("is_new", F.lit(False))
                )

            latest = F.max(
                F.struct("attempt", (~F.col("is_new")).alias("applied"))
            ).alias("newest")
            pending = (
                attempts.groupBy(_PAGE_KEY).agg(latest).filter("NOT newest.applied")
            )
            updates = parsed.join(
                pending.select(*_PAGE_KEY, "newest.attempt"), _RESPONSE_KEY, "left_semi"
            )
            is_deleted = F.isnull("position").alias(DELETED)
            updates = updates.select(*_PAGE_KEY, "position", "record.*", is_deleted)
            # Write the responses table last, so a retried batch still reads its previous contents.
            writer.upsert(table, updates, _PAGE_KEY)
            writer.replace_days(
                responses_table,
                attempts.drop("is_new").dropDuplicates(_RESPONSE_KEY),
                run_dates,
            )

    return start_stream(
        filter_by_endpoints(responses, endpoint),
        warehouse,
        table,
        write_batch,
        every=every,
    )


def _parse_batch(batch_df: DataFrame, schema: StructType) -> DataFrame:
    """Deduplicate responses and parse them to one row per record, or one row if they have none."""
    responses = batch_df.repartition(*_RESPONSE_KEY).dropDuplicates(_RESPONSE_KEY)
    exploded = F.posexplode_outer("records").alias("position", "record")
    records = parse_pages(responses, schema.names).select(*_RESPONSE_COLUMNS, exploded)
    return records.withColumn("record", cast_record(F.col("record"), schema))

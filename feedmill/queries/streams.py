"""Queries that run the streaming jobs to completion over a replay of the stored tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedmill.queries.common import scratch_warehouse
from feedmill.queries.marts import USER_ACTIVITY_MART_SQL
from feedmill.queries.shared_sql import (
    CHANGE_ALERT_COLUMNS,
    COMPANIES_CTE,
    RESPONSES_CTE,
    fields_sql,
)
from feedmill.session import JobPool
from feedmill.sources.tables import load_table
from feedmill.streaming.catalog import STREAMS
from feedmill.streaming.replay import replay


def _replay_stream(
    spark: SparkSession, folder: str, name: str, wanted: str = "true"
) -> DataFrame:
    """Replay a job's input rows that match the ``wanted`` predicate and return its output table."""
    stream = STREAMS[name]
    warehouse = scratch_warehouse(spark)
    read_table = partial(load_table, spark, folder)
    with JobPool(spark) as pool:
        inputs = [read_table(table).filter(wanted) for table in stream.streamed]
        input_streams = dict(zip(stream.streamed, pool.map(replay, inputs)))
    stream.start(input_streams.get, read_table, warehouse).awaitTermination()
    return warehouse.read(stream.table)


def stream_json_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all comment responses, which may arrive out of order, and return the stored rows."""
    return _replay_stream(spark, sf_dir, "comments", "endpoint = 'comments'")


STREAM_JSON_INGEST_SQL = f"""
WITH {RESPONSES_CTE}
SELECT run_date, page_no, position,
    {fields_sql(id="BIGINT", user_id="BIGINT", post_id="BIGINT", body="VARCHAR")}
FROM records WHERE endpoint = 'comments'
"""


def stream_merged_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the todo and comment streams to a single table."""
    return _replay_stream(spark, sf_dir, "merged_feed")


STREAM_MERGED_FEED_SQL = """
SELECT * EXCLUDE (source), source FROM (
    SELECT *, 'todos' AS source FROM todos
    UNION ALL BY NAME SELECT *, 'post_comments' AS source FROM post_comments
)
"""


def stream_latest_todos(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert todos per micro-batch, keeping the latest version of each."""
    return _replay_stream(spark, sf_dir, "latest_todos")


STREAM_LATEST_TODOS_SQL = """
SELECT * FROM todos WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, completed DESC NULLS LAST,
        user_id DESC NULLS LAST, title DESC NULLS LAST
) = 1
"""


def stream_user_activity_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the user activity mart from the todo and comment streams."""
    return _replay_stream(spark, sf_dir, "user_activity")


STREAM_USER_ACTIVITY_MART_SQL = f"""
SELECT * FROM ({USER_ACTIVITY_MART_SQL}) JOIN (
    SELECT user_id, max(updated_at) AS last_active_at
    FROM (FROM todos UNION ALL BY NAME FROM post_comments) GROUP BY user_id
) USING (user_id)
"""


def stream_album_enrichment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update albums and their photo statistics from the album and photo streams."""
    return _replay_stream(spark, sf_dir, "enriched_albums")


STREAM_ALBUM_ENRICHMENT_SQL = """
SELECT id, user_id, title, coalesce(n, 0) AS photo_count, coalesce(kb, 0)::BIGINT AS total_kb
FROM albums
LEFT JOIN (SELECT album_id, count(*) AS n, sum(size_kb) AS kb FROM photos GROUP BY ALL)
    ON album_id = id
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, user_id DESC NULLS LAST,
        title DESC NULLS LAST
) = 1
"""


def stream_company_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update each company's statistics from the post stream."""
    stats = _replay_stream(spark, sf_dir, "company_stats")
    return stats.select("company", "user_count", "post_count", "avg_chars")


STREAM_COMPANY_STATS_SQL = f"""
WITH {COMPANIES_CTE}
SELECT company, count(DISTINCT user_id) AS user_count, count(*) AS post_count,
    avg(length(body)) AS avg_chars
FROM posts JOIN companies USING (user_id) GROUP BY company
"""


def stream_revenue_alert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily revenue and 5% change alerts, updating both for late-arriving entries."""
    return _replay_stream(spark, sf_dir, "revenue_alerts")


STREAM_REVENUE_ALERT_SQL = f"""
SELECT period, entries, {CHANGE_ALERT_COLUMNS} FROM (
    SELECT period, count(*) AS entries, sum(amount) AS total,
        lag(sum(amount)) OVER (ORDER BY period) AS previous
    FROM revenue WHERE period IS NOT NULL AND amount IS NOT NULL GROUP BY period
)
"""


def stream_null_spike_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the daily null rate of ``user_id`` in comments against the previous day's rate."""
    return _replay_stream(spark, sf_dir, "null_spikes")


STREAM_NULL_SPIKE_MONITOR_SQL = """
SELECT activity_date, n AS num_records, missing / n AS null_rate,
    missing_before / n_before AS baseline_rate,
    10 * (missing * n_before - missing_before * n) <= n * n_before AS passed
FROM (
    SELECT *, lag(n, 1, 1) OVER days AS n_before, lag(missing, 1, 0) OVER days AS missing_before
    FROM (
        SELECT updated_at::DATE AS activity_date, count(*) AS n, n - count(user_id) AS missing
        FROM post_comments WHERE updated_at IS NOT NULL GROUP BY activity_date
    )
    WINDOW days AS (ORDER BY activity_date)
)
"""

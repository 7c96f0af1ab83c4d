"""Incremental jobs on the daily feeds: validation, quarantine, change data capture and upserts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.incremental import activity_mart
from feedmill.incremental.gated import publish_validated
from feedmill.incremental.history import extend_user_history
from feedmill.incremental.merge import merge_fetched, init_merged_table
from feedmill.incremental.quarantine import load_with_quarantine
from feedmill.operators.snapshots import build_calendar, diff_snapshots
from feedmill.queries.common import load_responses, scratch_warehouse
from feedmill.queries.shared_sql import (
    RESPONSES_CTE,
    field_sql,
    fields_sql,
    explode_fields_sql,
)
from feedmill.sources.fetches import daily_snapshots
from feedmill.sources.json_pages import ParsedLog
from feedmill.sources.tables import load_table
from feedmill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

TODO_SCHEMA = "id bigint, user_id bigint, title string, completed boolean"
PHOTO_SCHEMA = "album_id bigint, url string, size_kb bigint"

_TODO_FIELDS = fields_sql(
    id="BIGINT", user_id="BIGINT", title="VARCHAR", completed="BOOLEAN"
)


def validated_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the validation outcome and resulting live version for each fetch of four feeds."""
    tables = {name: f"raw_{name}" for name in ("todos", "comments", "albums", "posts")}
    responses = load_responses(spark, sf_dir)
    decisions = publish_validated(
        responses, scratch_warehouse(spark), tables, "user_id"
    )
    return decisions.select(
        "endpoint", "run_date", "outcome", "live_date", "live_records"
    )


VALIDATED_PUBLISH_SQL = f"""
WITH RECURSIVE {RESPONSES_CTE},
figures AS (
    SELECT endpoint, run_date, succeeded, num_records AS n, count(field) AS present,
        num_records - count(kind) AS missing,
        row_number() OVER (PARTITION BY endpoint ORDER BY run_date) AS step
    FROM fetches LEFT JOIN (SELECT * FROM ({explode_fields_sql("loaded")}) WHERE field = 'user_id')
        USING (endpoint, run_date)
    WHERE endpoint IN ('todos', 'comments', 'albums', 'posts')
    GROUP BY endpoint, run_date, succeeded, num_records
),
decisions(endpoint, step, run_date, outcome, live_date, live_records, live_missing) AS (
    SELECT DISTINCT endpoint, 0::BIGINT, NULL::DATE, '', NULL::DATE, NULL::BIGINT, 0::BIGINT
    FROM figures
    UNION ALL
    SELECT endpoint, step, run_date, verdict, if(verdict = 'published', run_date, live_date),
        if(verdict = 'published', n, live_records), if(verdict = 'published', missing, live_missing)
    FROM (
        SELECT f.*, live_date, live_records, live_missing, CASE
            WHEN NOT succeeded THEN 'fetch_failed'
            WHEN n = 0 THEN 'no_rows'
            WHEN present = 0 THEN 'missing_column'
            WHEN 10 * (missing * coalesce(live_records, 1) - live_missing * n)
                > n * coalesce(live_records, 1) THEN 'null_spike'
            ELSE 'published' END AS verdict
        FROM decisions d JOIN figures f ON f.endpoint = d.endpoint AND f.step = d.step + 1
    )
)
SELECT endpoint, run_date, outcome, live_date, live_records FROM decisions WHERE step > 0
"""


def ingest_with_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest photos from all fetches, and return both the loaded and the quarantined rows."""
    warehouse = scratch_warehouse(spark)
    responses = load_responses(spark, sf_dir, "photos")
    load_with_quarantine(responses, warehouse, "photos", PHOTO_SCHEMA, key="album_id")
    return warehouse.read("photos").select(
        "run_date", "page_no", "position", "outcome", "record.*"
    )


INGEST_WITH_QUARANTINE_SQL = f"""
WITH {RESPONSES_CTE},
judged AS (
    SELECT run_date, page_no, position,
        {fields_sql(album_id="BIGINT", url="VARCHAR", size_kb="BIGINT")},
        CASE WHEN album_id IS NULL AND json_type(record, '$.album_id') <> 'NULL'
                OR url IS NULL AND json_type(record, '$.url') <> 'NULL'
                OR size_kb IS NULL AND json_type(record, '$.size_kb') <> 'NULL' THEN 'wrong_type'
            WHEN album_id IS NULL THEN 'missing_key' ELSE 'loaded' END AS outcome
    FROM records WHERE endpoint = 'photos'
)
SELECT run_date, page_no, -1 AS position, if(accepted, 'bad_json', 'bad_status') AS outcome
FROM answers WHERE endpoint = 'photos' AND NOT usable
UNION ALL BY NAME SELECT run_date, page_no, position, outcome FROM judged WHERE outcome <> 'loaded'
UNION ALL BY NAME SELECT * FROM judged WHERE outcome = 'loaded'
"""


def snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the todos inserted, updated or deleted between consecutive successful fetches."""
    parsed = ParsedLog.of(load_responses(spark, sf_dir, "todos"), TODO_SCHEMA).stored()
    run_dates = parsed.succeeded_dates()
    snapshots = daily_snapshots(parsed.records(), run_dates, "id")
    changes = diff_snapshots(
        snapshots,
        build_calendar(spark, run_dates),
        ["id"],
        ["user_id", "title", "completed"],
    )
    with_latest_values = changes.withColumn("shown", F.coalesce("after", "before"))
    return with_latest_values.select("run_date", "id", "change", "shown.*")


SNAPSHOT_DIFF_SQL = f"""
WITH {RESPONSES_CTE},
steps AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS since
    FROM fetches WHERE succeeded AND endpoint = 'todos' QUALIFY since IS NOT NULL
),
snapshots AS (
    SELECT run_date AS seen_on, {_TODO_FIELDS} FROM loaded WHERE endpoint = 'todos' AND id NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, id ORDER BY page_no DESC, position DESC) = 1
)
SELECT run_date, id,
    CASE WHEN o.id IS NULL THEN 'inserted' WHEN n.id IS NULL THEN 'deleted' ELSE 'updated' END
        AS change,
    if(n.id IS NULL, o.user_id, n.user_id) AS user_id, if(n.id IS NULL, o.title, n.title) AS title,
    if(n.id IS NULL, o.completed, n.completed) AS completed
FROM (SELECT * FROM steps JOIN snapshots ON seen_on = since) o
FULL JOIN (SELECT * FROM steps JOIN snapshots ON seen_on = run_date) n USING (run_date, id)
WHERE (o.id, o.user_id, o.title, o.completed)
    IS DISTINCT FROM (n.id, n.user_id, n.title, n.completed)
"""


def _build_todos_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = scratch_warehouse(spark)
    init_merged_table(warehouse, "todos", load_table(spark, folder, "todos"))
    return warehouse


def todos_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all fetched todos into the stored table by id, and return the result."""
    warehouse = _build_todos_warehouse(spark, sf_dir)
    log.info(
        "%s", merge_fetched(load_responses(spark, sf_dir, "todos"), warehouse, "todos")
    )
    return warehouse.read("todos").drop("updated_at")


TODOS_UPSERT_SQL = f"""
WITH {RESPONSES_CTE},
fetched AS (
    SELECT {_TODO_FIELDS} FROM records WHERE endpoint = 'todos' AND id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY run_date DESC, page_no DESC, position DESC) = 1
)
SELECT *, if(id IN (SELECT id FROM todos), 'updated', 'inserted') AS action FROM fetched
UNION ALL SELECT id, user_id, title, completed, 'kept' FROM todos ANTI JOIN fetched USING (id)
"""


def activity_mart_incremental_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the activity mart with the fetched todos, and flag the changed rows."""
    warehouse = _build_todos_warehouse(spark, sf_dir)
    comments = load_table(spark, sf_dir, "post_comments")
    initial_version = activity_mart.build_activity_mart(warehouse, "todos", comments)
    merge_fetched(load_responses(spark, sf_dir, "todos"), warehouse, "todos")
    activity_mart.update_activity_mart(warehouse, "todos")
    mart = warehouse.read(activity_mart.MART_TABLE)
    return mart.withColumn(
        "changed", F.col(activity_mart.VERSION_COLUMN) > initial_version
    ).drop(activity_mart.VERSION_COLUMN)


def _activity_counts_sql(todos: str) -> str:
    return f"""
    SELECT user_id, count(is_todo) AS todo_count, count(*) FILTER (completed) AS completed_count,
        count(*) - count(is_todo) AS comment_count
    FROM (
        SELECT user_id, completed, true AS is_todo FROM {todos}
        UNION ALL SELECT user_id, NULL, NULL FROM post_comments
    )
    WHERE user_id IS NOT NULL GROUP BY user_id"""


ACTIVITY_MART_INCREMENTAL_UPDATE_SQL = f"""
SELECT n.*, n IS DISTINCT FROM o AS changed
FROM ({_activity_counts_sql(f"({TODOS_UPSERT_SQL})")}) n
LEFT JOIN ({_activity_counts_sql("todos")}) o ON o.user_id = n.user_id
"""


def user_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each user's name and company, with validity dates."""
    return extend_user_history(
        load_responses(spark, sf_dir, "users"), scratch_warehouse(spark)
    )


USER_HISTORY_SQL = f"""
WITH {RESPONSES_CTE},
steps AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS step,
        lead(run_date) OVER (ORDER BY run_date) AS next_date
    FROM fetches WHERE succeeded AND endpoint = 'users'
),
snapshots AS (
    SELECT run_date, {fields_sql(id="BIGINT")},
        nullif(trim({field_sql("name", "VARCHAR")}, ' '), '') AS full_name,
        nullif(trim({field_sql("company.name", "VARCHAR")}, ' '), '') AS company
    FROM loaded WHERE endpoint = 'users' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, id ORDER BY page_no DESC, position DESC) = 1
)
SELECT id, min(run_date) AS valid_from, last(next_date ORDER BY step) AS valid_to,
    full_name, company
FROM (
    SELECT *,
        step - row_number() OVER (PARTITION BY id, full_name, company ORDER BY step) AS stretch
    FROM snapshots JOIN steps USING (run_date)
)
GROUP BY id, full_name, company, stretch
"""

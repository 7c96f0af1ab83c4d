"""Queries that parse, profile and validate the logged JSON responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.configs import load_bundled_configs
from feedmill.plans.config import FetchedTable, select_tables
from feedmill.quality import feeds
from feedmill.queries.common import (
    COLUMNAR_FEEDS,
    load_record_feeds,
    load_responses,
    scratch_warehouse,
)
from feedmill.queries.shared_sql import (
    DATA_TYPE_EXPR,
    RESPONSES_CTE,
    field_sql,
    fields_sql,
    explode_fields_sql,
    cast_json_sql,
)
from feedmill.sources import fetches, json_pages
from feedmill.sources.json_forms import COLUMNS
from feedmill.sources.json_inference import profile_fields
from feedmill.sources.json_pages import ParsedLog

USER_SCHEMA = (
    "id bigint, name string, email string, company struct<name: string>, "
    "address struct<city: string, zipcode: string, geo: struct<lat: double, lng: double>>"
)
REVENUE_SCHEMA = "period string, amount double, user_id bigint, channel string"

EXPECTED_FIELDS = {
    "todos": ["id", "user_id", "title", "completed"],
    "comments": ["id", "user_id", "body"],
    "posts": ["id", "user_id", "body"],
    "albums": ["id", "user_id", "title"],
    "photos": ["album_id", "url", "size_kb"],
    "users": ["id", "name", "company"],
}
KEY_FIELDS = {
    "todos": ["id", "user_id"],
    "comments": ["id", "user_id"],
    "posts": ["id", "user_id"],
    "albums": ["id", "user_id"],
    "photos": ["album_id"],
    "users": ["id"],
}


def _expected_fields_sql(fields: dict[str, list[str]]) -> str:
    rows = ", ".join(
        str((endpoint, name)) for endpoint, names in fields.items() for name in names
    )
    return f"wanted(endpoint, field) AS (VALUES {rows})"


def json_to_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return flattened user records with their page and position, reporting rejected pages."""
    parsed = ParsedLog.of(load_responses(spark, sf_dir, "users"), USER_SCHEMA).stored()
    users = parsed.report_rejected(scratch_warehouse(spark)).records()
    return users.select(
        "run_date",
        "page_no",
        "position",
        "record.id",
        "record.name",
        "record.email",
        "record.address.city",
        "record.address.zipcode",
        "record.address.geo.*",
        F.col("record.company.name").alias("company_name"),
    )


JSON_TO_TABLE_SQL = f"""
WITH {RESPONSES_CTE}
SELECT run_date, page_no, position, {fields_sql(id="BIGINT", name="VARCHAR", email="VARCHAR")},
    {field_sql("address.city", "VARCHAR")} AS city,
    {field_sql("address.zipcode", "VARCHAR")} AS zipcode,
    {field_sql("address.geo.lat", "DOUBLE")} AS lat,
    {field_sql("address.geo.lng", "DOUBLE")} AS lng,
    {field_sql("company.name", "VARCHAR")} AS company_name
FROM records WHERE endpoint = 'users'
"""


def json_columns_to_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the columnar revenue feed into rows with their page and position.

    Rejected pages, including those with unequal column lengths, are reported.
    """
    responses = load_responses(spark, sf_dir, "revenue")
    parsed = ParsedLog.of(responses, REVENUE_SCHEMA, COLUMNS).stored()
    entries = parsed.report_rejected(scratch_warehouse(spark)).records()
    return entries.select("run_date", "page_no", "position", "record.*")


JSON_COLUMNS_TO_TABLE_SQL = f"""
WITH {RESPONSES_CTE}
SELECT run_date, page_no, position, {cast_json_sql("period", "VARCHAR")} AS period,
    {cast_json_sql("amount", "DOUBLE")} AS amount, {cast_json_sql("user_id", "BIGINT")} AS user_id,
    {cast_json_sql("channel", "VARCHAR")} AS channel
FROM (
    SELECT run_date, page_no,
        unnest(range(json_array_length(doc, '$.*')[1]::BIGINT))::INT AS position,
        unnest(doc -> '$.period[*]') AS period, unnest(doc -> '$.amount[*]') AS amount,
        unnest(doc -> '$.user_id[*]') AS user_id, unnest(doc -> '$.channel[*]') AS channel
    FROM answers WHERE endpoint = 'revenue' AND usable
)
"""


def rejected_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List pages to refetch because their latest response is invalid, with the URL and reason."""
    columnar_responses = load_responses(spark, sf_dir, *COLUMNAR_FEEDS)
    return json_pages.rejected_pages(load_record_feeds(spark, sf_dir)).unionByName(
        json_pages.rejected_pages(columnar_responses, COLUMNS)
    )


REJECTED_PAGES_SQL = f"""
WITH {RESPONSES_CTE}
SELECT endpoint, run_date, page_no, attempt, url, status, CASE
    WHEN NOT accepted THEN 'bad_status'
    WHEN endpoint = 'revenue' AND json_type(doc) = 'OBJECT'
        AND list_has_all(['ARRAY'], json_type(doc, '$.*')) THEN 'unequal_lengths'
    ELSE 'bad_json' END AS problem
FROM answers WHERE NOT usable
"""


def json_schema_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each feed's column names, order and types from all of its records."""
    return profile_fields(
        ParsedLog.of(load_record_feeds(spark, sf_dir)).records()
    ).drop("kinds")


JSON_SCHEMA_INFERENCE_SQL = f"""
WITH {RESPONSES_CTE}
SELECT endpoint, field,
    (row_number() OVER (PARTITION BY endpoint ORDER BY min((run_date, page_no, position, place)))
        - 1)::INT AS column_no,
    {DATA_TYPE_EXPR} AS data_type, count(*) AS present, count(kind) AS filled
FROM ({explode_fields_sql("records")}) GROUP BY endpoint, field
"""


def fetch_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the requested, retried, refused and unparseable pages in each fetch."""
    formats = dict.fromkeys(COLUMNAR_FEEDS, COLUMNS)
    return fetches.fetch_health(load_responses(spark, sf_dir), formats)


FETCH_HEALTH_SQL = f"""
WITH {RESPONSES_CTE}
SELECT endpoint, run_date, count(*) AS pages, sum(tries)::BIGINT AS requests,
    count(*) FILTER (tries > 1) AS retried_pages, count(*) FILTER (NOT accepted) AS refused_pages,
    count(*) FILTER (accepted AND NOT usable) AS unreadable_pages, bool_and(usable) AS succeeded,
    max(last_try) AS last_fetched_at
FROM answers JOIN (
    SELECT endpoint, run_date, page_no, count(DISTINCT attempt) AS tries,
        max(fetched_at) AS last_try
    FROM api_responses GROUP BY ALL
) USING (endpoint, run_date, page_no)
GROUP BY endpoint, run_date
"""


def check_row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each fetch is non-empty and flag row count changes of more than 5%."""
    return feeds.check_row_count(load_record_feeds(spark, sf_dir))


CHECK_ROW_COUNT_SQL = f"""
WITH {RESPONSES_CTE}
SELECT endpoint, run_date, num_records, num_records > 0 AS passed,
    lag(num_records) OVER (PARTITION BY endpoint ORDER BY run_date) AS previous,
    (num_records - previous) / nullif(previous, 0) AS ratio_change,
    coalesce(20 * abs(num_records - previous) > previous, false) AS alert
FROM fetches WHERE succeeded AND endpoint <> 'revenue'
"""


def check_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each fetch for missing fields that downstream consumers expect."""
    return feeds.check_columns(load_responses(spark, sf_dir), EXPECTED_FIELDS)


CHECK_COLUMNS_SQL = f"""
WITH {RESPONSES_CTE}, {_expected_fields_sql(EXPECTED_FIELDS)},
sent AS (SELECT DISTINCT endpoint, run_date, field, true AS found FROM ({explode_fields_sql("loaded")}))
SELECT endpoint, run_date, (count(*) - count(found))::INT AS observed,
    coalesce(string_agg(field, ',' ORDER BY field) FILTER (found IS NULL), '') AS missing,
    observed = 0 AS passed
FROM fetches JOIN wanted USING (endpoint) LEFT JOIN sent USING (endpoint, run_date, field)
WHERE succeeded GROUP BY endpoint, run_date
"""


def check_null_spike(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each fetch's key fields for a null rate spike relative to the previous fetch."""
    return feeds.check_null_spike(load_responses(spark, sf_dir), KEY_FIELDS)


CHECK_NULL_SPIKE_SQL = f"""
WITH {RESPONSES_CTE}, {_expected_fields_sql(KEY_FIELDS)},
counts AS (
    SELECT endpoint, run_date, field, nullif(num_records, 0) AS n,
        nullif(num_records, 0) - count(kind) AS missing
    FROM fetches JOIN wanted USING (endpoint)
    LEFT JOIN ({explode_fields_sql("loaded")}) USING (endpoint, run_date, field)
    WHERE succeeded GROUP BY endpoint, run_date, field, num_records
),
paired AS (
    SELECT *, coalesce(lag(n IGNORE NULLS) OVER earlier, 1) AS n_before,
        coalesce(lag(missing IGNORE NULLS) OVER earlier, 0) AS missing_before
    FROM counts WINDOW earlier AS (PARTITION BY endpoint, field ORDER BY run_date)
)
SELECT endpoint, run_date, field, missing / n AS null_rate,
    missing_before / n_before AS baseline_rate, null_rate - baseline_rate AS observed,
    coalesce(10 * (missing * n_before - missing_before * n) <= n * n_before, false) AS passed
FROM paired
"""


def check_field_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count values per fetch lost to JSON type mismatches with the daily jobs' declared schemas."""
    tables = select_tables(load_bundled_configs("activity_typed", "albums_typed"))
    schemas = {t.feed.endpoint: t.schema for t in tables if isinstance(t, FetchedTable)}
    return feeds.check_field_types(load_responses(spark, sf_dir), schemas)


_DECLARED_FIELDS = {
    "todos": ["id", "user_id", "title", "completed", "updated_at"],
    "comments": ["id", "user_id", "post_id", "body", "updated_at"],
    "albums": ["id", "user_id", "title", "updated_at"],
    "photos": ["album_id", "url", "size_kb", "updated_at"],
}

CHECK_FIELD_TYPES_SQL = f"""
WITH {RESPONSES_CTE}, {_expected_fields_sql(_DECLARED_FIELDS)}
SELECT endpoint, run_date, field, count(kind) AS filled,
    count(*) FILTER (NOT CASE
        WHEN field LIKE '%id' THEN kind = 'BIGINT'
        WHEN field = 'size_kb' THEN kind IN ('BIGINT', 'DOUBLE')
        WHEN field = 'completed' THEN kind = 'BOOLEAN'
        ELSE kind = 'VARCHAR' END) AS wrongly_typed,
    wrongly_typed = 0 AS passed
FROM (SELECT DISTINCT endpoint, run_date FROM records) JOIN wanted USING (endpoint)
LEFT JOIN ({explode_fields_sql("records")}) USING (endpoint, run_date, field)
GROUP BY endpoint, run_date, field
"""


def schema_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report added fields, removed fields and type changes between consecutive fetches."""
    return feeds.schema_drift_report(load_record_feeds(spark, sf_dir))


SCHEMA_DRIFT_REPORT_SQL = f"""
WITH {RESPONSES_CTE},
steps AS (
    SELECT endpoint, run_date, lag(run_date) OVER (PARTITION BY endpoint ORDER BY run_date) AS since
    FROM fetches WHERE succeeded AND num_records > 0 QUALIFY since IS NOT NULL
),
shapes AS (
    SELECT endpoint, run_date AS seen_on, field, {DATA_TYPE_EXPR} AS data_type
    FROM ({explode_fields_sql("loaded")}) GROUP BY endpoint, run_date, field
)
SELECT endpoint, run_date, field,
    CASE WHEN o.data_type IS NULL THEN 'added' WHEN n.data_type IS NULL THEN 'removed'
        ELSE 'retyped' END AS change,
    o.data_type AS old_type, n.data_type AS new_type
FROM (SELECT * FROM steps JOIN shapes USING (endpoint) WHERE seen_on = since) o
FULL JOIN (SELECT * FROM steps JOIN shapes USING (endpoint) WHERE seen_on = run_date) n
    USING (endpoint, run_date, field)
WHERE o.data_type IS DISTINCT FROM n.data_type
"""

"""DuckDB SQL fragments shared by the reference queries that compute expected results."""

from __future__ import annotations

# ``answers`` holds each page's latest attempt, ``fetches`` the status per endpoint and run date,
# ``records`` the records from valid pages and ``loaded`` the records from successful fetches.
RESPONSES_CTE = """
parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM api_responses
    QUALIFY row_number() OVER (PARTITION BY endpoint, run_date, page_no ORDER BY attempt DESC) = 1
),
answers AS (
    SELECT *, coalesce(status < 400, false) AS accepted, coalesce(status < 400 AND CASE
        WHEN endpoint = 'revenue' THEN json_type(doc) = 'OBJECT'
            AND list_has_all(['ARRAY'], json_type(doc, '$.*'))
            AND list_unique(json_array_length(doc, '$.*')) <= 1
        ELSE json_type(doc) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(doc, '$[*]'))
    END, false) AS usable
    FROM parsed
),
fetches AS (
    SELECT endpoint, run_date, bool_and(usable) AS succeeded,
        coalesce(sum(json_array_length(doc)) FILTER (usable), 0)::BIGINT AS num_records
    FROM answers GROUP BY ALL
),
records AS (
    SELECT endpoint, run_date, page_no,
        (generate_subscripts(json_extract(doc, '$[*]'), 1) - 1)::INT AS position,
        unnest(json_extract(doc, '$[*]')) AS record
    FROM answers WHERE usable AND endpoint <> 'revenue'
),
loaded AS (SELECT records.* FROM records JOIN fetches USING (endpoint, run_date) WHERE succeeded)
"""

# Aggregate expression that infers a field's data type from its values' JSON types (``kind``).
DATA_TYPE_EXPR = """CASE
    WHEN count(kind) = 0 THEN 'string'
    WHEN bool_and(kind = 'BIGINT') THEN 'bigint'
    WHEN bool_and(kind IN ('BIGINT', 'DOUBLE')) THEN 'double'
    WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
    WHEN bool_and(kind = 'OBJECT') THEN 'struct'
    WHEN bool_and(kind = 'ARRAY') THEN 'array'
    ELSE 'string' END"""

# The cleaned company name from each account's latest row; ties are broken by company, descending.
COMPANIES_CTE = """
companies AS (
    SELECT id AS user_id, nullif(trim(u.company.name, ' '), '') AS company
    FROM app_users u WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY updated_at DESC NULLS LAST, nullif(trim(u.company.name, ' '), '') DESC NULLS LAST
    ) = 1
)
"""

# Photo statistics for each distinct (album, owner) pair.
LISTINGS_CTE = """
listings AS (
    SELECT a.id, a.user_id, count(p.album_id) AS photo_count, avg(size_kb) AS avg_kb,
        coalesce(sum(size_kb), 0)::BIGINT AS total_kb
    FROM (SELECT DISTINCT id, user_id FROM albums WHERE id IS NOT NULL) a
    LEFT JOIN photos p ON p.album_id = a.id
    GROUP BY ALL
)
"""

# Output columns of a 5% change alert. Expects exact numeric ``total`` and ``previous`` columns.
CHANGE_ALERT_COLUMNS = """
    total::DOUBLE AS total, previous::DOUBLE AS previous,
    (total - previous)::DOUBLE / nullif(abs(previous), 0)::DOUBLE AS ratio_change,
    coalesce(20 * abs(total - previous) > abs(previous), false) AS alert
"""

_JSON_TYPES = {
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "BOOLEAN": "'BOOLEAN'",
    "VARCHAR": "'VARCHAR'",
}


def cast_json_sql(json_expr: str, sql_type: str) -> str:
    """Build SQL that casts a JSON value to ``sql_type``, returning null on a JSON type mismatch."""
    return (
        f"CASE WHEN json_type({json_expr}) IN ({_JSON_TYPES[sql_type]}) "
        f"THEN try_cast(({json_expr}) ->> '$' AS {sql_type}) END"
    )


def field_sql(path: str, sql_type: str) -> str:
    """Build SQL that extracts a possibly nested field from ``record`` as ``sql_type``."""
    return cast_json_sql(f"record -> '$.{path}'", sql_type)


def fields_sql(**types: str) -> str:
    """Build a select list that extracts the given top-level fields from ``record``."""
    return ", ".join(
        f"{field_sql(name, sql_type)} AS {name}" for name, sql_type in types.items()
    )


def explode_fields_sql(relation: str) -> str:
    """Build SQL that explodes each record into one row per top-level field.

    ``place`` is the field's position in the record and ``kind`` is its JSON type.
    """
    return f"""
    SELECT *, CASE
        WHEN json_type(value) = 'UBIGINT' AND try_cast(value AS BIGINT) IS NULL THEN 'DOUBLE'
        WHEN json_type(value) = 'UBIGINT' THEN 'BIGINT'
        ELSE nullif(json_type(value), 'NULL') END AS kind
    FROM (
        SELECT endpoint, run_date, page_no, position, unnest(json_keys(record)) AS field,
            generate_subscripts(json_keys(record), 1) AS place,
            unnest(json_extract(record, '$.*')) AS value
        FROM {relation}
    )"""


def latest_day_sql(*endpoints: str) -> str:
    """Build a subquery for the latest run date with a successful fetch of every given endpoint."""
    return f"""(
    SELECT max(run_date) FROM (
        SELECT run_date FROM fetches WHERE succeeded AND endpoint IN {list(endpoints)}
        GROUP BY run_date HAVING count(*) = {len(endpoints)}
    ))"""

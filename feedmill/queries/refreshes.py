"""Bundled join, aggregation, SQL and schema inference jobs, each run in an empty warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.configs import load_bundled_configs
from feedmill.functions.text import column
from feedmill.functions.totals import sum_or_zero
from feedmill.operators.metadata import table_metrics
from feedmill.operators.stack import union_tables
from feedmill.plans.refresh import Refresh
from feedmill.queries.common import (
    load_responses,
    refresh_from_log,
    refresh_from_stored,
    scratch_warehouse,
)
from feedmill.queries.shared_sql import (
    CHANGE_ALERT_COLUMNS,
    LISTINGS_CTE,
    RESPONSES_CTE,
    field_sql,
    fields_sql,
    latest_day_sql,
)
from feedmill.session import JobPool, case_sensitive, create_local_df

# The expression summed to compute each analytics table's control total.
_CONTROL_TOTALS = {
    "merged_data": "cast(completed AS int)",
    "final_analytics": "num_users",
    "enriched_albums": "photo_count",
    "album_stats": "photo_count",
    "user_activity_mart": "todo_count + comment_count",
    "album_engagement_mart": "total_photos",
}


def analytics_tables_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the six analytics tables and return each stored table's row count and control total."""
    warehouse = refresh_from_stored(spark, sf_dir, "analytics")
    return union_tables(
        [
            warehouse.read(name).agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("num_records"),
                sum_or_zero(F.expr(control_expr)).alias("control_total"),
            )
            for name, control_expr in _CONTROL_TOTALS.items()
        ]
    )


ANALYTICS_TABLES_REFRESH_SQL = f"""
WITH {LISTINGS_CTE},
merged AS (
    SELECT 'todos' AS source, user_id, completed FROM todos
    UNION ALL SELECT 'post_comments', user_id, NULL FROM post_comments
),
totals(table_name, num_records, total) AS (
    SELECT 'merged_data', count(*), count(*) FILTER (completed) FROM merged
    UNION ALL SELECT 'final_analytics', count(*), sum(n)
    FROM (SELECT count(DISTINCT user_id) AS n FROM merged GROUP BY source)
    UNION ALL SELECT 'enriched_albums', (SELECT count(*) FROM albums), count(*)
    FROM albums JOIN photos ON album_id = id
    UNION ALL SELECT 'album_stats', count(*), sum(photo_count) FROM listings
    UNION ALL SELECT 'user_activity_mart', count(DISTINCT user_id), count(user_id) FROM merged
    UNION ALL SELECT 'album_engagement_mart', count(DISTINCT user_id), sum(photo_count)
    FROM listings WHERE user_id IS NOT NULL
)
SELECT table_name, num_records, coalesce(total, 0)::BIGINT AS control_total FROM totals
"""


def user_posts_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the users and posts job, and return its statistics by user and by company."""
    warehouse = refresh_from_log(spark, sf_dir, "user_posts")
    schema = (
        "level string, user_id bigint, full_name string, company string, user_count bigint, "
        "post_count bigint, avg_chars double"
    )
    stats_dfs = [create_local_df(spark, [], schema)]
    if warehouse.exists("user_stats"):
        user_level_cols = {"level": F.lit("user"), "user_count": F.lit(1)}
        stats_dfs += [
            warehouse.read("user_stats").withColumns(user_level_cols),
            warehouse.read("company_stats").withColumn("level", F.lit("company")),
        ]
    return union_tables(stats_dfs)


USER_POSTS_REFRESH_SQL = f"""
WITH {RESPONSES_CTE},
chosen AS (SELECT * FROM records WHERE run_date = {latest_day_sql("users", "posts")}),
authors AS (
    SELECT {field_sql("id", "BIGINT")} AS user_id,
        nullif(trim({field_sql("name", "VARCHAR")}, ' '), '') AS full_name,
        nullif(trim({field_sql("company.name", "VARCHAR")}, ' '), '') AS company
    FROM chosen WHERE endpoint = 'users'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY page_no DESC, position DESC) = 1
),
enriched AS (
    SELECT * FROM authors JOIN (
        SELECT {fields_sql(user_id="BIGINT", body="VARCHAR")} FROM chosen WHERE endpoint = 'posts'
    ) USING (user_id)
)
SELECT if(grouping(user_id) = 0, 'user', 'company') AS level, user_id, full_name, company,
    count(DISTINCT user_id) AS user_count, count(*) AS post_count, avg(length(body)) AS avg_chars
FROM enriched GROUP BY GROUPING SETS ((user_id, full_name, company), (company))
"""


def revenue_alert_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate daily revenue with a SQL file and return the stored 5% change alerts."""
    return refresh_from_stored(spark, sf_dir, "revenue_alert").read("revenue_alerts")


REVENUE_ALERT_REFRESH_SQL = f"""
SELECT period, {CHANGE_ALERT_COLUMNS} FROM (
    SELECT period, sum(amount) AS total, lag(sum(amount)) OVER (ORDER BY period) AS previous
    FROM revenue WHERE period IS NOT NULL AND amount IS NOT NULL GROUP BY period
)
"""


def sql_transform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate monthly revenue for known and unknown users with a parameterized SQL file."""
    return refresh_from_stored(spark, sf_dir, "monthly_revenue").read("monthly_revenue")


MONTHLY_REVENUE_SQL = """
SELECT date_trunc('month', period)::DATE AS month_start,
    coalesce(user_id IN (SELECT id FROM app_users), false) AS known_user,
    count(*) AS entries, sum(amount)::DOUBLE AS total
FROM revenue WHERE period IS NOT NULL AND amount >= 0.01 GROUP BY 1, 2
"""


def empty_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows and columns of a table with no inputs, its copy and its union with todos."""
    warehouse = refresh_from_stored(spark, sf_dir, "placeholders")
    table_names = ("placeholder", "placeholder_copy", "combined")
    return table_metrics({name: warehouse.read(name) for name in table_names})


EMPTY_TABLE_SQL = """
SELECT 'combined' AS table_name, count(*) AS num_records,
    (SELECT count(*) FROM (DESCRIBE todos))::INT AS num_columns FROM todos
UNION ALL SELECT unnest(['placeholder', 'placeholder_copy']), 0, 0
"""


def inferred_schema_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest each feed's latest successful fetch with an inferred schema and profile its columns.

    Return one row per stored column with its position, data type, table row count and non-null
    count.
    """
    warehouse = scratch_warehouse(spark)
    responses = load_responses(spark, sf_dir)
    jobs = load_bundled_configs("service_feeds")

    def ingest_and_profile(name: str) -> list[dict]:
        manifest = Refresh(warehouse, jobs, name, responses=responses).run_latest()
        if manifest is None:
            return []
        entry = manifest.raise_on_failure().entries[name]
        df = warehouse.read(name)
        count_exprs = (F.count(column(field.name)) for field in df.schema)
        row_count, *non_null_counts = df.agg(F.count("*"), *count_exprs).first()
        return [
            {
                "table_name": name,
                "run_date": entry.run_date,
                "column_no": index,
                "column_name": field.name,
                "data_type": field.dataType.simpleString(),
                "num_records": row_count,
                "filled": non_null_counts[index],
            }
            for index, field in enumerate(df.schema)
        ]

    with case_sensitive(spark), JobPool(spark) as pool:
        profiles = list(
            pool.map(ingest_and_profile, [table.name for table in jobs[0].tables])
        )
    return create_local_df(
        spark,
        [row for profile in profiles for row in profile],
        "table_name string, run_date date, column_no int, column_name string, data_type string, "
        "num_records bigint, filled bigint",
    )

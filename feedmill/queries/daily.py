"""The daily activity, albums and marts jobs, each starting from an empty warehouse."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.configs import load_bundled_configs
from feedmill.operators.metadata import table_metrics
from feedmill.operators.stack import union_tables
from feedmill.plans.manifest import REFRESHED, read_manifests
from feedmill.plans.refresh import Refresh
from feedmill.queries.common import (
    latest_feed_table,
    load_responses,
    refresh_from_log,
    refresh_from_stored,
    scratch_warehouse,
)
from feedmill.queries.shared_sql import (
    RESPONSES_CTE,
    fields_sql,
    latest_day_sql,
    explode_fields_sql,
)
from feedmill.session import case_sensitive, create_local_df
from feedmill.storage.warehouse import VersionMetadata, TableVersion, Warehouse

# The ten tables of the three daily jobs, with the source endpoints of each.
_DAILY_TABLES = """
daily_tables(table_name, group_name, endpoints) AS (VALUES
    ('raw_todos', 'activity', ['todos']),
    ('raw_comments', 'activity', ['comments']),
    ('merged_data', 'activity', ['todos', 'comments']),
    ('final_analytics', 'activity', ['todos', 'comments']),
    ('raw_albums', 'albums', ['albums']),
    ('raw_photos', 'albums', ['photos']),
    ('enriched_albums', 'albums', ['albums', 'photos']),
    ('album_stats', 'albums', ['albums', 'photos']),
    ('user_activity_mart', 'marts', ['todos', 'comments']),
    ('album_engagement_mart', 'marts', ['albums', 'photos'])
),
contents AS (SELECT table_name, group_name, unnest(endpoints) AS endpoint FROM daily_tables)
"""


def _count_rows_by_table(warehouse: Warehouse, names: list[str]) -> dict[str, int]:
    """Count the rows visible to readers in each table, skipping tables that don't exist."""
    with case_sensitive(warehouse.spark):
        tables = {
            name: warehouse.read(name) for name in names if warehouse.exists(name)
        }
        return {
            row.table_name: row.num_records for row in table_metrics(tables).collect()
        }


def activity_feed_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the todos and comments job for the latest date on which both fetches succeeded."""
    return latest_feed_table(
        load_responses(spark, sf_dir), "activity_typed", "final_analytics"
    )


ACTIVITY_FEED_REFRESH_SQL = f"""
WITH {RESPONSES_CTE},
chosen AS (SELECT * FROM records WHERE run_date = {latest_day_sql("todos", "comments")})
SELECT run_date, {fields_sql(id="BIGINT", user_id="BIGINT", title="VARCHAR")},
    {fields_sql(completed="BOOLEAN", updated_at="VARCHAR")}
FROM chosen WHERE endpoint = 'todos'
UNION ALL BY NAME
SELECT run_date, {fields_sql(id="BIGINT", user_id="BIGINT", post_id="BIGINT")},
    {fields_sql(body="VARCHAR", updated_at="VARCHAR")}
FROM chosen WHERE endpoint = 'comments'
"""


def album_feed_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the albums and photos job for the latest date on which both fetches succeeded."""
    return latest_feed_table(
        load_responses(spark, sf_dir), "albums_typed", "album_stats"
    )


ALBUM_FEED_REFRESH_SQL = f"""
WITH {RESPONSES_CTE},
chosen AS (SELECT * FROM records WHERE run_date = {latest_day_sql("albums", "photos")})
SELECT run_date, {fields_sql(id="BIGINT", user_id="BIGINT", title="VARCHAR", updated_at="VARCHAR")}
FROM chosen WHERE endpoint = 'albums'
UNION ALL BY NAME
SELECT run_date,
    {fields_sql(album_id="BIGINT", url="VARCHAR", size_kb="DOUBLE", updated_at="VARCHAR")}
FROM chosen WHERE endpoint = 'photos'
"""


def marts_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union four stored tables into two marts, and return the rows of both."""
    warehouse = refresh_from_stored(spark, sf_dir, "service_marts")
    mart_names = ("user_activity_mart", "album_engagement_mart")
    marts = union_tables(
        {name: warehouse.read(name) for name in mart_names}, source_column="mart"
    )
    return marts.select("mart", *marts.columns[:-1])


MARTS_REFRESH_SQL = """
SELECT 'user_activity_mart' AS mart, * FROM (FROM todos UNION ALL BY NAME FROM post_comments)
UNION ALL BY NAME
SELECT 'album_engagement_mart' AS mart, * FROM (FROM albums UNION ALL BY NAME FROM photos)
"""


def refresh_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the ten tables of the daily jobs with inferred schemas, and return the manifest."""
    warehouse = refresh_from_log(spark, sf_dir, "activity", "albums", "marts")
    return read_manifests(warehouse).select(
        "table_name",
        "group_name",
        "run_date",
        "num_records",
        "num_columns",
        "description",
        "csv_path",
    )


# The manifest without its descriptions and export paths.
REFRESH_TABLES_SIZES_SQL = f"""
WITH {RESPONSES_CTE}, {_DAILY_TABLES},
chosen AS (
    SELECT * FROM contents JOIN fetches USING (endpoint)
    WHERE run_date = {latest_day_sql("todos", "comments", "albums", "photos")}
),
widths AS (
    SELECT table_name, count(DISTINCT field)::INT AS num_columns
    FROM chosen LEFT JOIN ({explode_fields_sql("loaded")}) USING (endpoint, run_date) GROUP BY table_name
)
SELECT table_name, group_name, run_date, sum(num_records)::BIGINT AS num_records, num_columns
FROM chosen JOIN widths USING (table_name) GROUP BY ALL
"""


def refresh_selected(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the ten tables, refresh two, and return each table's row count before and after."""
    warehouse = scratch_warehouse(spark)
    initial_load = Refresh(
        warehouse, load_bundled_configs("initial_load", "marts"), source_folder=sf_dir
    )
    initial_entries = initial_load.run().raise_on_failure().entries
    selective_refresh = Refresh(
        warehouse,
        load_bundled_configs("activity", "albums", "marts"),
        selection=["raw_todos", "user_activity_mart"],
        responses=load_responses(spark, sf_dir),
    )
    manifest = selective_refresh.run_latest()
    refreshed_entries = manifest.raise_on_failure().entries if manifest else {}
    rows = [
        {
            "table_name": name,
            "refreshed": name in refreshed_entries,
            "records_before": initial_entries[name].num_records,
            "records_after": count,
        }
        for name, count in _count_rows_by_table(
            warehouse, list(initial_entries)
        ).items()
    ]
    schema = "table_name string, refreshed boolean, records_before bigint, records_after bigint"
    return create_local_df(spark, rows, schema)


REFRESH_SELECTED_SQL = f"""
WITH {RESPONSES_CTE}, {_DAILY_TABLES},
sizes(endpoint, at_first, fetched) AS (
    SELECT 'todos', count(*), (
        SELECT arg_max(num_records, run_date) FROM fetches WHERE endpoint = 'todos' AND succeeded
    ) FROM todos
    UNION ALL SELECT 'comments', count(*), NULL FROM post_comments
    UNION ALL SELECT 'albums', count(*), NULL FROM albums
    UNION ALL SELECT 'photos', count(*), NULL FROM photos
)
SELECT table_name,
    table_name IN ('raw_todos', 'user_activity_mart') AND count(fetched) > 0 AS refreshed,
    sum(at_first)::BIGINT AS records_before,
    if(refreshed, sum(coalesce(fetched, at_first))::BIGINT, records_before) AS records_after
FROM contents JOIN sizes USING (endpoint) GROUP BY table_name
"""


def daily_refresh_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the three daily jobs for every logged date, and return each table's daily state."""
    warehouse = scratch_warehouse(spark)
    jobs = load_bundled_configs("activity_typed", "albums_typed", "marts")
    Refresh(warehouse, jobs, responses=load_responses(spark, sf_dir)).catch_up()
    is_refreshed = (F.col("status") == REFRESHED).alias("refreshed")
    return read_manifests(warehouse).select(
        "run_date", "table_name", is_refreshed, "num_records", "data_date"
    )


DAILY_REFRESH_HISTORY_SQL = f"""
WITH {RESPONSES_CTE}, {_DAILY_TABLES},
days AS (SELECT unnest((SELECT list(DISTINCT run_date) FROM fetches)) AS run_date, * FROM contents),
inputs AS (
    SELECT d.run_date, table_name, sum(f.num_records)::BIGINT AS n, min(f.run_date) AS oldest,
        count(f.run_date) = count(*) AND (group_name = 'marts' OR oldest = d.run_date) AS refreshed
    FROM days d ASOF LEFT JOIN (SELECT * FROM fetches WHERE succeeded) f
        ON f.endpoint = d.endpoint AND f.run_date <= d.run_date
    GROUP BY d.run_date, table_name, group_name
)
SELECT run_date, table_name, refreshed,
    last_value(if(refreshed, n, NULL) IGNORE NULLS) OVER so_far AS num_records,
    last_value(if(refreshed, oldest, NULL) IGNORE NULLS) OVER so_far AS data_date
FROM inputs WINDOW so_far AS (PARTITION BY table_name ORDER BY run_date)
"""


class _SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing ``except Exception`` handlers and their cleanup."""


class _CrashingWarehouse(Warehouse):
    """Crashes the run after ``enriched_albums`` is staged, just before it is published."""

    def publish(
        self, version: TableVersion, notes: VersionMetadata | None = None
    ) -> TableVersion:
        if version.table == "enriched_albums":
            raise _SimulatedCrash
        return super().publish(version, notes)


def refresh_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate crash recovery: interrupt a refresh mid-write, then resume it."""
    warehouse = scratch_warehouse(spark)
    names = ["raw_albums", "raw_photos", "enriched_albums", "album_stats"]

    def build_refresh(target: Warehouse) -> Refresh:
        return Refresh(
            target, load_bundled_configs("initial_load"), names, source_folder=sf_dir
        )

    with suppress(_SimulatedCrash):
        build_refresh(
            _CrashingWarehouse(spark, warehouse.root)
        ).run().raise_on_failure()
    counts_after_crash = _count_rows_by_table(warehouse, names)
    restart_manifest = build_refresh(warehouse).resume().raise_on_failure()
    rows = [
        {
            "table_name": name,
            "records_after_stop": counts_after_crash.get(name),
            "records_after_restart": count,
            "written_by_restart": restart_manifest.entries[name].status == REFRESHED,
        }
        for name, count in _count_rows_by_table(warehouse, names).items()
    ]
    return create_local_df(
        spark,
        rows,
        "table_name string, records_after_stop bigint, records_after_restart bigint, "
        "written_by_restart boolean",
    )


REFRESH_RESTART_SQL = f"""
WITH {_DAILY_TABLES},
sizes(endpoint, n) AS (
    SELECT 'albums', count(*) FROM albums UNION ALL SELECT 'photos', count(*) FROM photos
)
SELECT table_name, if(count(*) = 1, sum(n)::BIGINT, NULL) AS records_after_stop,
    sum(n)::BIGINT AS records_after_restart, count(*) = 2 AS written_by_restart
FROM contents JOIN sizes USING (endpoint) WHERE group_name = 'albums' GROUP BY table_name
"""

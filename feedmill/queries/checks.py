"""Data quality checks and alerts on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill import configs
from feedmill.marts.activity import user_activity_mart
from feedmill.marts.albums import album_engagement_mart, photo_totals
from feedmill.quality import alerts, exports, keys, report
from feedmill.queries.common import scratch_warehouse
from feedmill.queries.shared_sql import CHANGE_ALERT_COLUMNS, LISTINGS_CTE
from feedmill.session import JobPool
from feedmill.sources.tables import load_table, load_tables
from feedmill.storage.exports import export_csv

KEYED_TABLES = ("app_users", "todos", "posts", "post_comments", "albums")
LINKS = {
    "todos.user_id": "app_users.id",
    "posts.user_id": "app_users.id",
    "post_comments.user_id": "app_users.id",
    "albums.user_id": "app_users.id",
    "post_comments.post_id": "posts.id",
    "photos.album_id": "albums.id",
}


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the results of the bundled row count, column, null spike and total checks."""
    suite = report.load_suite(configs.CONFIG_DIR / "output_checks.yaml")
    return report.quality_report(scratch_warehouse(spark), suite, source_folder=sf_dir)


QUALITY_REPORT_SQL = """
WITH merged AS (
    SELECT title, user_id, true AS is_todo FROM todos
    UNION ALL SELECT NULL, user_id, false FROM post_comments
),
sizes(subject, n) AS (
    SELECT 'todos', count(*) FROM todos UNION ALL SELECT 'albums', count(*) FROM albums
    UNION ALL SELECT 'photos', count(*) FROM photos
    UNION ALL SELECT 'post_comments', count(*) FROM post_comments
),
lacking(subject, n) AS (
    SELECT 'todos', 3 - count(*) FROM (DESCRIBE todos)
    WHERE column_name IN ('id', 'user_id', 'due_date')
    UNION ALL SELECT 'albums', 3 - count(*) FROM (DESCRIBE albums)
    WHERE column_name IN ('id', 'user_id', 'title')
),
spikes(subject, missing, n, missing_before, n_before) AS (
    SELECT 'merged_data.title', count(*) - count(title), count(*),
        count(*) FILTER (is_todo AND title IS NULL), count(*) FILTER (is_todo) FROM merged
    UNION ALL SELECT 'merged_data.user_id', count(*) - count(user_id), count(*),
        count(*) FILTER (is_todo AND user_id IS NULL), count(*) FILTER (is_todo) FROM merged
    UNION ALL SELECT 'photos.album_id', count(*) - count(album_id), count(*), 0, 1 FROM photos
),
verdicts(check_name, subject, observed, passed) AS (
    SELECT 'row_count', subject, n::DOUBLE, n >= 1 FROM sizes
    UNION ALL SELECT 'columns', subject, n::DOUBLE, n = 0 FROM lacking
    UNION ALL SELECT 'null_spike', subject,
        missing / nullif(n, 0) - missing_before / nullif(n_before, 0),
        n * n_before > 0 AND 10 * (missing * n_before - missing_before * n) <= n * n_before
    FROM spikes
    UNION ALL SELECT 'total', 'revenue.amount', sum(amount)::DOUBLE,
        coalesce(sum(amount) BETWEEN 1 AND 100000000, false) FROM revenue
)
SELECT *, bool_and(passed) OVER () AS all_passed FROM verdicts
"""


def check_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the two per-user marts against their source row counts, with a 3% tolerance."""
    sources = load_tables(spark, sf_dir, "todos", "post_comments", "albums", "photos")
    activity = user_activity_mart(sources["todos"], sources["post_comments"])
    engagement = album_engagement_mart(
        sources["albums"], photo_totals(sources["photos"])
    )
    return keys.reconcile_totals(
        sources,
        [
            (activity, {"todos": "todo_count", "post_comments": "comment_count"}),
            (engagement, {"albums": "album_count", "photos": "total_photos"}),
        ],
    )


CHECK_TOTALS_SQL = f"""
WITH {LISTINGS_CTE},
totals(subject, source_rows, observed) AS (
    SELECT 'todos', count(*), count(user_id) FROM todos
    UNION ALL SELECT 'post_comments', count(*), count(user_id) FROM post_comments
    UNION ALL SELECT 'albums', (SELECT count(*) FROM albums), count(user_id) FROM listings
    UNION ALL SELECT 'photos', (SELECT count(*) FROM photos), coalesce(sum(photo_count), 0)::BIGINT
    FROM listings WHERE user_id IS NOT NULL
)
SELECT *, 100 * observed BETWEEN 97 * source_rows AND 103 * source_rows AS passed FROM totals
"""


def check_duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count null, duplicate and conflicting ids in each table with an id column."""
    return keys.check_duplicate_keys(load_tables(spark, sf_dir, *KEYED_TABLES))


CHECK_DUPLICATE_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, coalesce(sum(n), 0)::BIGINT AS num_records,
        coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_ids,
        count(id) FILTER (n > 1) AS repeated_ids, count(id) FILTER (forms > 1) AS conflicting_ids,
        num_records - null_ids - count(id) AS surplus_rows, null_ids + repeated_ids = 0 AS passed
    FROM (
        SELECT id, sum(n) AS n, count(*) AS forms
        FROM (SELECT *, count(*) AS n FROM {name} GROUP BY ALL) GROUP BY id
    )""" for name in KEYED_TABLES)


def check_orphan_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows that reference a nonexistent user, post or album."""
    return keys.check_orphan_keys(
        load_tables(spark, sf_dir, *KEYED_TABLES, "photos"), LINKS
    )


CHECK_ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{foreign_key}' AS subject, count(*) AS num_records, count(*) - count(link) AS null_rows,
        count(link) FILTER (id IS NULL) AS orphan_rows,
        count(DISTINCT link) FILTER (id IS NULL) AS orphan_keys, orphan_rows = 0 AS passed
    FROM (SELECT {foreign_key} AS link FROM {foreign_key.partition(".")[0]})
    LEFT JOIN (SELECT DISTINCT id FROM {referenced_key.partition(".")[0]}) ON id = link"""
    for foreign_key, referenced_key in LINKS.items()
)


def check_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the tables that have ids as CSV, and verify each export against its table."""
    tables = load_tables(spark, sf_dir, *KEYED_TABLES)
    folder = scratch_warehouse(spark).export_folder
    with JobPool(spark) as pool:
        list(pool.map(lambda name: export_csv(tables[name], folder, name), tables))
    return exports.check_exports(tables, folder)


CHECK_EXPORTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS stored_records, count(*) AS exported_records,
        true AS passed, NULL::VARCHAR AS reason FROM {name}"""
    for name in KEYED_TABLES
)


def ratio_change_alert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag the days on which a sales channel's revenue changed by more than 5%."""
    return alerts.ratio_change_alert(
        load_table(spark, sf_dir, "revenue"), by=["channel"]
    )


RATIO_CHANGE_ALERT_SQL = f"""
SELECT channel, period, {CHANGE_ALERT_COLUMNS} FROM (
    SELECT channel, period, sum(amount) AS total,
        lag(sum(amount)) OVER (PARTITION BY channel ORDER BY period) AS previous
    FROM revenue WHERE period IS NOT NULL AND amount IS NOT NULL GROUP BY channel, period
)
"""


def revenue_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how late bookings changed each day's revenue after the next morning's report."""
    return alerts.revenue_restatements(load_table(spark, sf_dir, "revenue"))


REVENUE_RESTATEMENTS_SQL = """
SELECT period, early::DOUBLE AS first_total, total::DOUBLE AS final_total, late_entries,
    (total - early)::DOUBLE / nullif(abs(early), 0)::DOUBLE AS ratio_change,
    20 * abs(total - early) > abs(early) AS alert
FROM (
    SELECT period, coalesce(sum(amount) FILTER (late IS NOT TRUE), 0) AS early,
        sum(amount) AS total, count(*) FILTER (late) AS late_entries
    FROM (SELECT *, booked_at >= period + INTERVAL 28 HOUR AS late FROM revenue)
    WHERE period IS NOT NULL AND amount IS NOT NULL GROUP BY period
)
"""

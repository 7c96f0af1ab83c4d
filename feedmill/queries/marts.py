"""Queries that build data marts from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.marts import activity, albums, posts, users
from feedmill.operators.stack import union_tables
from feedmill.queries.shared_sql import COMPANIES_CTE, LISTINGS_CTE
from feedmill.sources.tables import load_table, load_tables

# User activity tables, keyed by the name of their row count column.
ACTIVITY_TABLES = {
    "todo_count": "todos",
    "comment_count": "post_comments",
    "post_count": "posts",
    "album_count": "albums",
}


def load_activity(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Load the activity tables, keyed by count column name."""
    return {
        count_col: load_table(spark, folder, table)
        for count_col, table in ACTIVITY_TABLES.items()
    }


_EVENTS = " UNION ALL ".join(
    f"SELECT user_id, '{table}' AS source FROM {table}"
    for table in ACTIVITY_TABLES.values()
)


def source_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows and distinct users per source for todos and comments."""
    merged = union_tables(
        load_tables(spark, sf_dir, "todos", "post_comments"), "source"
    )
    return activity.source_summary(merged)


SOURCE_SUMMARY_SQL = f"""
SELECT source, count(*) AS num_records, count(DISTINCT user_id) AS num_users
FROM ({_EVENTS}) WHERE source IN ('todos', 'post_comments') GROUP BY source
"""


def user_activity_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each user's todo count, completed count, completion rate and comment count."""
    todos, comments = load_tables(spark, sf_dir, "todos", "post_comments").values()
    return activity.user_activity_mart(todos, comments)


USER_ACTIVITY_MART_SQL = """
SELECT user_id, coalesce(t.n, 0) AS todo_count, coalesce(t.done, 0) AS completed_count,
    t.done / t.n AS completion_rate, coalesce(c.n, 0) AS comment_count
FROM (SELECT user_id, count(*) AS n, count(*) FILTER (completed) AS done FROM todos GROUP BY ALL) t
FULL JOIN (SELECT user_id, count(*) AS n FROM post_comments GROUP BY ALL) c USING (user_id)
WHERE user_id IS NOT NULL
"""


def _load_albums_and_totals(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    photos = load_table(spark, folder, "photos")
    return load_table(spark, folder, "albums"), albums.photo_totals(photos)


def enrich_with_child_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each album row with its photo count and total and maximum photo size."""
    return albums.enrich_albums(*_load_albums_and_totals(spark, sf_dir))


ENRICH_WITH_CHILD_STATS_SQL = """
SELECT id, user_id, title, coalesce(n, 0) AS photo_count,
    coalesce(kb, 0)::BIGINT AS total_kb, max_kb
FROM albums LEFT JOIN (
    SELECT album_id, count(*) AS n, sum(size_kb) AS kb, max(size_kb) AS max_kb
    FROM photos GROUP BY ALL
) ON album_id = id
"""


def album_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each album's photo count, average photo size and share of its owner's photos."""
    return albums.album_stats(*_load_albums_and_totals(spark, sf_dir))


ALBUM_STATS_SQL = f"""
WITH {LISTINGS_CTE}
SELECT id, user_id, photo_count, avg_kb, CASE WHEN user_id IS NOT NULL
    THEN photo_count / nullif(sum(photo_count) OVER (PARTITION BY user_id), 0) END AS owner_share
FROM listings
"""


def album_engagement_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each owner's album, empty album and photo counts, and average photos per album."""
    return albums.album_engagement_mart(*_load_albums_and_totals(spark, sf_dir))


ALBUM_ENGAGEMENT_MART_SQL = f"""
WITH {LISTINGS_CTE}
SELECT user_id, count(*) AS album_count, count(*) FILTER (photo_count = 0) AS empty_albums,
    sum(photo_count)::BIGINT AS total_photos, avg(photo_count) AS photos_per_album
FROM listings WHERE user_id IS NOT NULL GROUP BY user_id
"""


def top_albums_per_owner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each owner's top three albums by photo count."""
    return albums.top_albums_per_owner(*_load_albums_and_totals(spark, sf_dir))


TOP_ALBUMS_PER_OWNER_SQL = f"""
WITH {LISTINGS_CTE}
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY photo_count DESC, id))::INT
    AS place, id AS album_id, photo_count, total_kb
FROM listings WHERE user_id IS NOT NULL AND photo_count > 0 QUALIFY place <= 3
"""


def posts_analytics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute comment statistics for each post."""
    return posts.posts_analytics(
        *load_tables(spark, sf_dir, "posts", "post_comments").values()
    )


POSTS_ANALYTICS_SQL = """
SELECT p.id AS post_id, p.user_id AS author_id, count(c.post_id) AS comment_count,
    count(DISTINCT c.user_id) AS commenters,
    count(*) FILTER (c.user_id = p.user_id) AS author_comments,
    avg(length(c.body)) AS avg_comment_chars, max(c.updated_at) AS last_comment_at
FROM (SELECT DISTINCT id, user_id FROM posts WHERE id IS NOT NULL) p
LEFT JOIN post_comments c ON c.post_id = p.id
GROUP BY p.id, p.user_id
"""


def _load_posts_and_authors(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    authors = users.current_users(
        load_table(spark, folder, "app_users"), "full_name", "company"
    )
    return load_table(spark, folder, "posts"), authors


_CURRENT_USERS = """
current_users AS (
    SELECT * FROM (
        SELECT id AS user_id, nullif(trim(name, ' '), '') AS full_name,
            nullif(trim(u.company.name, ' '), '') AS company, updated_at
        FROM app_users u WHERE id IS NOT NULL
    )
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY updated_at DESC NULLS LAST, full_name DESC NULLS LAST, company DESC NULLS LAST
    ) = 1
)
"""


def user_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count and average length of stored posts for each known author."""
    return posts.user_stats(*_load_posts_and_authors(spark, sf_dir))


USER_STATS_SQL = f"""
WITH {_CURRENT_USERS}
SELECT user_id, full_name, company, count(*) AS post_count, avg(length(body)) AS avg_chars
FROM posts JOIN current_users USING (user_id) GROUP BY ALL
"""


def company_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each company's author count, stored post count and average post length."""
    return posts.company_stats(*_load_posts_and_authors(spark, sf_dir))


COMPANY_STATS_SQL = f"""
WITH {_CURRENT_USERS}
SELECT company, count(DISTINCT user_id) AS user_count, count(*) AS post_count,
    avg(length(body)) AS avg_chars
FROM posts JOIN current_users USING (user_id) GROUP BY ALL
"""


def user_overview_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per user with their name, company, activity counts and revenue."""
    table_names = (
        "app_users",
        "todos",
        "post_comments",
        "posts",
        "albums",
        "photos",
        "revenue",
    )
    return users.user_overview_mart(*load_tables(spark, sf_dir, *table_names).values())


USER_OVERVIEW_MART_SQL = f"""
WITH {_CURRENT_USERS}, {LISTINGS_CTE}
SELECT user_id, full_name, company,
    (SELECT count(*) FROM todos WHERE user_id = u.user_id) AS todo_count,
    (SELECT count(*) FROM todos WHERE user_id = u.user_id AND completed) AS completed_count,
    (SELECT count(*) FROM post_comments WHERE user_id = u.user_id) AS comment_count,
    (SELECT count(*) FROM posts WHERE user_id = u.user_id) AS post_count,
    (SELECT count(*) FROM listings WHERE user_id = u.user_id) AS album_count,
    (SELECT coalesce(sum(photo_count), 0)::BIGINT FROM listings WHERE user_id = u.user_id)
        AS photo_count,
    (SELECT coalesce(sum(amount), 0)::DOUBLE FROM revenue WHERE user_id = u.user_id)
        AS revenue_total
FROM current_users u
"""


def company_activity_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up activity and active users by company and source, with subtotals and a grand total."""
    sources = load_tables(spark, sf_dir, *ACTIVITY_TABLES.values())
    return users.rollup_company_activity(
        load_table(spark, sf_dir, "app_users"), sources
    )


COMPANY_ACTIVITY_ROLLUP_SQL = f"""
WITH {COMPANIES_CTE}
SELECT CASE grouping(company, source) WHEN 0 THEN 'source' WHEN 1 THEN 'company' ELSE 'all' END
    AS level, company, source, count(*) AS num_records, count(DISTINCT user_id) AS active_users
FROM ({_EVENTS}) LEFT JOIN companies USING (user_id)
GROUP BY ROLLUP (company, source)
"""


def duplicate_user_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of accounts linked by a shared email address or phone number."""
    return users.duplicate_user_groups(load_table(spark, sf_dir, "app_users"))


DUPLICATE_USER_GROUPS_SQL = """
WITH RECURSIVE contacts AS (
    SELECT id, 'email' AS way, translate(
        trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM app_users
    UNION SELECT id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM app_users
),
links AS (
    SELECT id AS a, min(id) OVER (PARTITION BY way, contact) AS b
    FROM contacts WHERE id IS NOT NULL AND contact <> ''
),
neighbours AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached(id, origin) AS (
    SELECT id, id FROM app_users ANTI JOIN links ON a = id AND b < a WHERE id IS NOT NULL
    UNION SELECT b, origin FROM reached JOIN neighbours ON a = id WHERE origin < b
)
SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY id
"""


def person_activity_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count todos, comments, posts and albums per person, across their linked accounts."""
    accounts = load_table(spark, sf_dir, "app_users")
    return users.person_activity_mart(accounts, load_activity(spark, sf_dir))


PERSON_ACTIVITY_MART_SQL = f"""
SELECT group_id AS person_id, max(group_size) AS account_count,
    count(*) FILTER (source = 'todos') AS todo_count,
    count(*) FILTER (source = 'post_comments') AS comment_count,
    count(*) FILTER (source = 'posts') AS post_count,
    count(*) FILTER (source = 'albums') AS album_count
FROM ({DUPLICATE_USER_GROUPS_SQL}) LEFT JOIN ({_EVENTS}) ON user_id = id
GROUP BY group_id
"""

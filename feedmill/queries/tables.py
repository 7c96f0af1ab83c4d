"""Queries that union, clean, join, number, preview and export the stored tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.configs import load_bundled_configs
from feedmill.marts.posts import enrich_posts
from feedmill.marts.users import clean_users
from feedmill.operators import metadata
from feedmill.operators.latest import latest_per_key
from feedmill.operators.ordinal import with_ordinal
from feedmill.operators.stack import union_tables
from feedmill.plans.config import parse_config
from feedmill.plans.refresh import Refresh
from feedmill.queries.common import scratch_warehouse
from feedmill.session import JobPool
from feedmill.sources.csv_files import read_csv
from feedmill.sources.tables import (
    SCHEMAS,
    load_table,
    load_tables,
    read_stored,
    table_path,
)
from feedmill.storage.exports import export_csv
from feedmill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def union_by_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union todos, legacy todos and comments by column name, reconciling their column types.

    Legacy user ids are doubles, so integer ids are also kept losslessly in ``user_id_exact``.
    """
    inputs = load_tables(spark, sf_dir, "todos", "legacy_todos", "post_comments")
    return union_tables(inputs, "source", exact_integers=["user_id"])


UNION_BY_NAME_SQL = """
SELECT id, user_id, title, completed, updated_at, priority, post_id, body, source, user_id_exact
FROM (
    SELECT id::VARCHAR AS id, user_id::DOUBLE AS user_id, title, completed::VARCHAR AS completed,
        updated_at, 'todos' AS source, todos.user_id AS user_id_exact
    FROM todos
    UNION ALL BY NAME
    SELECT * REPLACE (completed::VARCHAR AS completed), 'legacy_todos' AS source FROM legacy_todos
    UNION ALL BY NAME
    SELECT * REPLACE (id::VARCHAR AS id, user_id::DOUBLE AS user_id), 'post_comments' AS source,
        post_comments.user_id AS user_id_exact
    FROM post_comments
)
"""


def passthrough(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Republish the comments unchanged under a new name using a single-input transform."""
    config = {
        "sources": "post_comments",
        "assets": {"comments": {"depends_on": "post_comments"}},
    }
    warehouse = scratch_warehouse(spark)
    refresh = Refresh(
        warehouse, [parse_config(config, "republish")], source_folder=sf_dir
    )
    refresh.run().raise_on_failure()
    return warehouse.read("comments")


PASSTHROUGH_SQL = "SELECT * FROM post_comments"


def stored_table_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the albums from one job and read them back as a downstream job's source."""
    upstream_warehouse = scratch_warehouse(spark)
    refresh = Refresh(
        upstream_warehouse,
        load_bundled_configs("initial_load"),
        "raw_albums",
        source_folder=sf_dir,
    )
    refresh.run().raise_on_failure()
    return read_stored(Warehouse(spark, upstream_warehouse.root), "raw_albums")


STORED_TABLE_SOURCE_SQL = "SELECT * FROM albums"


def row_ordinal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign zero-based row numbers to albums, then photos, ordered by album id and update time."""
    albums, photos = load_tables(spark, sf_dir, "albums", "photos").values()
    inputs = [albums.withColumnRenamed("id", "album_id"), photos]
    unioned = union_tables(
        [df.withColumn("input_no", F.lit(i)) for i, df in enumerate(inputs)]
    )
    order_cols = ["input_no", "album_id", "updated_at"]
    return with_ordinal(unioned.select(order_cols), order_cols)


ROW_ORDINAL_SQL = """
SELECT row_number() OVER (ORDER BY input_no, album_id NULLS LAST, updated_at NULLS LAST) - 1
    AS ordinal, *
FROM (
    SELECT 0 AS input_no, id AS album_id, updated_at FROM albums
    UNION ALL SELECT 1, album_id, updated_at FROM photos
)
"""


def clean_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten and trim user records, dropping those with a null id."""
    users = load_table(spark, sf_dir, "app_users")
    return clean_users(users, "full_name", "email", "city", "company")


CLEAN_RECORDS_SQL = """
SELECT id, nullif(trim(name, ' '), '') AS full_name, nullif(trim(email, ' '), '') AS email,
    nullif(trim(address.city, ' '), '') AS city, nullif(trim(u.company.name, ' '), '') AS company
FROM app_users u WHERE id IS NOT NULL
"""


def lookup_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each post to every matching user row to add the author's name and company."""
    posts, users = load_tables(spark, sf_dir, "posts", "app_users").values()
    authors = clean_users(users, "full_name", "company", "updated_at")
    return enrich_posts(posts.drop("tags"), authors)


LOOKUP_JOIN_SQL = """
SELECT p.id, p.user_id, p.body, p.updated_at, nullif(trim(u.name, ' '), '') AS full_name,
    nullif(trim(u.company.name, ' '), '') AS company, u.updated_at AS updated_at_user
FROM posts p JOIN app_users u ON u.id = p.user_id
"""


def dedupe_latest_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate comments by id, returning the latest row and the original row count for each."""
    comments = load_table(spark, sf_dir, "post_comments")
    order_cols = ["updated_at", "user_id", "post_id", "body"]
    return latest_per_key(comments, ["id"], order_cols, count_as="copies")


DEDUPE_LATEST_RECORDS_SQL = """
SELECT *, count(*) OVER (PARTITION BY id) AS copies
FROM post_comments WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, user_id DESC NULLS LAST,
        post_id DESC NULLS LAST, body DESC NULLS LAST
) = 1
"""

_STORED_TABLES = [name for name in SCHEMAS if not name.endswith("_responses")]


def table_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows and columns of every stored table, using the schema of its Parquet files."""
    with JobPool(spark) as pool:
        tables = pool.map(
            lambda name: spark.read.parquet(table_path(sf_dir, name)), _STORED_TABLES
        )
    return metadata.table_metrics(dict(zip(_STORED_TABLES, tables)))


TABLE_METRICS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS num_records,
        (SELECT count(*) FROM (DESCRIBE {name}))::INT AS num_columns FROM {name}"""
    for name in _STORED_TABLES
)


def preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five todos and log them in the Markdown table format used in manifests."""
    todos = load_table(spark, sf_dir, "todos")
    preview_df = metadata.preview(
        todos, ["id", "updated_at", "user_id", "completed", "title"]
    )
    preview_df = spark.createDataFrame(preview_df.toArrow(), preview_df.schema)
    log.info("todos:\n%s", metadata.markdown_preview(preview_df.drop("row_no")))
    return preview_df


PREVIEW_SQL = """
SELECT (row_number() OVER (ORDER BY id, updated_at, user_id, completed, title) - 1)::INT
    AS row_no, *
FROM todos QUALIFY row_no < 5
"""


def csv_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the posts to CSV, overwrite that export with a second one and read the result back."""
    posts = load_table(spark, sf_dir, "posts")
    export_folder = scratch_warehouse(spark).export_folder
    export_csv(posts, export_folder, "posts")
    return read_csv(spark, export_csv(posts, export_folder, "posts"), posts.schema)


CSV_SINK_SQL = "SELECT * REPLACE (nullif(body, '') AS body) FROM posts"

"""Schemas and readers for the service's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.storage.files import HadoopFileSystem
from feedmill.storage.warehouse import TableNotFoundError, Warehouse

LOG_SCHEMA = (
    "page_no bigint, endpoint string, run_date date, attempt int, url string, "
    "fetched_at timestamp_ntz, status int, body string"
)

SCHEMAS = {
    "api_responses": LOG_SCHEMA,
    "partner_responses": LOG_SCHEMA,
    "app_users": (
        "id bigint, name string, email string, phone string, "
        "address struct<city: string, zipcode: string, geo: struct<lat: double, lng: double>>, "
        "company struct<name: string, motto: string>, updated_at timestamp_ntz"
    ),
    "todos": "id bigint, user_id bigint, title string, completed boolean, updated_at timestamp_ntz",
    "legacy_todos": "id string, title string, completed bigint, user_id double, priority string",
    "posts": "id bigint, user_id bigint, body string, tags array<string>, updated_at timestamp_ntz",
    "post_comments": (
        "id bigint, user_id bigint, post_id bigint, body string, updated_at timestamp_ntz"
    ),
    "albums": "id bigint, user_id bigint, title string, updated_at timestamp_ntz",
    "photos": "album_id bigint, url string, size_kb bigint, updated_at timestamp_ntz",
    "revenue": (
        "period date, amount decimal(18,2), user_id bigint, channel string, booked_at timestamp_ntz"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with an explicit schema to skip inference from footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def load_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Read multiple known tables, keyed by name in the order given."""
    return {name: load_table(spark, folder, name) for name in names}


def read_stored(
    warehouse: Warehouse, name: str, source_folder: str | None = None
) -> DataFrame:
    """Read the latest stored version of any job's table without recomputing it.

    Checks the warehouse first, then falls back to ``<name>.parquet`` in ``source_folder``.
    """
    if source_folder is None or warehouse.exists(name):
        return warehouse.read(name)
    path = table_path(source_folder, name)
    if not HadoopFileSystem(warehouse.spark, path).exists(path):
        raise TableNotFoundError(
            f"table {name!r} has never been stored in {warehouse.root} or {source_folder}"
        )
    return warehouse.spark.read.parquet(path)

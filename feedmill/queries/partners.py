"""Jobs for partner feeds whose JSON has an envelope, deep nesting or no field names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.configs import load_bundled_configs
from feedmill.operators.stack import union_tables
from feedmill.plans.refresh import Refresh
from feedmill.queries.common import latest_feed_table, scratch_warehouse
from feedmill.sources.tables import load_table

_PARTNER_LOG_TABLE = "partner_responses"


def _refresh_and_union_tables(
    spark: SparkSession, folder: str, job_name: str, table_names: list[str]
) -> DataFrame:
    warehouse = scratch_warehouse(spark)
    refresh = Refresh(
        warehouse,
        load_bundled_configs(job_name),
        responses=load_table(spark, folder, _PARTNER_LOG_TABLE),
    )
    refresh.run().raise_on_failure()
    return union_tables(
        {name: warehouse.read(name) for name in table_names}, source_column="table_name"
    )


def envelope_feed_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store and export the latest complete tickets fetch, with the envelope's total on each row."""
    tickets = latest_feed_table(
        load_table(spark, sf_dir, _PARTNER_LOG_TABLE), "tickets", "raw_tickets"
    )
    user_id = F.col("requester.id").alias("user_id")
    return tickets.select(
        "run_date", "page_no", "position", "id", user_id, "subject", "solved", "total"
    )


def nested_feed_to_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize all fetched devices into devices, sessions and screens tables, then union them."""
    unioned = _refresh_and_union_tables(
        spark, sf_dir, "devices", ["devices", "sessions", "screens"]
    )
    return unioned.select("table_name", *unioned.columns[:-1])


def json_shapes_to_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and union an array of ids, an array of rows and a columnar table with row labels.

    Rows without a label use their position within the page instead.
    """
    unioned = _refresh_and_union_tables(
        spark, sf_dir, "partner_lists", ["optouts", "ratings", "quotas"]
    )
    endpoint = F.col("table_name").alias("endpoint")
    label = F.coalesce("row_label", F.col("position").cast("string")).alias("row_label")
    return unioned.select(
        endpoint, "run_date", "page_no", label, "user_id", "album_id", "stars", "plan"
    )

"""Shared helpers for the built-in jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.configs import load_bundled_configs
from feedmill.plans.refresh import Refresh
from feedmill.sources.responses import filter_by_endpoints
from feedmill.sources.tables import load_table
from feedmill.storage.scratch import scratch_folder
from feedmill.storage.warehouse import Warehouse

COLUMNAR_FEEDS = ["revenue"]


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse scoped to the lifetime of the Spark application."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def load_responses(spark: SparkSession, folder: str, *endpoints: str) -> DataFrame:
    """Load the response log, filtered to ``endpoints`` if any are given."""
    responses = load_table(spark, folder, "api_responses")
    return filter_by_endpoints(responses, *endpoints) if endpoints else responses


def load_record_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Load the response log for all endpoints that return arrays of records."""
    return load_responses(spark, folder).filter(~F.col("endpoint").isin(COLUMNAR_FEEDS))


def refresh_from_stored(spark: SparkSession, folder: str, *jobs: str) -> Warehouse:
    """Run bundled jobs on the tables in ``folder``, and return the populated warehouse."""
    warehouse = scratch_warehouse(spark)
    Refresh(
        warehouse, load_bundled_configs(*jobs), source_folder=folder
    ).run().raise_on_failure()
    return warehouse


def refresh_from_log(spark: SparkSession, folder: str, *jobs: str) -> Warehouse:
    """Run bundled jobs for the latest date on which all their fetches succeeded, if any."""
    warehouse = scratch_warehouse(spark)
    refresh = Refresh(
        warehouse, load_bundled_configs(*jobs), responses=load_responses(spark, folder)
    )
    if manifest := refresh.run_latest():
        manifest.raise_on_failure()
    return warehouse


def latest_feed_table(responses: DataFrame, job: str, table: str) -> DataFrame:
    """Run a bundled job for its latest complete day, and return ``table`` with that ``run_date``.

    If there is no such day, return an empty DataFrame with the table's columns and ``run_date``.
    """
    warehouse = scratch_warehouse(responses.sparkSession)
    refresh = Refresh(warehouse, load_bundled_configs(job), responses=responses)
    manifest = refresh.run_latest()
    run_date = manifest and manifest.raise_on_failure().entries[table].run_date
    df = warehouse.read(table) if manifest else refresh.dry_run()[table]
    return df.select(F.lit(run_date).cast("date").alias("run_date"), "*")

"""Commands that load tables incrementally from the response log or from incoming files."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.cli.common import add_command, open_warehouse, stored_table
from feedmill.incremental.gated import PUBLISHED, publish_validated
from feedmill.incremental.history import extend_user_history
from feedmill.incremental.merge import merge_fetched, init_merged_table
from feedmill.incremental.quarantine import (
    load_with_quarantine,
    read_loaded,
    read_quarantine,
)
from feedmill.operators.latest import latest_per_key
from feedmill.sources.landing import RESPONSE_LOG
from feedmill.sources.responses import filter_by_endpoints
from feedmill.sources.tables import SCHEMAS
from feedmill.streaming.catalog import STREAMS
from feedmill.streaming.runner import read_parquet_stream


def add_commands(subparsers) -> None:
    _add_feed_options(add_command(subparsers, merge, sources=True))

    parser = add_command(subparsers, quarantine, sources=True)
    _add_feed_options(parser)
    parser.add_argument(
        "--schema", required=True, help="such as 'id bigint, title string'"
    )

    parser = add_command(subparsers, gate, sources=True)
    parser.add_argument(
        "endpoints", nargs="+", help="each is published as raw_<endpoint>"
    )
    parser.add_argument("--key", default="id", help="the field to watch")
    parser.add_argument("--max-increase", default="0.1", help="of its share of nulls")

    add_command(subparsers, history, sources=True).add_argument(
        "--endpoint", default="users"
    )

    parser = add_command(subparsers, stream, sources=True)
    parser.add_argument("job", choices=STREAMS)
    parser.add_argument(
        "arrivals", help="a folder with a subfolder for each input table"
    )
    parser.add_argument(
        "--every", help="keep running, e.g. '1 minute'; by default stop when done"
    )


def merge(options: Namespace) -> int:
    """Upsert an endpoint's records by key into a table, seeding it from --sources if missing."""
    warehouse = open_warehouse(options)
    if not warehouse.exists(options.table):
        init_merged_table(
            warehouse, options.table, stored_table(options, options.table)
        )
    report = merge_fetched(_responses(options), warehouse, options.table, options.key)
    print(
        f"{report.merged_keys} keys merged, {report.skipped_records} records without one skipped"
    )
    return 0


def quarantine(options: Namespace) -> int:
    """Load an endpoint's valid records by run date, and quarantine the rest with a reason."""
    warehouse = open_warehouse(options)
    load_with_quarantine(
        _responses(options), warehouse, options.table, options.schema, options.key
    )
    loaded, quarantined = (
        read(warehouse, options.table) for read in (read_loaded, read_quarantine)
    )
    print(
        f"{options.table}: {loaded.count()} rows loaded, {quarantined.count()} in quarantine"
    )
    return 0


def gate(options: Namespace) -> int:
    """Publish new fetches only if they pass quality checks against the live version."""
    tables = {endpoint: f"raw_{endpoint}" for endpoint in options.endpoints}
    responses = stored_table(options, RESPONSE_LOG)
    warehouse = open_warehouse(options)
    decisions = publish_validated(
        responses, warehouse, tables, options.key, options.max_increase
    )
    endpoint_decisions = decisions.filter(F.col("endpoint").isin(options.endpoints))
    latest = (
        latest_per_key(endpoint_decisions, ["endpoint"], ["run_date"])
        .orderBy("endpoint")
        .collect()
    )
    for row in latest:
        print(f"{row.endpoint}, {row.run_date}: {row.outcome}; live: {row.live_date}")
    return 0 if all(row.outcome == PUBLISHED for row in latest) else 1


def history(options: Namespace) -> int:
    """Update the SCD Type 2 history of user names and companies with unprocessed fetches."""
    responses = filter_by_endpoints(
        stored_table(options, RESPONSE_LOG), options.endpoint
    )
    extend_user_history(responses, open_warehouse(options))
    return 0


def stream(options: Namespace) -> int:
    """Run a streaming job that updates a table from incoming Parquet files."""
    warehouse = open_warehouse(options)

    def read_stream(name: str) -> DataFrame:
        return read_parquet_stream(
            warehouse.spark, f"{options.arrivals}/{name}", SCHEMAS[name]
        )

    read_static = partial(stored_table, options)
    STREAMS[options.job].start(
        read_stream, read_static, warehouse, options.every
    ).awaitTermination()
    return 0


def _add_feed_options(parser: ArgumentParser) -> None:
    parser.add_argument("endpoint")
    parser.add_argument("table")
    parser.add_argument("--key", default="id")
    parser.add_argument(
        "--run-date", nargs="+", type=date.fromisoformat, help="by default all"
    )


def _responses(options: Namespace) -> DataFrame:
    responses = stored_table(options, RESPONSE_LOG)
    return filter_by_endpoints(responses, options.endpoint, run_dates=options.run_date)

"""Commands driven by YAML configs."""

from __future__ import annotations

import shlex
import sys
from argparse import ArgumentParser, Namespace
from datetime import UTC, date, datetime

from feedmill.cli.common import add_command, open_warehouse, stored_table
from feedmill.plans.config import (
    ALL,
    ConfigError,
    FetchedTable,
    load_config,
    scheduled_tables,
    select_tables,
)
from feedmill.plans.manifest import Manifest
from feedmill.plans.refresh import Refresh
from feedmill.sources.fetches import fetch_health
from feedmill.sources.http import Client
from feedmill.sources.landing import RESPONSE_LOG, land_feeds


def add_commands(subparsers) -> None:
    parser = add_command(subparsers, refresh, sources=True)
    _add_fetch_options(parser)
    parser.add_argument(
        "--group", help="the group in the manifest; by default the file's stem"
    )
    parser.add_argument(
        "--logged", action="store_true", help="use the response log; fetch nothing"
    )
    selection = parser.add_mutually_exclusive_group()
    selection.add_argument(
        "--select", nargs="+", default=ALL, help="table names, or '*' for all"
    )
    selection.add_argument("--schedule", help="refresh the selection of this schedule")
    mode = parser.add_mutually_exclusive_group()
    mode.add_argument(
        "--run-id", help="skip the tables that the run with this id has finished"
    )
    mode.add_argument(
        "--resume", action="store_true", help="finish a stopped run if there is one"
    )
    mode.add_argument(
        "--latest", action="store_true", help="use the last complete logged day"
    )
    mode.add_argument(
        "--catch-up", action="store_true", help="run all logged days not yet run"
    )
    mode.add_argument(
        "--dry-run", action="store_true", help="validate and print the columns"
    )

    _add_fetch_options(add_command(subparsers, fetch))
    add_command(subparsers, crontab).add_argument(
        "configs", nargs="+", help="YAML files"
    )


def refresh(options: Namespace) -> int:
    """Build, store and export the tables defined in one or more configs."""
    configs = [load_config(path, options.group) for path in options.configs]
    from_log = options.logged or options.latest or options.catch_up
    job = Refresh(
        open_warehouse(options),
        configs,
        (
            scheduled_tables(configs, options.schedule)
            if options.schedule
            else options.select
        ),
        responses=stored_table(options, RESPONSE_LOG) if from_log else None,
        source_folder=options.sources,
        client=Client(options.timeout, options.max_connections),
    )
    if options.dry_run:
        planned_dfs = job.dry_run()
        for name in (table.name for table in job.tables):
            print(
                name,
                (
                    planned_dfs[name].schema.simpleString()
                    if name in planned_dfs
                    else "(inferred)"
                ),
            )
        return 0
    if options.catch_up:
        return _print_runs(*job.catch_up())
    if options.resume:
        return _print_runs(job.resume() or job.run(options.run_date))
    if not options.latest:
        return _print_runs(job.run(options.run_date, options.run_id))
    if manifest := job.run_latest():
        return _print_runs(manifest)
    print("feedmill: there is no day on which all fetches succeeded", file=sys.stderr)
    return 1


def fetch(options: Namespace) -> int:
    """Fetch the configured endpoints into the response log without building tables."""
    tables = select_tables([load_config(path) for path in options.configs])
    feeds = list(dict.fromkeys(t.feed for t in tables if isinstance(t, FetchedTable)))
    if not feeds:
        raise ConfigError("no table is of type api_fetch")
    run_date = options.run_date or datetime.now(UTC).date()
    client = Client(options.timeout, options.max_connections)
    responses = land_feeds(open_warehouse(options), feeds, run_date, client)
    health = fetch_health(responses, {feed.endpoint: feed.form for feed in feeds})
    fetches = health.orderBy("endpoint").collect()
    for row in fetches:
        error_summary = (
            f"{row.refused_pages} refused, {row.unreadable_pages} unreadable"
        )
        print(f"{row.endpoint}: {row.pages} pages, {error_summary}")
    return 0 if all(row.succeeded for row in fetches) else 1


def crontab(options: Namespace) -> int:
    """Print a crontab entry for each configured cron schedule."""
    for path in options.configs:
        for schedule in (
            schedule for schedule in load_config(path).schedules if schedule.cron
        ):
            command = [
                "refresh",
                path,
                "--output",
                options.output,
                "--schedule",
                schedule.name,
            ]
            print(schedule.cron, shlex.join(["feedmill", *command]))
    return 0


def _add_fetch_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "configs", nargs="+", help="YAML files, in the order they build"
    )
    parser.add_argument(
        "--run-date", type=date.fromisoformat, help="by default today, in UTC"
    )
    parser.add_argument(
        "--timeout", type=float, default=Client.timeout, help="in seconds"
    )
    parser.add_argument("--max-connections", type=int, default=Client.max_connections)


def _print_runs(*manifests: Manifest) -> int:
    for manifest in manifests:
        print(f"run {manifest.run_id}")
        for name, entry in manifest.entries.items():
            print(
                f"  {name}: {entry.status}, {entry.error or f'{entry.num_records} rows'}"
            )
    return 0 if all(manifest.succeeded for manifest in manifests) else 1

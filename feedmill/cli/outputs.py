"""Commands that inspect and validate stored tables and exports."""

from __future__ import annotations

from argparse import Namespace

from yaml import YAMLError

from feedmill.cli.common import add_command, open_warehouse
from feedmill.operators.metadata import markdown_preview
from feedmill.plans.config import ConfigError
from feedmill.quality.exports import check_exports
from feedmill.quality.report import load_suite, quality_report, summary_path
from feedmill.session import case_sensitive
from feedmill.sources.landing import get_fetch_checkpoints
from feedmill.storage.exports import export_path, replaced_exports


def add_commands(subparsers) -> None:
    add_command(subparsers, check, sources=True).add_argument(
        "checks", help="a YAML file of checks"
    )
    add_command(subparsers, verify)
    add_command(subparsers, show).add_argument("table", nargs="?")
    add_command(subparsers, expired)


def check(options: Namespace) -> int:
    """Run a suite of data quality checks on the latest stored tables."""
    try:
        suite = load_suite(options.checks)
    except (OSError, ValueError, YAMLError) as error:
        raise ConfigError(f"{options.checks}: {error}") from error
    warehouse = open_warehouse(options)
    report = quality_report(warehouse, suite, options.sources)
    print(warehouse.files.read_text(summary_path(warehouse)), end="")
    return 0 if report.filter("NOT passed").isEmpty() else 1


def verify(options: Namespace) -> int:
    """Reconcile the CSV exports with their source tables."""
    warehouse = open_warehouse(options)
    folder = warehouse.export_folder

    def is_exported(name: str) -> bool:
        export_expected = "csv_path" in warehouse.require(name).notes
        return export_expected or warehouse.files.exists(export_path(folder, name))

    names = filter(is_exported, warehouse.table_names())
    with case_sensitive(warehouse.spark):
        tables = {name: warehouse.read(name) for name in names}
        tables = {name: df for name, df in tables.items() if df.columns}
        report = sorted(check_exports(tables, folder).collect()) if tables else []
    for name, stored_count, exported_count, _, reason in report:
        print(
            f"{name}: {reason or 'same'}, {stored_count} stored, {exported_count or 0} exported"
        )
    return 0 if all(row.passed for row in report) else 1


def show(options: Namespace) -> int:
    """Preview a stored table, or list all tables."""
    warehouse = open_warehouse(options)
    if options.table is None:
        print(*warehouse.table_names(), sep="\n")
        return 0
    with case_sensitive(warehouse.spark):
        print(markdown_preview(warehouse.read(options.table)))
    return 0


def expired(options: Namespace) -> int:
    """List superseded folders and exports for a retention job."""
    warehouse = open_warehouse(options)
    for store in (warehouse, get_fetch_checkpoints(warehouse)):
        for name in store.table_names():
            for folder in store.superseded_folders(name):
                print(folder)
    for export in replaced_exports(warehouse.files, warehouse.export_folder):
        print(export)
    return 0

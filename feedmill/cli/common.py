"""Options and helpers shared by the CLI commands."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame

from feedmill.session import build_session
from feedmill.sources.tables import read_stored
from feedmill.storage.warehouse import Warehouse


def add_command(
    subparsers, handler: Callable[[Namespace], int], sources: bool = False
) -> ArgumentParser:
    """Register ``handler`` as a subcommand of the same name, with its docstring as help text."""
    parser = subparsers.add_parser(
        handler.__name__, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    parser.add_argument("--output", default="output", help="the warehouse folder")
    if sources:
        parser.add_argument(
            "--sources", help="a folder of further tables, as <name>.parquet"
        )
    return parser


def open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(), options.output)


def stored_table(options: Namespace, name: str) -> DataFrame:
    """Read a table from the warehouse, falling back to ``--sources``."""
    return read_stored(open_warehouse(options), name, options.sources)

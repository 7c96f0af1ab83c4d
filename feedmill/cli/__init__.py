"""The ``feedmill`` command-line interface.

Exit codes: 0 on success, 1 if a table, fetch or check failed, and 2 if the command could not
start because of an invalid config or a missing table.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from feedmill.cli import loads, outputs, refreshes
from feedmill.plans.config import ConfigError
from feedmill.sources.http import FeedError
from feedmill.storage.warehouse import TableNotFoundError


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedmill")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (refreshes, loads, outputs):
        module.add_commands(subparsers)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        return options.run(options)
    except (ConfigError, FeedError, TableNotFoundError) as error:
        print(f"feedmill: {error}", file=sys.stderr)
        return 2

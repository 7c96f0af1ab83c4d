"""Pass/fail data quality report on the latest stored tables, as a table and a Markdown summary."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from pathlib import Path

import yaml
from pyspark.sql import DataFrame

from feedmill.operators.stack import union_tables
from feedmill.quality.checks import Check, CheckResult, parse_check, run_checks
from feedmill.session import case_sensitive, create_local_df
from feedmill.sources.tables import read_stored
from feedmill.storage.warehouse import Warehouse

REPORT_TABLE = "quality_report"


@dataclass(frozen=True)
class CheckSuite:
    """Checks and their thresholds. ``stacks`` maps a name to the stored tables unioned under it."""

    checks: Sequence[Check]
    stacks: Mapping[str, Sequence[str]] = field(default_factory=dict)


def load_suite(path: str | Path) -> CheckSuite:
    """Load a suite from a YAML file with a list of ``checks`` and optional ``stacks``."""
    config = yaml.safe_load(Path(path).read_text(encoding="utf-8"))
    if not isinstance(config, Mapping) or not config.get("checks"):
        raise ValueError("the file lists no checks")
    return CheckSuite(
        list(map(parse_check, config["checks"])), config.get("stacks") or {}
    )


def quality_report(
    warehouse: Warehouse, suite: CheckSuite, source_folder: str | None = None
) -> DataFrame:
    """Run checks on the latest stored tables, then publish and return the report.

    A Markdown summary is written to ``summary_path(warehouse)``.
    """

    def load_input(name: str) -> DataFrame:
        tables = suite.stacks.get(name, [name])
        return union_tables(
            [read_stored(warehouse, table, source_folder) for table in tables]
        )

    with case_sensitive(warehouse.spark):
        results = run_checks(warehouse.spark, suite.checks, load_input)
    all_passed = all(result.passed for result in results)
    report = create_local_df(
        warehouse.spark,
        [{**asdict(result), "all_passed": all_passed} for result in results],
        "check_name string, subject string, observed double, passed boolean, all_passed boolean",
    )
    staged = warehouse.stage(REPORT_TABLE, report.coalesce(1))
    with warehouse.files.new_folder(
        f"{warehouse.root}/reports/{staged.number}-"
    ) as folder:
        warehouse.files.create_text(f"{folder}/summary.md", summarize(results))
        warehouse.publish(staged, {"summary_path": f"{folder}/summary.md"})
    return warehouse.read(REPORT_TABLE)


def summary_path(warehouse: Warehouse) -> str:
    """Return the path of the latest report's summary."""
    return warehouse.require(REPORT_TABLE).notes["summary_path"]


def summarize(results: Sequence[CheckResult]) -> str:
    """Format check results as Markdown, listing failures first."""
    num_failed = sum(not result.passed for result in results)
    headline = (
        f"FAILED: {num_failed} of {len(results)} checks need attention."
        if num_failed
        else f"PASSED: all {len(results)} checks are fine."
    )
    lines = [
        f"- {'Passed' if result.passed else '**Failed**'}: {result.subject}: {result.explanation}."
        for result in sorted(results, key=lambda result: result.passed)
    ]
    return "\n".join(["# Data quality", "", headline, "", *lines, ""])

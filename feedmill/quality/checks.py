"""Declarative data quality checks for tables: row count, columns, null spike and total.

Each check declares the metrics it needs. All metrics for a table are computed in one aggregation,
and checks are evaluated using exact arithmetic. A check whose metrics can't be computed, for
example because its table is missing, fails without stopping the others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Any, ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from feedmill.functions.ratios import Threshold, to_fraction
from feedmill.functions.text import column
from feedmill.session import JobPool, short_error_message


class Metric(NamedTuple):
    """A table-level (``rows``, ``columns``) or column-level (``nulls``, ``sum``) metric."""

    table: str
    kind: str
    column: str | None = None


class CheckOutcome(NamedTuple):
    """A check's observed value, pass/fail status and optional message shown instead of the value."""

    observed: Fraction | int
    passed: bool
    finding: str | None = None


@dataclass(frozen=True)
class RowCountCheck:
    """Checks that the table has at least ``min_rows`` rows."""

    name: ClassVar[str] = "row_count"
    table: str
    min_rows: int = 1

    def figures(self) -> list[Metric]:
        return [Metric(self.table, "rows")]

    def judge(self, row_count: int) -> CheckOutcome:
        return CheckOutcome(row_count, row_count >= self.min_rows)

    def describe(self) -> str:
        return f"the number of rows should be at least {self.min_rows:,}"


@dataclass(frozen=True)
class ColumnsCheck:
    """Checks that the table has all ``expected`` columns, matched by exact name."""

    name: ClassVar[str] = "columns"
    table: str
    expected: Sequence[str]

    def figures(self) -> list[Metric]:
        return [Metric(self.table, "columns")]

    def judge(self, columns: Sequence[str]) -> CheckOutcome:
        missing = sorted(set(self.expected) - set(columns))
        message = f"it lacks {', '.join(missing)}" if missing else "it has them"
        return CheckOutcome(len(missing), not missing, message)

    def describe(self) -> str:
        return f"the table should have the columns {', '.join(self.expected)}"


@dataclass(frozen=True)
class NullSpikeCheck:
    """Checks that a column's null rate is at most ``max_increase`` above the ``baseline`` table's."""

    name: ClassVar[str] = "null_spike"
    table: str
    column: str
    baseline: str | None = None
    max_increase: Threshold = 0.1

    def figures(self) -> list[Metric]:
        tables = [self.table, self.baseline] if self.baseline else [self.table]
        return [
            m
            for t in tables
            for m in (Metric(t, "nulls", self.column), Metric(t, "rows"))
        ]

    def judge(
        self,
        null_count: int,
        row_count: int,
        baseline_null_count: int = 0,
        baseline_row_count: int = 1,
    ) -> CheckOutcome:
        if not row_count or not baseline_row_count:
            raise ValueError("there are no rows")
        rate_increase = Fraction(null_count, row_count) - Fraction(
            baseline_null_count, baseline_row_count
        )
        return CheckOutcome(
            rate_increase, rate_increase <= to_fraction(self.max_increase)
        )

    def describe(self) -> str:
        baseline_clause = f" beyond that in {self.baseline}" if self.baseline else ""
        return f"the share of missing values{baseline_clause} should be at most {self.max_increase}"


@dataclass(frozen=True)
class TotalCheck:
    """Checks that a column's sum is between ``low`` and ``high``, inclusive."""

    name: ClassVar[str] = "total"
    table: str
    column: str
    low: Threshold
    high: Threshold

    def figures(self) -> list[Metric]:
        return [Metric(self.table, "sum", self.column)]

    def judge(self, total: Any) -> CheckOutcome:
        if total is None:
            raise ValueError("there are no values to add up")
        return CheckOutcome(
            Fraction(total),
            to_fraction(self.low) <= Fraction(total) <= to_fraction(self.high),
        )

    def describe(self) -> str:
        return f"the total should lie between {self.low} and {self.high}"


Check = RowCountCheck | ColumnsCheck | NullSpikeCheck | TotalCheck
_CHECK_TYPES = {
    cls.name: cls for cls in (RowCountCheck, ColumnsCheck, NullSpikeCheck, TotalCheck)
}


@dataclass(frozen=True)
class CheckResult:
    check_name: str
    subject: str
    observed: float | None
    passed: bool
    explanation: str


def parse_check(declared: Mapping[str, Any]) -> Check:
    """Build a check from its YAML config, such as ``{check: row_count, table: todos}``."""
    kwargs = dict(declared)
    check_cls = _CHECK_TYPES.get(kwargs.pop("check", None))
    if check_cls is None:
        raise ValueError(
            f"'check' must be one of {', '.join(_CHECK_TYPES)} in {declared}"
        )
    try:
        return check_cls(**kwargs)
    except TypeError as error:
        raise ValueError(f"invalid check {declared}: {error}") from error


def run_checks(
    spark: SparkSession, checks: Sequence[Check], load_table: Callable[[str], DataFrame]
) -> list[CheckResult]:
    """Run ``checks`` on the tables that ``load_table`` loads by name, scanning each table once."""
    metrics_by_table = defaultdict(set)
    for metric in (metric for check in checks for metric in check.figures()):
        metrics_by_table[metric.table].add(metric)

    def compute_table_metrics(table: str) -> dict[Metric, Any]:
        return _compute_metrics(load_table(table), metrics_by_table[table])

    with JobPool(spark) as pool:
        futures = {
            table: pool.submit(compute_table_metrics, table)
            for table in metrics_by_table
        }

    def get_metric_value(metric: Metric) -> Any:
        values = futures[metric.table].result()
        if metric not in values:
            raise ValueError(f"{metric.table} has no suitable column {metric.column}")
        return values[metric]

    return [_evaluate_check(check, get_metric_value) for check in checks]


def _compute_metrics(df: DataFrame, metrics: Iterable[Metric]) -> dict[Metric, Any]:
    """Compute metrics in at most one scan, skipping those the schema doesn't support."""
    column_types = {field.name: field.dataType for field in df.schema}
    values, agg_exprs = {}, {}
    for metric in metrics:
        if metric.kind == "columns":
            values[metric] = df.columns
        elif metric.kind == "rows":
            agg_exprs[metric] = F.count("*")
        elif metric.kind == "nulls" and metric.column in column_types:
            agg_exprs[metric] = F.count_if(column(metric.column).isNull())
        elif metric.kind == "sum" and isinstance(
            column_types.get(metric.column), NumericType
        ):
            agg_exprs[metric] = F.try_sum(column(metric.column))
    if agg_exprs:
        values.update(zip(agg_exprs, df.agg(*agg_exprs.values()).first()))
    return values


def _evaluate_check(
    check: Check, get_metric_value: Callable[[Metric], Any]
) -> CheckResult:
    metrics = check.figures()
    subject = ".".join(filter(None, [check.table, metrics[0].column]))
    try:
        observed, passed, message = check.judge(*map(get_metric_value, metrics))
    except Exception as error:
        explanation = f"{check.describe()}, but this could not be measured ({short_error_message(error)})"
        return CheckResult(check.name, subject, None, False, explanation)
    message = message or f"it is {float(observed):,.4f}".rstrip("0").rstrip(".")
    explanation = f"{check.describe()}, {'and' if passed else 'but'} {message}"
    return CheckResult(check.name, subject, float(observed), passed, explanation)

"""Publish a fetched table only if it passes quality checks against the live version."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass
from datetime import date
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feedmill.functions.json_values import is_filled
from feedmill.functions.ratios import Threshold, to_fraction
from feedmill.session import JobPool, case_sensitive, create_local_df
from feedmill.sources.json_inference import infer_schema
from feedmill.sources.json_pages import ParsedLog
from feedmill.sources.responses import FETCH_KEY
from feedmill.storage.warehouse import TableVersion, Warehouse

PUBLISHED = "published"
DECISIONS_TABLE = "publish_decisions"
_DECISION_SCHEMA = (
    "endpoint string, run_date string, outcome string, live_date string, live_records bigint, "
    "num_records bigint, records_with_key bigint, null_rate double, baseline_rate double, "
    "failing_url string"
)


@dataclass(frozen=True)
class _PublishedStats:
    """Baseline statistics for the published fetch. The defaults mean nothing is published yet."""

    data_date: date | None = None
    num_records: int | None = None
    null_keys: int = 0

    @property
    def null_rate(self) -> Fraction:
        return Fraction(self.null_keys, self.num_records or 1)


def publish_validated(
    responses: DataFrame,
    warehouse: Warehouse,
    tables: Mapping[str, str],
    key_field: str,
    max_increase: Threshold = 0.1,
) -> DataFrame:
    """Validate fetches newer than each endpoint's live version in order, and publish valid ones.

    ``tables`` maps endpoints to target tables. A fetch is rejected if it failed, has no records,
    lacks ``key_field`` entirely, or has a null rate for that field that exceeds the live version's
    by more than ``max_increase``. Only a passing fetch becomes the baseline.

    Each passing fetch becomes a new table version; rejected fetches are never published.
    Returns the stored decisions from all calls, with their supporting metrics.
    """
    baselines = {
        endpoint: _read_published_stats(warehouse.current(table))
        for endpoint, table in tables.items()
    }
    new_responses = responses.filter(
        reduce(or_, (_is_new_fetch(name, stats) for name, stats in baselines.items()))
    )
    parsed = ParsedLog.of(new_responses).stored(by_fetch=True)
    key = F.col("record")[key_field]
    metrics = F.count(key).alias("present"), F.count_if(is_filled(key)).alias("filled")
    fetches = sorted(
        parsed.fetches(*metrics).collect(), key=lambda fetch: fetch.run_date
    )

    def publish_endpoint(endpoint: str) -> list[dict]:
        """Publish the endpoint's passing fetches and return rejections since the last publish."""
        baseline, decisions = baselines[endpoint], []
        for fetch in (fetch for fetch in fetches if fetch.endpoint == endpoint):
            baseline, decision = _evaluate_fetch(fetch, baseline, max_increase)
            decisions.append(decision)
            if decision["outcome"] == PUBLISHED:
                valid_fetch = parsed.of_fetches(endpoint, [fetch.run_date])
                df = valid_fetch.inferred_records(
                    infer_schema(valid_fetch.records())
                ).select("record.*")
                warehouse.replace(
                    tables[endpoint], df, {**asdict(baseline), "decisions": decisions}
                )
                decisions = []
        return decisions

    with case_sensitive(warehouse.spark), JobPool(warehouse.spark) as pool:
        rejections = [
            decision
            for result in pool.map(publish_endpoint, tables)
            for decision in result
        ]
    return _record_decisions(warehouse, tables.values(), rejections)


def _record_decisions(
    warehouse: Warehouse, tables: Iterable[str], rejections: list[dict]
) -> DataFrame:
    """Upsert the decisions found in table version metadata, plus the remaining ``rejections``.

    Reading from committed versions ensures that a publish is never recorded before it happens,
    and that one made by an interrupted call is recorded by the next call.
    """
    current = warehouse.current(DECISIONS_TABLE)
    recorded_versions = dict(current.notes) if current else {}
    decisions = list(rejections)
    for table in tables:
        for version in warehouse.history(table, after=recorded_versions.get(table, 0)):
            decisions += version.notes.get("decisions", [])
            recorded_versions[table] = version.number
    df = create_local_df(warehouse.spark, decisions, _DECISION_SCHEMA).coalesce(1)
    df = df.withColumns({name: F.to_date(name) for name in ("run_date", "live_date")})
    return warehouse.read_version(
        warehouse.upsert(DECISIONS_TABLE, df, FETCH_KEY, recorded_versions)
    )


def _read_published_stats(version: TableVersion | None) -> _PublishedStats:
    if version is None:
        return _PublishedStats()
    metadata = version.notes
    if "null_keys" not in metadata:
        raise ValueError(f"table {version.table!r} was published by another job")
    return _PublishedStats(
        version.noted_day("data_date"), metadata["num_records"], metadata["null_keys"]
    )


def _is_new_fetch(endpoint: str, baseline: _PublishedStats) -> Column:
    is_endpoint = F.col("endpoint") == endpoint
    return (
        is_endpoint & (F.col("run_date") > baseline.data_date)
        if baseline.data_date
        else is_endpoint
    )


def _evaluate_fetch(
    fetch: Row, baseline: _PublishedStats, max_increase: Threshold
) -> tuple[_PublishedStats, dict]:
    """Validate a fetch and return the resulting baseline and the decision record."""
    num_records = fetch.num_records
    candidate = _PublishedStats(fetch.run_date, num_records, num_records - fetch.filled)
    if not fetch.succeeded:
        outcome = "fetch_failed"
    elif not num_records:
        outcome = "no_rows"
    elif not fetch.present:
        outcome = "missing_column"
    elif candidate.null_rate - baseline.null_rate > to_fraction(max_increase):
        outcome = "null_spike"
    else:
        outcome = PUBLISHED
    next_baseline = candidate if outcome == PUBLISHED else baseline
    return next_baseline, {
        "endpoint": fetch.endpoint,
        "run_date": str(fetch.run_date),
        "outcome": outcome,
        "live_date": next_baseline.data_date and str(next_baseline.data_date),
        "live_records": next_baseline.num_records,
        "num_records": num_records,
        "records_with_key": fetch.present,
        "null_rate": float(candidate.null_rate) if num_records else None,
        "baseline_rate": float(baseline.null_rate),
        "failing_url": fetch.failure and fetch.failure.url,
    }

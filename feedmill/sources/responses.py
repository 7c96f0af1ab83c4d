"""Helpers for the response log, which has one row per request.

A *fetch* is the set of requests to one endpoint on one date, and a *page* is one URL in a fetch. A
page may have multiple attempts and duplicate log rows. Its effective response is the latest
attempt, deduplicated.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FETCH_KEY = ("endpoint", "run_date")
PAGE_KEY = (*FETCH_KEY, "page_no")


def is_request_failed() -> Column:
    """Return a predicate matching requests that timed out or returned an error status."""
    return F.col("status").isNull() | (F.col("status") >= 400)


def filter_by_endpoints(
    responses: DataFrame, *endpoints: str, run_dates: Iterable[date] | None = None
) -> DataFrame:
    """Filter the log by endpoint and optionally by run date. Both filters are pushed down."""
    responses = responses.filter(F.col("endpoint").isin(list(endpoints)))
    if run_dates is None:
        return responses
    return responses.filter(F.col("run_date").isin(list(run_dates)))


def get_latest_attempts(responses: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate the log to one row per page, keeping the highest attempt number.

    All columns are shuffled, so jobs that only need metrics about the body should compute them
    first and drop it. ``aggregates`` are computed over all attempts for each page.
    """
    value_columns = [name for name in responses.columns if name not in PAGE_KEY]
    pages = responses.groupBy(*PAGE_KEY).agg(
        F.max_by(F.struct(*value_columns), "attempt").alias("_final"), *aggregates
    )
    return pages.select("*", "_final.*").drop("_final")


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return each page's latest response with its body, sorted by page within each partition.

    Few pages have multiple rows, so map-side aggregation would only sort all bodies twice.
    Repartitioning also distributes the parsing work evenly.
    """
    attempts = responses.select(*PAGE_KEY, "attempt", "url", "status", "body")
    return get_latest_attempts(attempts.repartition(*PAGE_KEY))


class FetchState(NamedTuple):
    """Summary of a fetch, computed without reading response bodies.

    ``digest`` changes exactly when a page gets a new response. ``refused`` is true if the latest
    attempt for any page failed.
    """

    digest: str
    refused: bool


def fetch_states(responses: DataFrame) -> dict[tuple[str, date], FetchState]:
    """Return the state of each fetch, keyed by endpoint and run date."""
    pages = responses.groupBy(*PAGE_KEY).agg(
        F.max("attempt").alias("attempt"),
        F.max_by(is_request_failed(), "attempt").alias("refused"),
    )
    digest = F.hex(F.bit_xor(F.xxhash64("page_no", "attempt")))
    fetches = pages.groupBy(*FETCH_KEY).agg(digest, F.bool_or("refused")).collect()
    return {
        (endpoint, run_date): FetchState(*state)
        for endpoint, run_date, *state in fetches
    }


def logged_dates(responses: DataFrame) -> list[date]:
    """Return the distinct run dates in the log, in ascending order."""
    return sorted(
        row.run_date for row in responses.select("run_date").distinct().collect()
    )

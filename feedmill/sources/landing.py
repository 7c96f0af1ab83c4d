"""Fetch a day's pages from the configured feeds and append them to the response log.

Responses are checkpointed in batches under ``<root>/fetches`` during a fetch and committed to the
log together when it completes. An interrupted run therefore loses at most one batch and can't be
mistaken for a short but complete fetch.
"""

from __future__ import annotations

import hashlib
import logging
import time
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from datetime import date
from functools import reduce
from operator import or_
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.totals import or_zero
from feedmill.session import create_local_df
from feedmill.sources.http import Client, FeedError, Headers
from feedmill.sources.json_forms import RECORDS, JsonLayout
from feedmill.sources.json_pages import BAD_STATUS, validate_pages
from feedmill.sources.responses import (
    PAGE_KEY,
    get_latest_attempts,
    filter_by_endpoints,
)
from feedmill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

RESPONSE_LOG = "api_responses"
PAGE_PLACEHOLDER = "{page}"

_REQUEST_SCHEMA = "endpoint string, page_no bigint, url string, attempt int"
_LOG_COLUMNS = [
    "page_no",
    "endpoint",
    "run_date",
    "attempt",
    "url",
    "fetched_at",
    "status",
    "body",
]
# Checkpointed batches are read once more and then expire, so compaction is rarely worthwhile.
_MAX_UNCOMPACTED_BATCHES = 10_000
_MIN_ADDITIONAL_PAGES = 16


@dataclass(frozen=True)
class StopCondition:
    """Conditions that stop pagination at the first matching page, counting from 1.

    Pagination stops after ``empty_pages`` consecutive valid pages without records, at the page
    before one that returns ``status``, or at ``last_page``. A failed page matches none of these.
    """

    empty_pages: int | None = None
    status: int | None = None
    last_page: int | None = None


@dataclass(frozen=True)
class Feed:
    """Endpoint configuration. A ``url`` containing ``{page}`` is paginated from 1 until ``end``.

    ``expected_pages`` is the number of pages to request initially; it never affects what is logged.
    After ``max_failed_pages`` failures with no records in between, the fetch is aborted and logged
    as failed. If ``max_pages`` is set, a feed that continues past that page raises an error.
    """

    endpoint: str
    url: str
    form: JsonLayout = RECORDS
    expected_pages: int = 16
    end: StopCondition = StopCondition(empty_pages=3)
    max_failed_pages: int = 20
    max_pages: int | None = None
    headers: Headers = field(default=Headers(), repr=False)

    @property
    def paged(self) -> bool:
        return PAGE_PLACEHOLDER in self.url


def land_feeds(
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    run_date: date,
    client: Client = Client(),
    *,
    max_attempts: int = 3,
    retry_pause: float = 2.0,
    pages_per_save: int = 50_000,
) -> DataFrame:
    """Fetch the feeds, append to the response log and return their log rows for ``run_date``.

    Pages are requested on the executors in batches of at most ``pages_per_save``. Timeouts, server
    errors, rate-limited requests and unparseable bodies are retried. Rerunning an interrupted fetch
    for the same feeds and date requests only the pages that have no checkpointed response.
    """
    client = replace(
        client, headers={feed.endpoint: feed.headers.resolve() for feed in feeds}
    )
    check_endpoints(warehouse, feeds, claim=True)
    checkpoint = _FetchCheckpoint(warehouse, feeds, run_date, client)
    trackers = [_PaginationTracker(feed) for feed in feeds]
    while active_trackers := [
        tracker for tracker in trackers if tracker.last_page is None
    ]:
        pages_per_feed = max(pages_per_save // len(active_trackers), 1)
        batch = {
            tracker.feed: tracker.next_pages(pages_per_feed)
            for tracker in active_trackers
        }
        empty_or_failed = checkpoint.request_pages(batch)
        while retryable := [
            page
            for page in empty_or_failed
            if page.transient and page.attempt < max_attempts
        ]:
            time.sleep(retry_pause)
            empty_or_failed = [
                *set(empty_or_failed) - set(retryable),
                *checkpoint.retry(retryable),
            ]
        for tracker in active_trackers:
            by_page_no = {
                page.page_no: page
                for page in empty_or_failed
                if page.endpoint == tracker.feed.endpoint
            }
            tracker.advance(batch[tracker.feed], by_page_no)

    checkpoint.finish(
        {tracker.feed: range(1, tracker.last_page + 1) for tracker in trackers}
    )
    endpoints = [feed.endpoint for feed in feeds]
    return filter_by_endpoints(
        warehouse.read(RESPONSE_LOG), *endpoints, run_dates=[run_date]
    )


def check_endpoints(
    warehouse: Warehouse, feeds: Sequence[Feed], claim: bool = False
) -> None:
    """Raise if an endpoint name is registered to another URL; ``claim`` registers unused names."""
    for feed in feeds:
        path = f"{warehouse.root}/endpoints/{quote(feed.endpoint, safe='')}.url"
        if claim and not warehouse.files.exists(path):
            with suppress(FileExistsError):
                warehouse.files.create_text(path, feed.url)
        if (
            warehouse.files.exists(path)
            and (registered_url := warehouse.files.read_text(path)) != feed.url
        ):
            raise FeedError(
                f"endpoint {feed.endpoint!r} of {warehouse.root} stands for {registered_url}; "
                f"give {feed.url} an 'endpoint' name of its own"
            )


def get_fetch_checkpoints(warehouse: Warehouse) -> Warehouse:
    """Return the warehouse that stores checkpointed responses for incomplete fetches."""
    return Warehouse(
        warehouse.spark, f"{warehouse.root}/fetches", _MAX_UNCOMPACTED_BATCHES
    )


@dataclass
class _PaginationTracker:
    """Tracks a feed's pages in order, so its last page doesn't depend on batch boundaries."""

    feed: Feed
    reached: int = 0
    empty_in_a_row: int = 0
    failed_since_records: int = 0
    last_page: int | None = None

    def next_pages(self, max_batch_size: int) -> range:
        """Return the next page range, growing 25% at a time past ``expected_pages`` to limit waste."""
        remaining = self.feed.expected_pages - self.reached
        batch_size = (
            remaining
            if remaining > 0
            else max(self.reached // 4, _MIN_ADDITIONAL_PAGES)
        )
        end_page = self.reached + min(batch_size, max_batch_size)
        return range(
            self.reached + 1, min(end_page, self._known_last_page() or end_page) + 1
        )

    def advance(self, pages: range, empty_or_failed: Mapping[int, Row]) -> None:
        """Update pagination state for a batch, given its empty or permanently failed pages."""
        for page_no in pages:
            if self.feed.max_pages and page_no > self.feed.max_pages:
                raise FeedError(
                    f"{self.feed.url} has not ended after {self.reached} pages"
                )
            self.reached = page_no
            self.last_page = self._end_at(page_no, empty_or_failed.get(page_no))
            if self.last_page:
                break
        if any(
            page_no not in empty_or_failed
            for page_no in range(self.reached + 1, pages.stop)
        ):
            log.warning(
                "%s ends at page %d but has records later",
                self.feed.url,
                self.last_page,
            )

    def _end_at(self, page_no: int, empty_or_failed_page: Row | None) -> int | None:
        if empty_or_failed_page is None:
            self.empty_in_a_row = self.failed_since_records = 0
        elif (
            empty_or_failed_page.status
            and empty_or_failed_page.status == self.feed.end.status
        ):
            return max(page_no - 1, 1)
        elif empty_or_failed_page.problem:
            self.empty_in_a_row = 0
            self.failed_since_records += 1
        else:
            self.empty_in_a_row += 1
        at_empty_limit = self.empty_in_a_row == self.feed.end.empty_pages
        at_failure_limit = self.failed_since_records == self.feed.max_failed_pages
        return (
            page_no
            if at_empty_limit or at_failure_limit or page_no == self._known_last_page()
            else None
        )

    def _known_last_page(self) -> int | None:
        return self.feed.end.last_page if self.feed.paged else 1


class _FetchCheckpoint:
    """Checkpointed responses for a set of feeds on one date, including an interrupted run's."""

    def __init__(
        self,
        warehouse: Warehouse,
        feeds: Sequence[Feed],
        run_date: date,
        client: Client,
    ):
        self._warehouse = warehouse
        self._saved = get_fetch_checkpoints(warehouse)
        self._day, self._client = run_date, client
        self._forms = {feed.endpoint: feed.form for feed in feeds}
        self._table = hashlib.sha256(
            "\n".join(sorted(self._forms)).encode()
        ).hexdigest()[:16]
        last_version = self._saved.current(self._table)
        self._begun = (
            last_version is not None and last_version.noted_day("run_date") == run_date
        )
        self._earlier = self._saved.read_version(last_version) if self._begun else None

    def request_pages(self, batch: Mapping[Feed, range]) -> list[Row]:
        """Fetch any pages not yet checkpointed and return the batch's empty or failed pages."""
        spark = self._warehouse.spark
        requests = reduce(
            DataFrame.union,
            (_build_page_requests(spark, *feed_pages) for feed_pages in batch.items()),
        )
        if self._earlier is None:
            return self._barren(self._save(requests))
        existing = self._earlier.filter(_in_page_ranges(batch))
        requests = requests.join(existing, ["endpoint", "page_no"], "left_anti")
        return self._barren(
            existing if requests.isEmpty() else existing.union(self._save(requests))
        )

    def retry(self, pages: Sequence[Row]) -> list[Row]:
        """Retry the given pages and return those that still have no records."""
        retries = [{**page.asDict(), "attempt": page.attempt + 1} for page in pages]
        return self._barren(
            self._save(create_local_df(self._warehouse.spark, retries, _REQUEST_SCHEMA))
        )

    def finish(self, page_ranges: Mapping[Feed, range]) -> None:
        """Commit the responses in ``page_ranges`` to the log and clear the checkpoint."""
        responses = self._saved.read(self._table)
        # All jobs share the log, so retry on concurrent write conflicts.
        while not _try_append_responses(
            self._warehouse,
            responses.filter(_in_page_ranges(page_ranges)),
            page_ranges,
            self._day,
        ):
            pass
        self._saved.replace(self._table, responses.limit(0))

    def _save(self, requests: DataFrame) -> DataFrame:
        responses = self._client.request(requests).withColumn(
            "run_date", F.lit(self._day)
        )
        write = self._saved.append if self._begun else self._saved.replace
        version = write(self._table, responses, {"run_date": self._day})
        self._begun = True
        return self._saved.read_written([version])

    def _barren(self, responses: DataFrame) -> list[Row]:
        """Collect empty or failed pages. The result is bounded by batch size and usually small."""
        has_records = F.coalesce(F.array_size("records") > 0, F.lit(False)).alias(
            "filled"
        )
        validated = validate_pages(responses, self._forms).select(
            *PAGE_KEY,
            "attempt",
            "url",
            "status",
            "problem",
            _is_transient().alias("transient"),
            has_records,
        )
        return get_latest_attempts(validated).filter(~F.col("filled")).collect()


def _build_page_requests(spark: SparkSession, feed: Feed, pages: range) -> DataFrame:
    return spark.range(pages.start, pages.stop, numPartitions=1).select(
        F.lit(feed.endpoint).alias("endpoint"),
        F.col("id").alias("page_no"),
        F.replace(
            F.lit(feed.url), F.lit(PAGE_PLACEHOLDER), F.col("id").cast("string")
        ).alias("url"),
        F.lit(1).alias("attempt"),
    )


def _in_page_ranges(page_ranges: Mapping[Feed, range]) -> Column:
    endpoint = F.col("endpoint")
    page_no = F.col("page_no")
    conditions = (
        (endpoint == f.endpoint) & page_no.between(pages[0], pages[-1])
        for f, pages in page_ranges.items()
    )
    return reduce(or_, conditions)


def _is_transient() -> Column:
    status = F.col("status")
    is_retryable = status.isNull() | status.isin(408, 429) | (status >= 500)
    return F.col("problem").isNotNull() & (
        (F.col("problem") != BAD_STATUS) | is_retryable
    )


def _try_append_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    page_ranges: Mapping[Feed, range],
    run_date: date,
) -> bool:
    """Append responses to the log, returning False on a write conflict.

    Attempt numbers continue from those already logged for ``run_date``. If a feed has fewer pages
    than in an earlier fetch on that date, the partition is rewritten without the stale pages.
    Sorting enables data skipping when filtering by endpoint.
    """
    current = warehouse.current(RESPONSE_LOG)
    overwrite_dates = []
    if current:
        existing = warehouse.read_version(current).filter(F.col("run_date") == run_date)
        prior_attempts = (
            existing.filter(_in_page_ranges(page_ranges))
            .groupBy(*PAGE_KEY)
            .agg(F.max("attempt").alias("before"))
        )
        if not prior_attempts.isEmpty():
            responses = responses.join(prior_attempts, list(PAGE_KEY), "left")
            responses = responses.withColumn(
                "attempt", F.col("attempt") + or_zero("before")
            )
        is_stale = F.col("endpoint").isin(
            [feed.endpoint for feed in page_ranges]
        ) & ~_in_page_ranges(page_ranges)
        if not existing.filter(is_stale).isEmpty():
            responses = responses.select(_LOG_COLUMNS).union(existing.filter(~is_stale))
            overwrite_dates = [run_date]
    log_rows = responses.select(_LOG_COLUMNS).sortWithinPartitions(
        "run_date", "endpoint", "page_no"
    )
    staged = warehouse.stage_dates(RESPONSE_LOG, log_rows, "run_date", overwrite_dates)
    if staged.number == (current.number if current else 0) + 1:
        with suppress(FileExistsError):
            warehouse.publish(staged)
            return True
    return False

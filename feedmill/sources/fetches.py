"""Fetch-level metrics and status. A fetch succeeds if all of its pages are valid."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.json_values import is_filled
from feedmill.functions.totals import sum_or_zero
from feedmill.sources.json_forms import RECORDS, JsonLayout
from feedmill.sources.json_pages import BAD_STATUS, validate_pages, parse_pages
from feedmill.sources.responses import FETCH_KEY, PAGE_KEY, get_latest_attempts


def summarize_fetches(
    responses: DataFrame,
    form: JsonLayout = RECORDS,
    *,
    present: Sequence[str] = (),
    filled: Sequence[str] = (),
) -> DataFrame:
    """Return one summary row per fetch, in a single pass that doesn't shuffle response bodies.

    Each row has ``succeeded``, ``num_records`` across valid pages, and ``failure``, the first
    invalid page if any. For the requested fields, the optional ``present`` map counts the records
    that contain each field, and the optional ``filled`` map counts those where it is non-null.
    """
    metrics = {"present": (present, F.isnotnull), "filled": (filled, is_filled)}
    requested = {
        name: (fields, predicate)
        for name, (fields, predicate) in metrics.items()
        if fields
    }

    def count_per_page(
        fields: Sequence[str], predicate: Callable[[Column], Column]
    ) -> Column:
        return F.array(
            *(F.array_size(F.filter(F.col("records")[f], predicate)) for f in fields)
        )

    def sum_counts(name: str, fields: Sequence[str]) -> Column:
        sums = F.array(
            *(sum_or_zero(F.col(name)[index]) for index in range(len(fields)))
        )
        return F.map_from_arrays(F.lit(list(fields)), sums)

    attempts = parse_pages(responses, sorted({*present, *filled}), form).select(
        *PAGE_KEY,
        "attempt",
        _failure_details().alias("failure"),
        F.array_size("records").alias("num_records"),
        *(count_per_page(*spec).alias(name) for name, spec in requested.items()),
    )
    return (
        get_latest_attempts(attempts)
        .groupBy(*FETCH_KEY)
        .agg(
            (F.count("failure") == 0).alias("succeeded"),
            F.min("failure").alias("failure"),
            sum_or_zero(F.col("num_records")).alias("num_records"),
            *(
                sum_counts(name, fields).alias(name)
                for name, (fields, _) in requested.items()
            ),
        )
    )


def get_latest_records(
    records: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest typed record for each ``key``, with the key's record count as ``copies``.

    Records are ordered by run date, page and position. Records with a null key form one group.
    """
    record = F.col("record")
    sort_key = F.struct("run_date", "page_no", "position")
    return records.groupBy(*by, record[key].alias("key")).agg(
        F.max_by(record, sort_key).alias("record"), F.count("*").alias("copies")
    )


def daily_snapshots(
    records: DataFrame, run_dates: Sequence[date], key: str
) -> DataFrame:
    """Return one endpoint's latest record per non-null key for each of ``run_dates``."""
    latest_df = get_latest_records(
        records.filter(F.col("run_date").isin(list(run_dates))), key, by=["run_date"]
    )
    return latest_df.filter(F.isnotnull("key")).select("run_date", "record.*")


def fetch_health(
    responses: DataFrame, forms: Mapping[str, JsonLayout] | None = None
) -> DataFrame:
    """Count each fetch's pages and requests, and its retried, failed and unparseable pages.

    ``forms`` maps endpoints to their JSON layout. Unlisted endpoints default to ``RECORDS``.
    """
    attempts = validate_pages(responses, forms or {}).select(
        *PAGE_KEY, "attempt", "fetched_at", "problem"
    )
    pages = get_latest_attempts(
        attempts,
        F.count_distinct("attempt").alias("requests"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    problem = F.col("problem")
    return pages.groupBy(*FETCH_KEY).agg(
        F.count("*").alias("pages"),
        F.sum("requests").alias("requests"),
        F.count_if(F.col("requests") > 1).alias("retried_pages"),
        F.count_if(problem == BAD_STATUS).alias("refused_pages"),
        F.count_if(problem != BAD_STATUS).alias("unreadable_pages"),
        (F.count(problem) == 0).alias("succeeded"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )


def _failure_details() -> Column:
    return F.when(
        F.col("problem").isNotNull(), F.struct("page_no", "url", "status", "problem")
    )

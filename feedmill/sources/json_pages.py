"""Parse logged JSON responses into rows and track rejected pages."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill.functions.json_values import coerce_to_type, cast_strict
from feedmill.session import as_schema
from feedmill.sources.json_forms import RECORDS, JsonLayout, parse_bodies
from feedmill.sources.responses import (
    FETCH_KEY,
    PAGE_KEY,
    get_latest_responses,
    get_latest_attempts,
    is_request_failed,
    filter_by_endpoints,
)
from feedmill.storage.scratch import materialize
from feedmill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

BAD_STATUS = "bad_status"
REJECTED_PAGES = "rejected_pages"

_REJECTION_COLUMNS = ("attempt", "url", "status", "problem")


class PageError(ValueError):
    """Raised when a page is rejected in strict mode."""


def parse_pages(
    responses: DataFrame, fields: Sequence[str] | None = (), form: JsonLayout = RECORDS
) -> DataFrame:
    """Validate and parse each response body in a single pass, adding two columns.

    ``problem`` is the rejection reason, or null for a valid page. ``records`` holds a valid page's
    records in order, with variant values. Each record is a struct of the given ``fields``, or a
    map of all its fields if ``fields`` is None.
    """
    parsed_df, parse_error, records = parse_bodies(responses, fields, form)
    validated_df = parsed_df.withColumn(
        "problem", F.when(is_request_failed(), BAD_STATUS).otherwise(parse_error)
    )
    valid_records = F.when(F.col("problem").isNull(), records)
    return validated_df.select(
        *responses.columns, "problem", valid_records.alias("records")
    )


def validate_pages(responses: DataFrame, forms: Mapping[str, JsonLayout]) -> DataFrame:
    """Run ``parse_pages`` with no fields, using each endpoint's layout (default ``RECORDS``)."""
    overrides = {endpoint: form for endpoint, form in forms.items() if form != RECORDS}
    validated_df = parse_pages(
        responses.filter(~F.col("endpoint").isin(list(overrides)))
    )
    for form in dict.fromkeys(overrides.values()):
        endpoints = [endpoint for endpoint in overrides if overrides[endpoint] == form]
        validated_df = validated_df.union(
            parse_pages(filter_by_endpoints(responses, *endpoints), form=form)
        )
    return validated_df


def rejected_pages(responses: DataFrame, form: JsonLayout = RECORDS) -> DataFrame:
    """Return the rejected pages and their ``problem``, without shuffling response bodies."""
    validated_df = parse_pages(responses, (), form).select(
        *PAGE_KEY, *_REJECTION_COLUMNS
    )
    return get_latest_attempts(validated_df).filter(F.col("problem").isNotNull())


def cast_record(
    record: Column, schema: StructType, form: JsonLayout = RECORDS
) -> Column:
    """Cast a parsed record to ``schema``. Missing values and type mismatches become null."""
    columns = zip(schema, form.fields_for(schema.names))
    return F.struct(
        *(cast_strict(record[field], c.dataType).alias(c.name) for c, field in columns)
    )


def read_records(
    responses: DataFrame,
    schema: StructType | str,
    form: JsonLayout = RECORDS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Read typed records from valid pages as ``endpoint, run_date, page_no, position, record``.

    ``record`` is a struct so that a feed's field names can't collide with the metadata columns.
    Invalid pages are skipped, or raise ``PageError`` if ``strict`` is set.
    """
    parsed_log = ParsedLog.of(responses, schema, form)
    return (parsed_log.stored().raise_on_rejected() if strict else parsed_log).records()


@dataclass(frozen=True)
class ParsedLog:
    """A parsed response log, deduplicated to the latest response per page.

    ``rows`` has one row per record, plus one for each page with no records. Jobs that make several
    passes (validation, inference, loading) should materialize it with ``stored``, so that each
    body is shuffled once for deduplication and parsed once.
    """

    rows: DataFrame
    form: JsonLayout

    @classmethod
    def of(
        cls,
        responses: DataFrame,
        schema: StructType | str | None = None,
        form: JsonLayout = RECORDS,
    ) -> ParsedLog:
        """Lazily parse records as structs of ``schema``, or as maps of variants if it is None."""
        schema = None if schema is None else as_schema(schema)
        fields = None if schema is None else form.fields_for(schema.names)
        rejection = F.when(F.isnotnull("problem"), F.struct(*_REJECTION_COLUMNS)).alias(
            "rejection"
        )
        pages = parse_pages(get_latest_responses(responses), fields, form).select(
            *PAGE_KEY, rejection, "records"
        )
        records = F.posexplode_outer("records").alias("position", "record")
        rows = pages.select(*PAGE_KEY, "rejection", records)
        if schema is not None:
            rows = rows.withColumn("record", cast_record(F.col("record"), schema, form))
        return cls(rows, form)

    def stored(self, by_fetch: bool = False) -> ParsedLog:
        """Materialize rows in scratch storage. ``by_fetch`` partitions them for per-fetch reads."""
        partition_cols = list(FETCH_KEY) if by_fetch else None
        return replace(
            self, rows=materialize(self.rows, "parsed", partition_by=partition_cols)
        )

    def of_fetches(self, endpoint: str, run_dates: Iterable[date]) -> ParsedLog:
        return replace(
            self, rows=filter_by_endpoints(self.rows, endpoint, run_dates=run_dates)
        )

    def records(self) -> DataFrame:
        """Return each ``record`` from valid pages with its page key and zero-based ``position``."""
        return self.rows.filter(F.isnotnull("position")).drop("rejection")

    def declared_records(self, schema: StructType) -> DataFrame:
        """Return ``records`` cast to ``schema``. Already typed records are returned unchanged."""
        if isinstance(self.rows.schema["record"].dataType, StructType):
            return self.records()
        return self.records().withColumn(
            "record", cast_record(F.col("record"), schema, self.form)
        )

    def inferred_records(self, schema: StructType) -> DataFrame:
        """Coerce map ``records`` to the schema inferred from them, which fits every value."""
        values = (
            coerce_to_type(F.col("record")[f.name], f.dataType).alias(f.name)
            for f in schema
        )
        return self.records().withColumn("record", F.struct(*values))

    def fetches(self, *extra_aggs: Column) -> DataFrame:
        """Return one summary row per fetch, with ``succeeded`` true if all its pages are valid.

        Also includes ``num_records``, the first invalid page as ``failure``, and ``extra_aggs``.
        """
        failure = F.when(F.isnotnull("rejection"), F.struct("page_no", "rejection.*"))
        return self.rows.groupBy(*FETCH_KEY).agg(
            (F.count("rejection") == 0).alias("succeeded"),
            F.min(failure).alias("failure"),
            F.count("position").alias("num_records"),
            *extra_aggs,
        )

    def succeeded_dates(self) -> list[date]:
        """Return the sorted run dates of successful fetches. Assumes a single-endpoint log."""
        return sorted(
            fetch.run_date for fetch in self.fetches().filter("succeeded").collect()
        )

    def rejected(self) -> DataFrame:
        """Return the rejected pages in the same format as ``rejected_pages``."""
        return self.rows.filter(F.isnotnull("rejection.problem")).select(
            *PAGE_KEY, "rejection.*"
        )

    def report_rejected(
        self, warehouse: Warehouse, table: str = REJECTED_PAGES
    ) -> ParsedLog:
        """Overwrite ``table`` with the rejected pages and log a warning if there are any."""
        if count := warehouse.replace(table, self.rejected()).rows_written:
            log.warning(
                "%d rejected pages are listed in %s of %s", count, table, warehouse.root
            )
        return self

    def raise_on_rejected(self) -> ParsedLog:
        """Raise ``PageError`` for the first rejected page, if any."""
        for page in self.rejected().orderBy(*PAGE_KEY).take(1):
            raise PageError(
                f"{page.problem} on page {page.page_no} of {page.endpoint}, {page.run_date}: "
                f"{page.url} (status {page.status})"
            )
        return self

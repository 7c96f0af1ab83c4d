"""Load the fetched tables of a refresh from the response log."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill.plans.config import ConfigError, FetchedTable
from feedmill.session import JobPool, as_schema, short_error_message, case_sensitive
from feedmill.sources.json_inference import infer_schema
from feedmill.sources.json_pages import PageError, ParsedLog
from feedmill.sources.landing import Feed
from feedmill.sources.responses import (
    FetchState,
    fetch_states,
    logged_dates,
    filter_by_endpoints,
)
from feedmill.storage.warehouse import Warehouse

_UNLOGGED_FETCH_STATE = FetchState(digest="", refused=True)


class FetchedTables:
    """Validates and loads fetched tables, parsing each fetch at most once."""

    def __init__(self, responses: DataFrame, tables: Sequence[FetchedTable]):
        self._tables = tables
        self._responses = filter_by_endpoints(
            responses, *{table.feed.endpoint for table in tables}
        )
        self._parsed: dict[tuple[Feed, date], ParsedLog] = {}
        self._fetches: dict[tuple[str, date], Row] = {}
        self._states: dict[date, Mapping[tuple[str, date], FetchState]] = {}

    def check(self, table_dates: Iterable[tuple[FetchedTable, date]]) -> None:
        """Parse and validate the fetches for the given tables and dates, in one pass per feed."""
        dates_by_feed: dict[Feed, set[date]] = {}
        for table, run_date in table_dates:
            if table.all_days:
                self.read_states(logged_dates(self._responses))
            elif (table.feed, run_date) not in self._parsed:
                dates_by_feed.setdefault(table.feed, set()).add(run_date)
        spark = self._responses.sparkSession
        with case_sensitive(spark), JobPool(spark) as pool:
            states_future = pool.submit(
                self.read_states, set().union(*dates_by_feed.values())
            )
            list(pool.map(self._parse, dates_by_feed, dates_by_feed.values()))
            states_future.result()

    def read_states(self, run_dates: Iterable[date]) -> None:
        """Load and cache the fetch states for the given dates without reading response bodies."""
        if run_dates := [
            run_date for run_date in run_dates if run_date not in self._states
        ]:
            states = fetch_states(
                self._responses.filter(F.col("run_date").isin(run_dates))
            )
            self._states.update(dict.fromkeys(run_dates, states))

    def state(self, table: FetchedTable, run_date: date) -> str:
        """Return a digest of the fetches a table reads on a date. Their states must be loaded."""
        run_dates = sorted(self._states) if table.all_days else [run_date]
        digests = "".join(
            self._state_of(table, fetch_date).digest for fetch_date in run_dates
        )
        return hashlib.sha256(digests.encode()).hexdigest()[:16]

    def latest_complete_day(self) -> date | None:
        """Return the latest date on which every fetch succeeded.

        Older dates are read only as needed, and dates with a refused page are never parsed.
        """
        daily_tables = [table for table in self._tables if not table.all_days]
        for run_date in reversed(logged_dates(self._responses)):
            self.read_states([run_date])
            if not any(
                self._state_of(table, run_date).refused for table in daily_tables
            ):
                self.check((table, run_date) for table in daily_tables)
                if all(
                    self._fetches[table.feed.endpoint, run_date].succeeded
                    for table in daily_tables
                ):
                    return run_date
        return None

    def rows(
        self, table: FetchedTable, run_date: date, warehouse: Warehouse
    ) -> DataFrame:
        """Return the table's rows for a date already validated by ``check``.

        A failed fetch raises ``PageError`` with the URL. An ``all_days`` table writes its rejected
        pages to the warehouse and raises only in strict mode.
        """
        feed = table.feed
        if table.all_days:
            responses_df = filter_by_endpoints(self._responses, feed.endpoint)
            parsed_log = ParsedLog.of(
                responses_df, declared_schema(table), feed.form
            ).stored()
            parsed_log.report_rejected(warehouse, f"{table.name}_rejected_pages")
            return table_rows(
                table, parsed_log.raise_on_rejected() if table.strict else parsed_log
            )
        fetch = self._fetches.get((feed.endpoint, run_date))
        if fetch is None:
            raise PageError(f"no response from {feed.url} was logged on {run_date}")
        if not fetch.succeeded:
            page = fetch.failure
            raise PageError(f"{page.problem} from {page.url} (status {page.status})")
        return table_rows(
            table, self._parsed[feed, run_date].of_fetches(feed.endpoint, [run_date])
        )

    def _state_of(self, table: FetchedTable, run_date: date) -> FetchState:
        return self._states.get(run_date, {}).get(
            (table.feed.endpoint, run_date), _UNLOGGED_FETCH_STATE
        )

    def _parse(self, feed: Feed, run_dates: set[date]) -> None:
        """Parse a feed's responses, pruning to the declared schema if all its tables share it."""
        schemas = {
            declared_schema(table) for table in self._tables if table.feed == feed
        }
        responses_df = filter_by_endpoints(
            self._responses, feed.endpoint, run_dates=run_dates
        )
        parsed_log = ParsedLog.of(
            responses_df, schemas.pop() if len(schemas) == 1 else None, feed.form
        )
        parsed_log = parsed_log.stored(by_fetch=len(run_dates) > 1)
        for fetch in parsed_log.fetches().collect():
            self._fetches[fetch.endpoint, fetch.run_date] = fetch
        self._parsed.update({(feed, run_date): parsed_log for run_date in run_dates})


def declared_schema(table: FetchedTable) -> StructType | None:
    """Parse the table's declared schema, if any. Validating it requires Spark."""
    try:
        return None if table.schema is None else as_schema(table.schema)
    except ParseException as error:
        raise ConfigError(
            f"table {table.name!r}: invalid schema: {short_error_message(error)}"
        ) from error


def table_rows(table: FetchedTable, parsed_log: ParsedLog) -> DataFrame:
    """Return parsed records with the table's declared schema, or one inferred from all records."""
    if (schema := declared_schema(table)) is None:
        schema = infer_schema(parsed_log.records(), table.inference)
        records_df = parsed_log.inferred_records(schema)
    else:
        records_df = parsed_log.declared_records(schema)
    record_cols = [F.col("record")[name].alias(name) for name in schema.names]
    date_cols = ["run_date"] if table.all_days else []
    return records_df.select(
        *record_cols,
        *date_cols,
        *(["page_no", "position"] if table.keep_position else []),
    )

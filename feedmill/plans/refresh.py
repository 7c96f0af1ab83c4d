"""Build the configured tables, publish them to the warehouse and export them as CSV."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from feedmill.plans import manifest
from feedmill.plans.config import (
    ALL,
    Config,
    DerivedTable,
    FetchedTable,
    Table,
    select_tables,
)
from feedmill.plans.derived import derive_table, plan_tables
from feedmill.plans.fetched import FetchedTables, declared_schema
from feedmill.plans.manifest import ManifestEntry, Manifest
from feedmill.plans.publish import finalize_export, publish_table
from feedmill.session import JobPool, short_error_message, case_sensitive
from feedmill.sources.http import Client
from feedmill.sources.landing import RESPONSE_LOG, check_endpoints, land_feeds
from feedmill.sources.responses import logged_dates
from feedmill.sources.tables import read_stored
from feedmill.storage.scratch import scratch_scope
from feedmill.storage.warehouse import Warehouse, validate_name

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _RunContext:
    id: str
    day: date | None
    stored: Mapping[str, DataFrame]
    fetched: FetchedTables | None


class Refresh:
    """Refreshes the selected tables of one or more jobs.

    Each table and its export are staged and published only after validation, so a failure leaves
    the previous version in place. Downstream tables in the same job are then skipped; other jobs
    read the stored version. Independent tables are built concurrently.

    Fetched tables are loaded from the ``responses`` log. If it is omitted, they are first fetched
    with ``client`` and logged in the warehouse. Inputs that the run doesn't build are read from
    the warehouse or from ``source_folder``. Column names are case-sensitive, as they are in JSON.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        configs: Sequence[Config],
        selection: str | Iterable[str] = ALL,
        *,
        responses: DataFrame | None = None,
        source_folder: str | None = None,
        client: Client = Client(),
    ):
        self.tables = select_tables(configs, selection)
        for table in _filter_fetched_tables(self.tables):
            declared_schema(table)
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._responses = responses
        self._source_folder = source_folder
        self._client = client
        self._logged = None
        if responses is not None:
            self._logged = FetchedTables(responses, _filter_fetched_tables(self.tables))

    def run(self, run_date: date | None = None, run_id: str | None = None) -> Manifest:
        """Refresh the tables from the fetches for ``run_date``, which defaults to today (UTC).

        Pass the ``run_id`` of an earlier run to skip the tables it already completed.
        """
        if run_date is None and _filter_fetched_tables(self.tables):
            run_date = datetime.now(UTC).date()
        run_id = validate_name(run_id, "run id") if run_id else _new_run_id()
        return self._run(self.tables, run_date, run_id)

    def run_latest(self) -> Manifest | None:
        """Refresh from the latest logged date on which all fetches succeeded, if there is one."""
        run_date = self._require_log().latest_complete_day()
        return (
            self.run(run_date)
            if run_date or not _filter_fetched_tables(self.tables)
            else None
        )

    def resume(self) -> Manifest | None:
        """Resume the run that most recently published a selected table, if it was interrupted."""
        versions = [self._warehouse.current(table.name) for table in self.tables]
        refreshed_versions = [
            version for version in versions if version and "run_id" in version.notes
        ]
        latest = max(
            refreshed_versions,
            key=lambda version: version.notes["published_at"],
            default=None,
        )
        if latest is None or manifest.has_ended(
            self._warehouse, latest.notes["run_id"]
        ):
            return None
        return self.run(latest.noted_day("run_date"), latest.notes["run_id"])

    def catch_up(self) -> list[Manifest]:
        """Process the logged dates in order, refreshing the tables that have unprocessed data.

        A table is due for a date if it has never run for that date, if new responses were logged
        since it did, or if an upstream table is due. Tables never revert to a date earlier than
        that of their stored version.
        """
        fetched_tables = self._require_log()
        run_dates = logged_dates(self._responses)
        fetched_tables.read_states(run_dates)
        attempted = manifest.attempted_fetch_states(
            self._warehouse, [table.name for table in self.tables]
        )
        due_by_date: dict[date, dict[str, Table]] = {day: {} for day in run_dates}
        for table in self.tables:
            eligible_dates = self._open_days(table, run_dates)
            for day, due_tables in due_by_date.items():
                state = (
                    fetched_tables.state(table, day)
                    if isinstance(table, FetchedTable)
                    else None
                )
                has_new_data = (
                    day in eligible_dates and (table.name, day, state) not in attempted
                )
                if has_new_data or any(name in due_tables for name in table.inputs):
                    due_tables[table.name] = table
        fetched_tables.check(
            (table, day)
            for day in run_dates
            for table in _filter_fetched_tables(due_by_date[day].values())
        )
        return [
            self._run([*due_by_date[day].values()], day, _new_run_id())
            for day in run_dates
            if due_by_date[day]
        ]

    def dry_run(self) -> dict[str, DataFrame]:
        """Validate inputs and plan the tables without writing, returning empty DataFrames."""
        with case_sensitive(self._spark):
            return plan_tables(
                self._spark, self.tables, self._stored_inputs(self.tables)
            )

    def _require_log(self) -> FetchedTables:
        if self._logged is None:
            raise ValueError("this refresh was not given a response log")
        return self._logged

    def _open_days(self, table: Table, run_dates: Sequence[date]) -> set[date]:
        """Return the dates that can trigger a refresh of the table without an upstream change.

        Only daily fetched tables vary by date, so all other tables use just the latest date.
        """
        if not isinstance(table, FetchedTable) or table.all_days:
            return set(run_dates[-1:])
        version = self._warehouse.current(table.name)
        stored_date = version and version.noted_day("run_date")
        return {day for day in run_dates if not stored_date or day >= stored_date}

    def _run(
        self, tables: Sequence[Table], run_date: date | None, run_id: str
    ) -> Manifest:
        pending = self._unfinished(tables, run_id)
        with case_sensitive(self._spark):
            stored_inputs = self._stored_inputs(pending)
            if any(
                isinstance(table, DerivedTable) and not table.is_stack
                for table in pending
            ):
                plan_tables(self._spark, pending, stored_inputs)
            fetched_tables = self._fetch(_filter_fetched_tables(pending), run_date)
            entries = self._build_all(
                _RunContext(run_id, run_date, stored_inputs, fetched_tables),
                tables,
                pending,
            )
        run_manifest = Manifest(run_id, entries)
        run_manifest.save(self._warehouse)
        return run_manifest

    def _unfinished(self, tables: Sequence[Table], run_id: str) -> list[Table]:
        """Return the tables this run has not yet published, plus their downstream tables."""
        pending: dict[str, Table] = {}
        for table in tables:
            version = self._warehouse.current(table.name)
            is_published = version is not None and version.notes.get("run_id") == run_id
            if not is_published or any(name in pending for name in table.inputs):
                pending[table.name] = table
        return list(pending.values())

    def _stored_inputs(self, tables: Sequence[Table]) -> dict[str, DataFrame]:
        """Read the inputs that come from storage, failing before any write if one is missing.

        A selected table that has never been built successfully fails only its downstream tables.
        """
        input_names = {n for table in tables for n in table.inputs} - {
            table.name for table in tables
        }
        selected_names = {table.name for table in self.tables}
        input_names = sorted(
            n
            for n in input_names
            if n not in selected_names or self._warehouse.exists(n)
        )
        with JobPool(self._spark) as pool:
            return dict(zip(input_names, pool.map(self._read, input_names)))

    def _read(self, name: str) -> DataFrame:
        return read_stored(self._warehouse, name, self._source_folder)

    def _fetch(
        self, tables: Sequence[FetchedTable], run_date: date | None
    ) -> FetchedTables | None:
        if not tables:
            return None
        fetched_tables = self._logged
        feeds = list(dict.fromkeys(table.feed for table in tables))
        check_endpoints(self._warehouse, feeds)
        if fetched_tables is None:
            land_feeds(self._warehouse, feeds, run_date, self._client)
            fetched_tables = FetchedTables(self._warehouse.read(RESPONSE_LOG), tables)
        fetched_tables.check((table, run_date) for table in tables)
        return fetched_tables

    def _build_all(
        self, context: _RunContext, tables: Sequence[Table], pending: Sequence[Table]
    ) -> dict[str, ManifestEntry]:
        """Submit table builds in declaration order; each build waits for its upstream tables."""
        futures: dict[str, Future[ManifestEntry]] = {}
        with JobPool(self._spark) as pool:
            for table in tables:
                if table in pending:
                    upstream = {
                        name: futures[name] for name in table.inputs if name in futures
                    }
                    futures[table.name] = pool.submit(
                        self._attempt, context, table, upstream
                    )
                else:
                    futures[table.name] = pool.submit(self._keep, context, table)
        return {name: future.result() for name, future in futures.items()}

    def _keep(self, context: _RunContext, table: Table) -> ManifestEntry:
        """Mark a table as already done, finalizing its export in case the run was interrupted."""
        finalize_export(self._warehouse, self._warehouse.require(table.name))
        return self._entry(context, table, manifest.ALREADY_DONE)

    def _attempt(
        self,
        context: _RunContext,
        table: Table,
        upstream: Mapping[str, Future[ManifestEntry]],
    ) -> ManifestEntry:
        stale_inputs = [
            name for name, future in upstream.items() if not future.result().succeeded
        ]
        try:
            if current_version := self._warehouse.current(table.name):
                finalize_export(self._warehouse, current_version)
            if blocking_inputs := [
                name for name in stale_inputs if name not in table.sources
            ]:
                return self._entry(
                    context,
                    table,
                    manifest.SKIPPED,
                    f"{blocking_inputs[0]} was not refreshed",
                )
            with scratch_scope():
                self._build(context, table)
        except Exception as error:
            log.warning(
                "%s was not refreshed: %s", table.name, short_error_message(error)
            )
            log.debug("what stopped %s", table.name, exc_info=True)
            return self._entry(
                context, table, manifest.FAILED, short_error_message(error)
            )
        return self._entry(context, table, manifest.REFRESHED)

    def _build(self, context: _RunContext, table: Table) -> None:
        if isinstance(table, FetchedTable):
            df = context.fetched.rows(table, context.day, self._warehouse)
            data_date = context.day
        else:
            inputs = {
                n: context.stored[n] if n in context.stored else self._read(n)
                for n in table.inputs
            }
            df = derive_table(self._spark, table, inputs)
            data_date = self._oldest_data(table.inputs)
        metadata = {
            "run_id": context.id,
            "run_date": context.day,
            "data_date": data_date,
        }
        publish_table(self._warehouse, table, df, metadata)

    def _oldest_data(self, table_names: Iterable[str]) -> date | None:
        versions = filter(None, map(self._warehouse.current, table_names))
        return min(
            filter(None, (v.noted_day("data_date") for v in versions)), default=None
        )

    def _entry(
        self, context: _RunContext, table: Table, status: str, error: str | None = None
    ) -> ManifestEntry:
        entry = ManifestEntry(
            context.id,
            context.day,
            table.group,
            table.name,
            status,
            table.description,
            error,
        )
        if context.fetched and isinstance(table, FetchedTable):
            entry = replace(
                entry, fetch_state=context.fetched.state(table, context.day)
            )
        return entry.describing(self._warehouse.current(table.name))


def _filter_fetched_tables(tables: Iterable[Table]) -> list[FetchedTable]:
    return [table for table in tables if isinstance(table, FetchedTable)]


def _new_run_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

"""Run manifests that record the outcome of a refresh for each table.

Each run writes its own JSON file to ``<root>/manifests``, so concurrent jobs never conflict.
The same entries are written as Markdown to ``<root>/runs/<run id>``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.session import create_local_df
from feedmill.storage.warehouse import TableVersion, Warehouse

MANIFEST_SCHEMA = (
    "run_id string, run_date date, group_name string, table_name string, status string, "
    "num_records bigint, num_columns int, data_date date, description string, csv_path string, "
    "preview string, error string, fetch_state string"
)

REFRESHED = "refreshed"
ALREADY_DONE = "already_done"
FAILED = "failed"
SKIPPED = "skipped"


class RefreshError(RuntimeError):
    """Raised when one or more tables fail to refresh."""


@dataclass(frozen=True)
class ManifestEntry:
    """The outcome for one table in one run.

    The statistics describe the version stored after the run. For a failed or skipped table, that is
    the previous version, if any. ``data_date`` is the date of the oldest fetch it was built from.
    ``fetch_state`` is a digest of a fetched table's logged attempts for the run date.
    """

    run_id: str
    run_date: date | None
    group_name: str
    table_name: str
    status: str
    description: str
    error: str | None = None
    num_records: int | None = None
    num_columns: int | None = None
    data_date: date | None = None
    csv_path: str | None = None
    preview: str | None = None
    fetch_state: str | None = None

    @property
    def succeeded(self) -> bool:
        return self.status in (REFRESHED, ALREADY_DONE)

    def describing(self, version: TableVersion | None) -> ManifestEntry:
        """Return this entry populated with the stored version's metadata, if there is a version."""
        if version is None:
            return self
        return replace(
            self,
            num_records=version.notes.get("num_records"),
            num_columns=len(version.schema),
            data_date=version.noted_day("data_date"),
            csv_path=version.notes.get("csv_path"),
            preview=version.notes.get("preview"),
        )


@dataclass(frozen=True)
class Manifest:
    """The entries of one run, keyed by table name in build order."""

    run_id: str
    entries: dict[str, ManifestEntry]

    @property
    def succeeded(self) -> bool:
        return all(entry.succeeded for entry in self.entries.values())

    def raise_on_failure(self) -> Manifest:
        failures = [e for e in self.entries.values() if e.status == FAILED]
        if failures:
            raise RefreshError(
                "; ".join(f"{e.table_name}: {e.error}" for e in failures)
            )
        return self

    def to_json_lines(self) -> str:
        return "".join(
            json.dumps(asdict(e), default=str) + "\n" for e in self.entries.values()
        )

    def to_markdown(self) -> str:
        parts = [f"# Run {self.run_id}"]
        for entry in self.entries.values():
            parts += [
                f"## {entry.table_name}: {entry.status}",
                entry.description,
                entry.error,
            ]
            if entry.num_columns is not None:
                size_summary = f"{entry.num_records} rows and {entry.num_columns} columns are stored."
                parts += [
                    size_summary,
                    entry.csv_path and f"Export: {entry.csv_path}",
                    entry.preview,
                ]
        return "\n\n".join(filter(None, parts)) + "\n"

    def save(self, warehouse: Warehouse) -> None:
        fs = warehouse.files
        timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        fs.create_text(
            f"{_folder(warehouse)}/{timestamp}-{self.run_id}.json", self.to_json_lines()
        )
        fs.create_text(
            f"{run_folder(warehouse, self.run_id)}/{timestamp}.md", self.to_markdown()
        )


def run_folder(warehouse: Warehouse, run_id: str) -> str:
    """Return the directory for a run's Markdown manifest."""
    return f"{warehouse.root}/runs/{run_id}"


def has_ended(warehouse: Warehouse, run_id: str) -> bool:
    """Return whether a run completed, even if some tables failed."""
    return warehouse.files.exists(run_folder(warehouse, run_id))


def attempted_fetch_states(
    warehouse: Warehouse, table_names: Sequence[str]
) -> set[tuple[str, date, str | None]]:
    """Return every attempted ``(table_name, run_date, fetch_state)``, regardless of outcome."""
    entries_df = read_manifests(warehouse).filter(
        F.col("table_name").isin(list(table_names))
    )
    return set(
        entries_df.select("table_name", "run_date", "fetch_state").distinct().collect()
    )


def read_manifests(warehouse: Warehouse) -> DataFrame:
    """Read the manifest entries of all runs."""
    if not warehouse.files.exists(_folder(warehouse)):
        return create_local_df(warehouse.spark, [], MANIFEST_SCHEMA)
    return warehouse.spark.read.json(
        _folder(warehouse), MANIFEST_SCHEMA, mode="FAILFAST"
    )


def _folder(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/manifests"

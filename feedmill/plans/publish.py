"""Stage, validate, publish and export a new version of a configured table."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from feedmill.operators.metadata import markdown_preview
from feedmill.plans.config import Table
from feedmill.quality.checks import Check, NullSpikeCheck, run_checks
from feedmill.session import JobPool
from feedmill.storage.exports import export_path, publish_export, stage_export
from feedmill.storage.warehouse import VersionMetadata, TableVersion, Warehouse


class CheckError(ValueError):
    """Raised when a new table version fails its data quality checks."""


def publish_table(
    warehouse: Warehouse, table: Table, df: DataFrame, metadata: VersionMetadata
) -> None:
    """Publish ``df`` and its export using the write-audit-publish pattern.

    ``df`` is computed once; the checks, preview and export read the staged data. On success, both
    the table and the export are updated. On error, neither is: the version is rolled back if its
    export can't be moved into place. If the process is killed between the two steps,
    ``finalize_export`` completes the move.
    """
    staged_version = warehouse.stage(table.name, df)
    staged_df = warehouse.read_version(staged_version)
    _enforce_checks(warehouse, table, staged_df)

    with JobPool(warehouse.spark, max_workers=1) as pool:
        preview_future = pool.submit(markdown_preview, staged_df, table.preview_order)
        staged_export = stage_export(
            staged_df,
            warehouse.export_folder,
            table.name,
            table.single_file,
            compress=not table.plain_export,
        )
    metadata = {
        **metadata,
        "num_records": staged_version.rows_written,
        "staged_export": staged_export,
        "csv_path": export_path(warehouse.export_folder, table.name),
        "preview": preview_future.result(),
        "published_at": datetime.now(UTC).isoformat(),
    }
    try:
        finalize_export(warehouse, warehouse.publish(staged_version, metadata))
    except Exception:
        current_version = warehouse.current(table.name)
        if (
            current_version
            and current_version.notes.get("staged_export") == staged_export
        ):
            warehouse.withdraw(current_version)
        raise


def finalize_export(warehouse: Warehouse, version: TableVersion) -> None:
    """Move a published version's staged export to its final path. No-op if already moved."""
    if staged_export := version.notes.get("staged_export"):
        publish_export(
            warehouse.files, staged_export, warehouse.export_folder, version.table
        )


def _enforce_checks(warehouse: Warehouse, table: Table, staged_df: DataFrame) -> None:
    """Run the table's checks, raising on failure. Null spike baselines default to the live version."""
    live_version_alias = "the live version"

    def with_default_baseline(check: Check) -> Check:
        if (
            isinstance(check, NullSpikeCheck)
            and not check.baseline
            and warehouse.exists(table.name)
        ):
            return replace(check, baseline=live_version_alias)
        return check

    def load_table(name: str) -> DataFrame:
        if name == table.name:
            return staged_df
        return warehouse.read(table.name if name == live_version_alias else name)

    results = run_checks(
        warehouse.spark,
        [with_default_baseline(check) for check in table.checks],
        load_table,
    )
    if failures := [result for result in results if not result.passed]:
        raise CheckError(
            "; ".join(f"{result.subject}: {result.explanation}" for result in failures)
        )

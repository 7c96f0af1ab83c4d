"""Upsert fetched records into a stored table by key, writing only those records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.operators.joins import probe_join
from feedmill.sources.fetches import get_latest_records
from feedmill.sources.json_pages import read_records
from feedmill.storage.scratch import materialize
from feedmill.storage.warehouse import Warehouse

ACTION_COLUMN = "action"
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


@dataclass(frozen=True)
class MergeReport:
    """Counts of keys upserted and of fetched records skipped because of a null key."""

    merged_keys: int
    skipped_records: int


def init_merged_table(warehouse: Warehouse, table: str, df: DataFrame) -> None:
    """Seed the target table that later fetches are merged into."""
    warehouse.replace(table, df.withColumn(ACTION_COLUMN, F.lit(KEPT)))


def merge_fetched(
    responses: DataFrame, warehouse: Warehouse, table: str, key: str = "id"
) -> MergeReport:
    """Upsert the latest fetched record for each key, replacing all stored rows with that key.

    Records are read from all valid pages of one endpoint using the target table's schema. Rows
    whose key wasn't fetched are unchanged. ``action`` is relative to the initial table, so merging
    the same pages again, for example after an interruption, is idempotent. The last write wins,
    so run dates that are merged separately must be merged in chronological order.
    """
    target = warehouse.read(table)
    records = read_records(responses, target.drop(ACTION_COLUMN).schema)
    latest = materialize(get_latest_records(records, key), "merge")
    is_null_key = F.isnull("key")
    skipped_count = sum(
        row.copies for row in latest.filter(is_null_key).select("copies").take(1)
    )

    initial_keys = target.filter(F.col(ACTION_COLUMN) != INSERTED).select(
        key, F.lit(UPDATED).alias(ACTION_COLUMN)
    )
    changes = probe_join(
        latest.filter(~is_null_key).select("record.*"), initial_keys.distinct(), key
    )
    changes = changes.fillna({ACTION_COLUMN: INSERTED}).select(target.columns)
    version = warehouse.upsert(
        table, changes, [key], {"skipped_records": skipped_count}
    )
    return MergeReport(version.rows_written, skipped_count)

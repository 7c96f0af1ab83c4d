"""Maintain an SCD Type 2 history of user names and companies from snapshot fetches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.operators.clean import clean_records
from feedmill.operators.snapshots import build_calendar, build_validity_intervals
from feedmill.sources.fetches import daily_snapshots
from feedmill.sources.json_pages import ParsedLog
from feedmill.sources.responses import fetch_states
from feedmill.storage.warehouse import DELETED, Warehouse

HISTORY_TABLE = "user_history"

_USER_SCHEMA = "id bigint, name string, company struct<name: string>"
_TRACKED_FIELDS = {"full_name": "name", "company": "company.name"}
_KEY = ["id", "valid_from"]


def extend_user_history(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update the stored history with new or changed fetches of the users endpoint.

    Each row covers consecutive successful fetches in which a user had the same name and company,
    from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null for current rows). A user who
    disappears and reappears gets a new row. A failed fetch never closes an interval.

    The table metadata stores a digest of each date's fetch attempts. When a late-arriving response
    repairs or changes a date, intervals are recomputed from that point. Other dates are
    reconstructed from the history, so ``responses`` may omit any date but must contain all logged
    responses for the dates it includes. Only changed rows are written. Returns the full history.
    """
    current_version = warehouse.current(HISTORY_TABLE)
    metadata = current_version.notes if current_version else {}
    stored_digests = metadata.get("states", {})
    digests = {
        str(day): state.digest for (_, day), state in fetch_states(responses).items()
    }
    changed_dates = [
        date.fromisoformat(day)
        for day in digests
        if digests[day] != stored_digests.get(day)
    ]
    if current_version and not changed_dates:
        return warehouse.read_version(current_version)

    parsed = ParsedLog.of(
        responses.filter(F.col("run_date").isin(changed_dates)), _USER_SCHEMA
    ).stored()
    succeeded_dates = parsed.succeeded_dates()
    fields = {
        "id": "id",
        "run_date": "run_date",
        "valid_from": "run_date",
        **_TRACKED_FIELDS,
    }
    snapshots = clean_records(
        daily_snapshots(parsed.records(), succeeded_dates, "id"), fields, "id"
    )

    unchanged_dates = sorted(
        set(map(date.fromisoformat, metadata.get("applied", []))) - set(changed_dates)
    )
    replay_start = max(
        (day for day in unchanged_dates if day < min(changed_dates)), default=None
    )
    replay_dates = [
        day for day in unchanged_dates if replay_start is None or day >= replay_start
    ]
    if current_version:
        history = warehouse.read_version(current_version)
        history = (
            history.filter(F.isnull("valid_to") | (F.col("valid_to") > replay_start))
            if replay_start
            else history
        )
        snapshots = snapshots.unionByName(
            _reconstruct_snapshots(history, replay_dates, replay_start)
        )

    calendar = build_calendar(warehouse.spark, [*replay_dates, *succeeded_dates])
    intervals = build_validity_intervals(
        snapshots, calendar, ["id"], list(_TRACKED_FIELDS)
    )
    changes = _diff_history(history, intervals) if current_version else intervals
    metadata = {
        "states": stored_digests | digests,
        "applied": sorted([*unchanged_dates, *succeeded_dates]),
    }
    return warehouse.read_version(
        warehouse.upsert(HISTORY_TABLE, changes, _KEY, metadata)
    )


def _reconstruct_snapshots(
    history: DataFrame, dates: list[date], replay_start: date | None
) -> DataFrame:
    """Rebuild snapshots for ``dates``, keeping the original ``valid_from`` on ``replay_start``."""
    start = F.col("valid_from")
    end = F.col("valid_to")
    run_date = F.col("run_date")
    dates = F.lit(dates).cast("array<date>")
    covered_dates = F.filter(
        dates, lambda day: (day >= start) & (end.isNull() | (day < end))
    )
    snapshots = history.withColumn("run_date", F.explode(covered_dates)).drop(
        "valid_to"
    )
    return snapshots.withColumn(
        "valid_from", F.when(run_date == F.lit(replay_start), start).otherwise(run_date)
    )


def _diff_history(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn the old intervals into the new ones."""
    values = F.struct("valid_to", *_TRACKED_FIELDS)
    old = old.select(*_KEY, values.alias("old"))
    new = new.select(*_KEY, values.alias("new"))
    changes = new.join(old, _KEY, "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    return changes.select(*_KEY, "new.*", F.isnull("new").alias(DELETED))

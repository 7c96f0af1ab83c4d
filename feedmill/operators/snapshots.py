"""Compare full snapshots of a table taken on different dates.

``snapshots`` has at most one row per ``run_date`` and key. ``calendar`` has one row per snapshot,
including empty ones, with its ``run_date`` and, when several feeds are processed together, the key
columns that identify the feed. Rows with dates outside the calendar are ignored.

The calendar and each key's window partition hold at most one row per feed and date, regardless of
table size. All dates are processed in a single pass, and value comparisons are null-safe.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmill.session import create_local_df


def build_calendar(spark: SparkSession, run_dates: Iterable[date]) -> DataFrame:
    """Build the snapshot calendar for a single feed."""
    return create_local_df(
        spark, [{"run_date": day} for day in run_dates], "run_date date"
    )


def diff_snapshots(
    snapshots: DataFrame,
    calendar: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
    labels: tuple[str, str, str] = ("inserted", "updated", "deleted"),
) -> DataFrame:
    """Return the changes between consecutive snapshots; the first snapshot produces none.

    Each change row has the key, the later ``run_date``, one of the three ``labels`` as ``change``,
    and the ``values`` as ``before`` and ``after`` structs, which are null where the key was absent.
    """

    def build_change(
        date_col: str, label: Column, before: Column, after: Column
    ) -> Column:
        return F.struct(
            F.col(date_col).alias("run_date"),
            label.alias("change"),
            before.alias("before"),
            after.alias("after"),
        )

    inserted, updated, deleted = map(F.lit, labels)
    before = F.col("_before")
    current = F.col("_now")
    after = F.col("_after")
    upsert_event = F.when(
        F.col("_previous").isNotNull() & ~current.eqNullSafe(before),
        build_change(
            "run_date",
            F.when(before.isNull(), inserted).otherwise(updated),
            before,
            current,
        ),
    )
    delete_event = F.when(
        F.col("_next").isNotNull() & after.isNull(),
        build_change("_next", deleted, current, after),
    )
    changes = F.array_compact(F.array(upsert_event, delete_event))
    return _with_adjacent_snapshots(snapshots, calendar, key, values).select(
        *key, F.inline(changes)
    )


def build_validity_intervals(
    snapshots: DataFrame, calendar: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive snapshots with equal ``values`` into one row (SCD Type 2).

    Every snapshot row must have a ``valid_from``; an interval uses that of its first row.
    ``valid_to`` is the date of the first snapshot after the interval, or null if it is still open.
    """
    current = F.col("_now")
    key_window = Window.partitionBy(*key).orderBy("run_date")
    valid_from = F.max(
        F.when(~current.eqNullSafe(F.col("_before")), F.col("valid_from"))
    ).over(key_window)
    return (
        _with_adjacent_snapshots(snapshots, calendar, key, values)
        .withColumn("valid_from", valid_from)
        .filter(~current.eqNullSafe(F.col("_after")))
        .select(*key, "valid_from", F.col("_next").alias("valid_to"), *values)
    )


def _with_adjacent_snapshots(
    snapshots: DataFrame, calendar: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Add the adjacent snapshot dates and each key's previous, current and next values."""
    feed_cols = [name for name in calendar.columns if name != "run_date"]
    feed_window = Window.partitionBy(*feed_cols).orderBy("run_date")
    dates_df = calendar.withColumns(
        {
            "_previous": F.lag("run_date").over(feed_window),
            "_next": F.lead("run_date").over(feed_window),
        }
    )
    key_window = Window.partitionBy(*key).orderBy("run_date")
    current = F.struct(*values)

    def get_values_at(date_col: str, offset: int) -> Column:
        key_exists = F.lead("run_date", offset).over(key_window) == F.col(date_col)
        return F.when(key_exists, F.lead(current, offset).over(key_window))

    # Broadcast a single feed's calendar, as it has one row per date. Otherwise let Spark decide.
    return snapshots.join(
        dates_df if feed_cols else F.broadcast(dates_df), [*feed_cols, "run_date"]
    ).withColumns(
        {
            "_before": get_values_at("_previous", -1),
            "_now": current,
            "_after": get_values_at("_next", 1),
        }
    )

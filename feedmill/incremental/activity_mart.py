"""Incrementally maintain the user activity mart from upserts to the todos table."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.totals import or_zero
from feedmill.marts.activity import ACTIVITY_COUNTS, user_activity_mart
from feedmill.operators.joins import probe_join, salted_join
from feedmill.storage.scratch import materialize
from feedmill.storage.warehouse import DELETED, Warehouse

MART_TABLE = "user_activity_counts"
VERSION_COLUMN = "todos_version"


def build_activity_mart(
    warehouse: Warehouse, todos_table: str, comments: DataFrame
) -> int:
    """Fully rebuild the mart and return the todos table version it was built from.

    Each row's ``todos_version`` is the version in which its counts last changed.
    """
    version = warehouse.require(todos_table)
    mart = user_activity_mart(warehouse.read_version(version), comments)
    counts = mart.select(
        "user_id", *ACTIVITY_COUNTS, F.lit(version.number).alias(VERSION_COLUMN)
    )
    warehouse.replace(MART_TABLE, counts, {VERSION_COLUMN: version.number})
    return version.number


def update_activity_mart(warehouse: Warehouse, todos_table: str) -> None:
    """Update the mart with the todos upserts committed since the last processed version.

    Changed todos are subtracted from their old owners' counts and added to their new owners'. Only
    users whose counts change are written, and users with no remaining activity are deleted. The
    processed version is committed with the rows, so each upsert is applied exactly once.
    """
    last_processed = warehouse.require(MART_TABLE).notes[VERSION_COLUMN]
    upserts = warehouse.history(todos_table, after=last_processed)
    if not upserts:
        return
    if any(list(version.key) != ["id"] for version in upserts):
        raise ValueError(
            f"{todos_table!r} was rewritten, not upserted by id; build the mart anew"
        )

    changes = warehouse.read_written(upserts)
    previous_todos = warehouse.read_version(
        warehouse.version(todos_table, last_processed)
    )
    removed = salted_join(previous_todos, changes.select("id"), "id", "id", "left_semi")
    added = changes.filter(~F.col(DELETED).eqNullSafe(True))
    deltas = (
        _signed_counts(added, 1)
        .union(_signed_counts(removed, -1))
        .groupBy("user_id")
        .agg(F.sum("todos").alias("todos"), F.sum("completed").alias("completed"))
        .filter((F.col("todos") != 0) | (F.col("completed") != 0))
    )
    updated = probe_join(
        materialize(deltas, "moves"), warehouse.read(MART_TABLE), "user_id"
    ).select(
        "user_id",
        (or_zero("todo_count") + F.col("todos")).alias("todo_count"),
        (or_zero("completed_count") + F.col("completed")).alias("completed_count"),
        or_zero("comment_count").alias("comment_count"),
        F.lit(upserts[-1].number).alias(VERSION_COLUMN),
    )
    is_active = reduce(or_, (F.col(name) > 0 for name in ACTIVITY_COUNTS))
    metadata = {VERSION_COLUMN: upserts[-1].number}
    warehouse.upsert(
        MART_TABLE, updated.withColumn(DELETED, ~is_active), ["user_id"], metadata
    )


def _signed_counts(todos: DataFrame, sign: int) -> DataFrame:
    return todos.filter(F.col("user_id").isNotNull()).select(
        "user_id",
        F.lit(sign).alias("todos"),
        F.when(F.col("completed"), sign).otherwise(0).alias("completed"),
    )

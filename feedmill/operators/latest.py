"""Deduplicate records by key, keeping the latest version of each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.text import column


def latest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key; nulls sort lowest.

    The remaining columns break ties, so the result is independent of input order; none of them may
    be a map or a variant. Rows with a null in any key column are dropped. ``count_as`` adds a
    column with each key's row count before deduplication.

    This uses an aggregation rather than a window: map-side partial aggregation keeps a key with
    many duplicates from causing skew. It also works on streaming DataFrames.
    """
    sort_cols = [
        name for name in dict.fromkeys([*order_by, *rows.columns]) if name not in key
    ]
    for name in key:
        rows = rows.filter(column(name).isNotNull())
    count_exprs = [F.count("*").alias(count_as)] if count_as else []
    latest_df = rows.groupBy(*map(column, key)).agg(
        F.max(F.struct(*map(column, sort_cols))).alias("_newest"), *count_exprs
    )
    return latest_df.select(
        *(
            column(c) if c in key else F.col("_newest")[c].alias(c)
            for c in rows.columns
        ),
        *([column(count_as)] if count_as else []),
    )

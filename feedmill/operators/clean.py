"""Flatten and clean raw records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedmill.functions.text import column, trim_to_null
from feedmill.operators.latest import latest_per_key


def clean_records(
    records: DataFrame,
    columns: Mapping[str, str],
    key: str,
    latest_by: Sequence[str] = (),
) -> DataFrame:
    """Select and rename fields, trim strings and drop rows whose cleaned key is null.

    ``columns`` maps each output column to a source field, which may be nested (``company.name``).
    Strings are trimmed of leading and trailing spaces, and empty results become null. ``key`` is
    one of the output columns.

    Duplicate keys are kept unless ``latest_by`` lists input fields to deduplicate by. Each key then
    keeps the row with the greatest values in those fields, with ties broken by the greatest
    cleaned values.
    """
    rank_columns = [F.struct(*latest_by).alias("_rank")] if latest_by else []
    selected = records.select(
        *(F.col(path).alias(name) for name, path in columns.items()), *rank_columns
    )
    string_columns = [
        f.name for f in selected.schema if isinstance(f.dataType, StringType)
    ]
    trimmed = selected.withColumns(
        {name: trim_to_null(column(name)) for name in string_columns}
    )
    if latest_by:
        return latest_per_key(trimmed, [key], ["_rank"]).drop("_rank")
    return trimmed.filter(column(key).isNotNull())

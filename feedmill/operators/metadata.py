"""Table metadata recorded for each run: row counts, column counts and previews."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.text import as_text, column

PREVIEW_ROWS = 5


def table_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``num_records`` and top-level ``num_columns``."""
    metric_dfs = [
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("num_records"),
            F.lit(len(table.columns)).alias("num_columns"),
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, metric_dfs)


def preview(
    table: DataFrame, order_by: Sequence[str], size: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows by ``order_by`` (ascending, nulls last) with a zero-based ``row_no``.

    Each task keeps only its top ``size`` rows, which avoids a full sort.
    """
    sort_cols = [column(name).asc_nulls_last() for name in order_by]
    row_no = F.row_number().over(Window.orderBy(*sort_cols)) - 1
    return table.orderBy(*sort_cols).limit(size).select(row_no.alias("row_no"), "*")


def markdown_preview(
    table: DataFrame, order_by: Sequence[str] = (), size: int = PREVIEW_ROWS
) -> str:
    """Render the first rows as a Markdown table, in storage order if ``order_by`` is empty."""
    if not table.columns:
        return ""
    if order_by:
        table = table.orderBy(*(column(name).asc_nulls_last() for name in order_by))
    text_df = table.limit(size).select(
        [as_text(column(f.name), f.dataType) for f in table.schema]
    )
    lines = [
        _format_markdown_row(["", *table.columns]),
        _format_markdown_row(["---:", *["---"] * len(table.columns)]),
    ]
    lines += [
        _format_markdown_row([str(row_no), *row])
        for row_no, row in enumerate(text_df.collect())
    ]
    return "\n".join(lines)


def _format_markdown_row(cells: Iterable[str | None]) -> str:
    escaped = (re.sub(r"([\\|<])", r"\\\1", cell or "") for cell in cells)
    return (
        "| "
        + " | ".join(re.sub(r"\r\n|[\r\n]", "<br>", cell) for cell in escaped)
        + " |"
    )

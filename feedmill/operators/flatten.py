"""Normalize a table with nested arrays into flat tables linked by their keys."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from feedmill.functions.text import column


def flatten(
    rows: DataFrame, keys: Sequence[str], lists: Mapping[str, str] | None = None
) -> DataFrame:
    """Flatten one level of a nested table without a shuffle.

    ``lists`` maps the arrays to explode, outermost first, to a name for their elements, e.g.
    ``{"sessions": "session", "screens": "screen"}``. Use dot notation for arrays inside structs.
    Returns one row per element of the last array, including null elements, or one row per input
    row if ``lists`` is omitted.

    The output starts with ``keys`` and a zero-based ``<name>_no`` position for each array, which
    together link a row to its unique parent. The element's values follow: struct fields are named
    by joining their path with "_", and other elements use the name from ``lists``. More deeply
    nested arrays are omitted, to be flattened into separate tables.
    """
    key_columns, name = list(keys), None
    item = F.struct(
        *(column(col_name) for col_name in rows.columns if col_name not in keys)
    )
    rows = rows.select(*map(column, key_columns), item.alias("_item"))
    for path, name in (lists or {}).items():
        elements = F.posexplode(f"_item.{path}").alias(f"{name}_no", "_item")
        rows = rows.select(*map(column, key_columns), elements)
        key_columns.append(f"{name}_no")
    leaves = _leaf_columns(F.col("_item"), rows.schema["_item"].dataType, [])
    value_columns = (value.alias("_".join(path) or name) for path, value in leaves)
    return rows.select(*map(column, key_columns), *value_columns)


def _leaf_columns(
    value: Column, data_type: DataType, path: list[str]
) -> Iterator[tuple[list[str], Column]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _leaf_columns(
                value[field.name], field.dataType, [*path, field.name]
            )
    elif not isinstance(data_type, ArrayType):
        yield path, value

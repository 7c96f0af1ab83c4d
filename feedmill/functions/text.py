"""Identifier quoting, string cleaning and lossless string serialization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StructType,
    VariantType,
)

NESTED_TYPES = (StructType, ArrayType, MapType, VariantType)

# Spark's defaults drop null fields and truncate timestamps to milliseconds.
_LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def quote_identifier(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return a top-level column by its literal name."""
    return F.col(quote_identifier(name))


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces (U+0020 only), returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def as_text(value: Column, data_type: DataType) -> Column:
    """Serialize a value to a string: JSON for nested types, hex for binary, otherwise a cast."""
    if isinstance(data_type, NESTED_TYPES):
        return F.to_json(value, _LOSSLESS_JSON)
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    return value.cast("string")

"""Load CSV exports back into typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from feedmill.functions.text import column
from feedmill.session import as_schema
from feedmill.storage.exports import CSV_DIALECT

_STRICT_READ_OPTIONS = {
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "unescapedQuoteHandling": "RAISE_ERROR",
}
_BOOLEAN_LITERALS = ["true", "false", "True", "False", "TRUE", "FALSE"]


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, line_sep: str = "\n"
) -> DataFrame:
    """Read CSV files with a header and quotes escaped by doubling into the given schema.

    Supports this library's exports and those of DataFrame tools that write integers as ``17.0``
    and booleans as ``True``. Integers are never cast through double, so they keep full 64-bit
    precision. Empty fields become null and nested columns are parsed from JSON strings.

    The read fails if a header doesn't match the schema, a row has the wrong number of fields,
    or a value is invalid for its column type.

    Values may contain line breaks, so files are not splittable and each is read by one task.
    """
    schema = as_schema(schema)
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    options = {**CSV_DIALECT, **_STRICT_READ_OPTIONS, "lineSep": line_sep}
    raw_df = spark.read.schema(string_schema).options(**options).csv(path)
    return raw_df.select([_parse_or_raise(field).alias(field.name) for field in schema])


def _parse_or_raise(field: StructField) -> Column:
    text = F.nullif(column(field.name), F.lit(""))
    if isinstance(field.dataType, StringType):
        return text
    error_prefix = f"column {field.name}: not a valid {field.dataType.simpleString()}: "
    error = F.raise_error(F.concat(F.lit(error_prefix), text))
    return F.when(text.isNotNull(), F.coalesce(_parse(text, field.dataType), error))


def _parse(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it can't be converted."""
    if isinstance(data_type, IntegralType):
        return F.regexp_replace(text, r"\.0+\z", "").try_cast(data_type)
    if isinstance(data_type, DecimalType):
        exceeds_scale = text.rlike(rf"\.\d{{{data_type.scale}}}\d*[1-9]\d*\z")
        return F.when(~exceeds_scale, text.try_cast(data_type))
    if isinstance(data_type, BooleanType):
        return F.when(text.isin(_BOOLEAN_LITERALS), text.cast(data_type))
    if isinstance(data_type, BinaryType):
        return F.unhex(text)
    if isinstance(data_type, VariantType):
        return F.try_parse_json(text)
    if isinstance(data_type, (StructType, ArrayType, MapType)):
        return F.from_json(text, data_type, {"mode": "FAILFAST"})
    return text.try_cast(data_type)

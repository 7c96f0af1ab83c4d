"""Typed reading of JSON values held as variants.

``from_json`` with ordinary column types turns the number 7 into the text "7" and gives up on a
page at the first value that doesn't fit. Parsing values as variants keeps their JSON types, so
that each one can be judged by itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# One bit for each kind of JSON value, so that ``bit_or`` gathers the kinds of a whole column.
INTEGER, FRACTION, BOOLEAN, TEXT, OBJECT, ARRAY = (1 << bit for bit in range(6))

# The first two letters of the type names that ``schema_of_variant`` gives for JSON values:
# BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, STRING, OBJECT<...> and ARRAY<...>.
_KIND_OF_TYPE = {
    "BI": INTEGER,
    "DE": FRACTION,
    "DO": FRACTION,
    "BO": BOOLEAN,
    "ST": TEXT,
    "OB": OBJECT,
    "AR": ARRAY,
}

# The kinds that columns are read from; the first match counts, and all other types take text.
_ACCEPTED_KINDS = (
    (IntegralType, INTEGER),
    (NumericType, INTEGER | FRACTION),
    (BooleanType, BOOLEAN),
    ((StructType, MapType), OBJECT),
    (ArrayType, ARRAY),
    (VariantType, INTEGER | FRACTION | BOOLEAN | TEXT | OBJECT | ARRAY),
)

SCALAR_TYPES = {
    INTEGER: LongType(),
    FRACTION: DoubleType(),
    INTEGER | FRACTION: DoubleType(),
    BOOLEAN: BooleanType(),
}


def _lookup(table: dict, key: Column) -> Column:
    entries = [F.lit(item) for entry in table.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), key)


def type_code(value: Column) -> Column:
    """Two letters that stand for a value's JSON type."""
    return F.substring(F.schema_of_variant(value), 1, 2)


def kind(code: Column) -> Column:
    """The bit for a ``type_code``; null for JSON null and for an absent value.

    ``INTEGER`` is a 64-bit integer written without fraction or exponent. Every other number is a
    ``FRACTION``.
    """
    return _lookup(_KIND_OF_TYPE, code)


def column_type(kinds: Column) -> Column:
    """Name the column type that holds all the given kinds; text holds any mix."""
    names = {bits: data_type.simpleString() for bits, data_type in SCALAR_TYPES.items()}
    return F.coalesce(
        _lookup({**names, OBJECT: "struct", ARRAY: "array"}, kinds), F.lit("string")
    )


def is_filled(value: Column) -> Column:
    """Whether a value is neither absent nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def matches_type(value: Column, data_type: DataType) -> Column:
    """Whether a value has the JSON type that a column of ``data_type`` is read from."""
    accepted = next(
        (kinds for types, kinds in _ACCEPTED_KINDS if isinstance(data_type, types)),
        TEXT,
    )
    return type_code(value).isin(
        [code for code, bit in _KIND_OF_TYPE.items() if bit & accepted]
    )


def cast_strict(value: Column, data_type: DataType) -> Column:
    """Read a value as ``data_type``; null if its JSON type is another one.

    So "12" and 12.5 are not integers, 1 is not a boolean and 7 is not text. Dates and times are
    read from text. Objects and arrays are read member by member, by the same rule.
    """
    variant = VariantType()
    if isinstance(data_type, VariantType):
        return F.when(is_filled(value), value)
    if isinstance(data_type, StructType):
        members = [
            cast_strict(member(value, f.name), f.dataType).alias(f.name)
            for f in data_type
        ]
        return F.when(value.try_cast("struct<>").isNotNull(), F.struct(*members))
    if isinstance(data_type, ArrayType):
        items = value.try_cast(ArrayType(variant))
        return F.transform(items, lambda item: cast_strict(item, data_type.elementType))
    if isinstance(data_type, MapType):
        items = value.try_cast(MapType(StringType(), variant))
        return F.transform_values(
            items, lambda _, item: cast_strict(item, data_type.valueType)
        )
    return F.when(matches_type(value, data_type), value.try_cast(data_type))


def coerce_to_type(value: Column, data_type: DataType) -> Column:
    """Read a value as a type that was inferred to hold it; in a text column it becomes text."""
    if isinstance(data_type, VariantType):
        return cast_strict(value, data_type)
    return value.cast(data_type)


def member(value: Column, name: str) -> Column:
    """An object's member of exactly this name; null if there is none or the value is no object."""
    return value.try_cast(StructType([StructField(name, VariantType())]))[name]

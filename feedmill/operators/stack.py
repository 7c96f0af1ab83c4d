"""Union tables by column name, reconciling differences in columns, column order and types."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from feedmill.functions.text import as_text, column
from feedmill.session import is_case_sensitive

# The decimal precision required by each integer type, narrowest type first.
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_MAX_DECIMAL_DIGITS = 38


def empty_table(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with no rows or columns. Including it in ``union_tables`` is a no-op."""
    return spark.range(0).select()


def union_tables(
    inputs: Mapping[str, DataFrame] | Sequence[DataFrame],
    source_column: str | None = None,
    exact_integers: Sequence[str] = (),
) -> DataFrame:
    """Union all inputs by column name, keeping duplicates, without a shuffle.

    Columns are ordered by first appearance, and missing columns are filled with nulls.
    ``source_column`` adds a column with the name of each row's input.

    Spark's own union would coerce the string '007' to the number 7 if another input is numeric.
    Here numeric types are widened, to double if any is floating point; structs merge by field name;
    arrays and maps merge recursively; and any other type conflict falls back to string.
    Doubles lose integer precision beyond 2^53, so for each column in ``exact_integers`` a
    ``<name>_exact`` column is appended with its values from the inputs where it is an integer.

    Names that differ only in case stay separate columns in a case-sensitive session and raise an
    error otherwise.
    """
    named_dfs = inputs if isinstance(inputs, Mapping) else dict(enumerate(inputs))
    dfs = list(named_dfs.values())
    if not dfs:
        raise ValueError("stack needs at least one input; empty_table stands for none")
    if len(dfs) == 1 and source_column is None and not exact_integers:
        return dfs[0]

    schema = common_type([df.schema for df in dfs])
    extra_cols = [
        *filter(None, [source_column]),
        *(f"{name}_exact" for name in exact_integers),
    ]
    for name in set(extra_cols) & set(schema.names):
        raise ValueError(f"an input already has a column named {name!r}")
    if not is_case_sensitive(dfs[0].sparkSession):
        extra_fields = [StructField(name, NullType()) for name in extra_cols]
        _reject_case_collisions(StructType([*schema, *extra_fields]))

    def align_to_schema(input_name: str | int, df: DataFrame) -> DataFrame:
        cols = _align_fields({c: column(c) for c in df.columns}, df.schema, schema)
        label = [F.lit(str(input_name)).alias(source_column)] if source_column else []
        return df.select(
            *cols, *label, *(_exact_integer_column(df, name) for name in exact_integers)
        )

    return reduce(
        DataFrame.union, [align_to_schema(name, df) for name, df in named_dfs.items()]
    )


def common_type(types: Sequence[DataType]) -> DataType:
    """Return the common supertype of ``types``. Type widening is independent of their order."""
    types = [t for t in types if not isinstance(t, NullType)] or [NullType()]

    def all_are(type_class: type) -> bool:
        return all(isinstance(t, type_class) for t in types)

    if all_are(StructType):
        field_types: dict[str, list[DataType]] = {}
        for field in (field for struct in types for field in struct):
            field_types.setdefault(field.name, []).append(field.dataType)
        return StructType(
            [StructField(name, common_type(ts)) for name, ts in field_types.items()]
        )
    if all_are(ArrayType):
        return ArrayType(common_type([t.elementType for t in types]))
    if all_are(MapType):
        key_types, value_types = zip(*((t.keyType, t.valueType) for t in types))
        return MapType(common_type(key_types), common_type(value_types))
    if len(set(types)) == 1:
        return types[0]
    return _common_numeric_type(types) if all_are(NumericType) else StringType()


def _exact_integer_column(df: DataFrame, name: str) -> Column:
    is_integer = name in df.columns and df.schema[name].dataType in _INTEGER_DIGITS
    return (
        (column(name) if is_integer else F.lit(None))
        .cast("bigint")
        .alias(f"{name}_exact")
    )


def _common_numeric_type(types: Sequence[DataType]) -> DataType:
    if any(isinstance(t, (FloatType, DoubleType)) for t in types):
        return DoubleType()
    if all(t in _INTEGER_DIGITS for t in types):
        return max(types, key=_INTEGER_DIGITS.get)
    decimals = [
        DecimalType(_INTEGER_DIGITS[t], 0) if t in _INTEGER_DIGITS else t for t in types
    ]
    scale = max(t.scale for t in decimals)
    precision = scale + max(t.precision - t.scale for t in decimals)
    return (
        DecimalType(precision, scale)
        if precision <= _MAX_DECIMAL_DIGITS
        else StringType()
    )


def _align_fields(
    cols: Mapping[str, Column], source: StructType, target: StructType
) -> list[Column]:
    return [
        (
            _convert(cols[f.name], source[f.name].dataType, f.dataType).alias(f.name)
            if f.name in cols
            else F.lit(None).cast(f.dataType).alias(f.name)
        )
        for f in target
    ]


def _convert(value: Column, source: DataType, target: DataType) -> Column:
    if source == target:
        return value
    if isinstance(target, StringType):
        return as_text(value, source)
    if isinstance(source, StructType):
        fields = _align_fields(
            {name: value[name] for name in source.names}, source, target
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(source, ArrayType):
        return F.transform(
            value, lambda x: _convert(x, source.elementType, target.elementType)
        )
    if isinstance(source, MapType):
        map_col = F.transform_keys(
            value, lambda k, _: _convert(k, source.keyType, target.keyType)
        )
        return F.transform_values(
            map_col, lambda _, v: _convert(v, source.valueType, target.valueType)
        )
    return value.cast(target)


def _reject_case_collisions(data_type: DataType) -> None:
    if isinstance(data_type, ArrayType):
        _reject_case_collisions(data_type.elementType)
    elif isinstance(data_type, MapType):
        _reject_case_collisions(data_type.valueType)
    elif isinstance(data_type, StructType):
        seen: dict[str, str] = {}
        for field in data_type:
            existing_name = seen.setdefault(field.name.lower(), field.name)
            if existing_name != field.name:
                raise ValueError(
                    f"columns {existing_name!r} and {field.name!r} differ only in case; "
                    "rename one or set spark.sql.caseSensitive"
                )
            _reject_case_collisions(field.dataType)

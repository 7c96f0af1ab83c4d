"""64-bit row hashes for comparing rows without shuffling their full contents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from feedmill.functions.text import column


def row_fingerprint(schema: StructType) -> Column:
    """Hash all columns in ``schema``. Two distinct rows collide with probability 2**-64."""
    inputs = [
        expr
        for field in schema
        for expr in _hash_inputs(column(field.name), field.dataType)
    ]
    return F.xxhash64(*inputs)


def _hash_inputs(value: Column, data_type: DataType) -> list[Column]:
    """Build the null-safe hash inputs for a value.

    Spark's hash functions skip nulls, so ``(1, null)`` and ``(null, 1)`` would collide. Prefixing
    every value with a null indicator, at every nesting level, prevents this.
    """
    is_null = value.isNull()
    if isinstance(data_type, StructType):
        return [
            is_null,
            *(c for f in data_type for c in _hash_inputs(value[f.name], f.dataType)),
        ]
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        return [
            is_null,
            F.transform(value, lambda x: F.xxhash64(*_hash_inputs(x, element_type))),
        ]
    if isinstance(data_type, MapType):
        entry_hashes = F.transform_values(
            value, lambda k, v: F.xxhash64(k, *_hash_inputs(v, data_type.valueType))
        )
        return [is_null, F.array_sort(F.map_values(entry_hashes))]
    if isinstance(data_type, VariantType):
        return [is_null, F.to_json(value)]
    return [is_null, value]

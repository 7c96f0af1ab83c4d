"""Shared Spark helpers for corpus operators: document keys, result columns, joins and numbering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from feedmill.functions.text import column
from feedmill.llm.bloom import build_bloom_filter
from feedmill.operators.joins import salted_join
from feedmill.storage.scratch import materialize

# Maximum estimated size in bytes of a table to broadcast; 0 disables broadcasting.
BROADCAST_BYTES_SETTING = "spark.feedmill.llm.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20

# The columns that identify a document and define its sort order within the corpus.
KEY = ["doc", "version"]
_NULL_ID_SENTINEL = 2**63 - 1


def key_columns() -> list[Column]:
    """Return the ``KEY`` columns: the document id (nulls sort last) and a 64-bit hash of the text.

    The hash distinguishes different texts that share an id or have none. Rows with the same id
    and text are treated as duplicates of one document.
    """
    doc = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL))
    return [doc.alias("doc"), F.xxhash64("text").alias("version")]


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add ``KEY`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(
        *key_columns(), F.struct(*map(column, docs.columns)).alias("row")
    )


def with_results(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Unpack the struct ``row`` and add ``results``, which replace columns of the same name."""
    names = df.schema["row"].dataType.names
    input_cols = {
        name.lower() if name.lower() in results else name: F.col("row")[name]
        for name in names
    }
    return df.select(
        *(value.alias(name) for name, value in {**input_cols, **results}.items())
    )


def with_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, which replace columns of the same name."""
    nested = docs.select(
        F.struct(*map(column, docs.columns)).alias("row"), struct.alias("found")
    )
    names = nested.schema["found"].dataType.names
    return with_results(nested, {name: F.col("found")[name] for name in names})


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame, label: str) -> DataFrame:
    """Materialize the right side of a join and mark it for broadcast if it is small enough.

    This avoids shuffling the left side for a small table, and never broadcasts a large one.
    """
    materialized = materialize(df, label)
    return (
        F.broadcast(materialized)
        if _is_broadcastable(materialized)
        else materialized.hint("merge")
    )


def join_groups(
    df: DataFrame, groups: DataFrame, key: str, how: str = "inner", costly: bool = False
) -> DataFrame:
    """Join group-level attributes to ``df`` on a key that may be heavily skewed.

    ``groups`` is materialized and broadcast if it is small; otherwise the join salts the hot keys.
    Salting samples ``df``, so set ``costly`` to materialize it first if it is costly to recompute.
    """
    materialized = materialize(groups, "groups")
    if _is_broadcastable(materialized):
        return df.join(F.broadcast(materialized), key, how)
    if costly:
        df = materialize(df, "members")
    return salted_join(df, materialized.hint("merge"), key, key, how)


def join_sparse(
    left: DataFrame, right: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join wide rows to a table that matches only some of them, avoiding a shuffle of the rest.

    ``how`` is inner, left, left_semi or left_anti, and the result equals that of a plain join.
    ``right`` is materialized and broadcast if small; otherwise see ``join_with_bloom_filter``.
    """
    materialized = materialize(right, "found")
    if _is_broadcastable(materialized):
        return left.join(F.broadcast(materialized), on, how)
    return join_with_bloom_filter(left, materialized, on, how)


def join_with_bloom_filter(
    left: DataFrame, right: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join wide rows to a large materialized table, shuffling only the rows that may match.

    A Bloom filter of the keys in ``right`` selects them. ``left`` may be read twice and must be
    deterministic. Falls back to a full shuffle only if no useful filter fits the broadcast limit.
    """
    bloom_filter = build_bloom_filter(
        right.select(on), _broadcast_limit(left.sparkSession)
    )
    if bloom_filter is None:
        return left.join(right.hint("merge"), on, how)
    candidates, unmatched = bloom_filter.split(left)
    joined = candidates.join(right.hint("merge"), on, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def _is_broadcastable(df: DataFrame) -> bool:
    limit = _broadcast_limit(df.sparkSession)
    return (
        df.agg(F.sum(_estimate_bytes(F.struct("*"), df.schema))).first()[0] or 0
    ) <= limit


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the in-memory size of a Spark value in bytes."""
    slot_size = F.lit(8).cast("bigint")
    if isinstance(dtype, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in dtype),
            slot_size,
        )
    if isinstance(dtype, ArrayType):
        array_size = F.aggregate(
            value, slot_size, lambda acc, x: acc + _estimate_bytes(x, dtype.elementType)
        )
        return slot_size + F.coalesce(array_size, F.lit(0))
    if isinstance(dtype, (StringType, BinaryType)):
        return slot_size + F.coalesce(F.octet_length(value), F.lit(0))
    return slot_size


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 to ``count`` - 1, empty unless ``count`` > 0."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def without_positions(items: Column, positions: Column) -> Column:
    """Remove the items at the given 0-based positions from an array, in linear time."""
    return F.transform(
        F.array_except(index_range(F.size(items)), positions), lambda i: items[i]
    )


def with_group_position(
    df: DataFrame, group: str, bucket: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``position``: the 0-based row number in each group, by ``bucket`` and then ``order_by``.

    To handle skewed groups, each bucket is numbered independently and then offset by the sizes of
    the preceding buckets. ``df`` is evaluated twice and must be deterministic.
    """
    sizes = df.groupBy(group, bucket).count()
    offset = F.sum("count").over(Window.partitionBy(group).orderBy(bucket)) - F.col(
        "count"
    )
    bucket_offsets = broadcast_if_small(
        sizes.select(group, bucket, offset.alias("lane_start")), "lanes"
    )
    local_index = (
        F.row_number().over(Window.partitionBy(group, bucket).orderBy(*order_by)) - 1
    )
    joined = df.join(bucket_offsets, [group, bucket])
    return joined.withColumn("position", F.col("lane_start") + local_index).drop(
        "lane_start"
    )

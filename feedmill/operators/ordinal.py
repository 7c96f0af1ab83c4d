"""Assign consecutive, zero-based row numbers to a table of any size."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.text import column
from feedmill.session import create_local_df
from feedmill.storage.scratch import materialize

# ``monotonically_increasing_id`` stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33


def with_ordinal(
    rows: DataFrame, order_by: Sequence[str], name: str = "ordinal"
) -> DataFrame:
    """Prepend a zero-based row number column, ordered by ``order_by`` (ascending, nulls last).

    A global ``row_number`` would move all rows to a single partition. Instead, rows are range
    partitioned, sorted and numbered within each partition, then offset by the sizes of the
    preceding partitions. The sorted rows are materialized to scratch space because Spark resamples
    the range boundaries on every sort. Ties are broken by source partition ID, so even a very
    large group of duplicates spans several partitions.
    """
    sort_cols = [*(column(key).asc_nulls_last() for key in order_by), "_origin"]
    partitioned_df = rows.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(*sort_cols)
    sorted_df = partitioned_df.sortWithinPartitions(*sort_cols).drop("_origin")
    indexed_df = materialize(
        sorted_df.withColumn("_row", F.monotonically_increasing_id()), "ordinal"
    )

    # Collects only one row per shuffle partition, regardless of table size.
    partition_id = F.shiftright("_row", _ROW_BITS)
    partition_sizes = sorted(indexed_df.groupBy(partition_id).count().collect())
    start_ordinals = accumulate((size for _, size in partition_sizes), initial=0)
    offsets = [
        {"_block": index, "_shift": start - (index << _ROW_BITS)}
        for (index, _), start in zip(partition_sizes, start_ordinals)
    ]
    offsets = create_local_df(
        rows.sparkSession, offsets, "_block bigint, _shift bigint"
    )
    return indexed_df.join(
        F.broadcast(offsets), partition_id == F.col("_block")
    ).select((F.col("_row") + F.col("_shift")).alias(name), *map(column, rows.columns))

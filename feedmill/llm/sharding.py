"""Split a corpus into shards balanced by byte size, using a fixed set of virtual slots.

Each record hashes permanently to one of a few thousand slots. A small, versioned map assigns each
slot to a shard. When the corpus or the shard count changes, the map is rebalanced incrementally
rather than rebuilt, so most records stay in their shard.

The output folder contains ``maps/<version>.json`` and one Parquet table per version, partitioned
by ``shard``. The map is written last and points to its table, so readers never see a partial write.
"""

from __future__ import annotations

import json
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill.llm.corpus import KEY, with_document_key, with_results
from feedmill.session import create_local_df
from feedmill.storage.files import HadoopFileSystem

_LAYOUT_SCHEMA = "virtual_slot int, shard int, first_position bigint"


class SlotMap(NamedTuple):
    """Manifest of one corpus version: each slot's shard and byte size, and the table location."""

    version: int
    shards: int
    shard_of_slot: list[int]
    bytes_of_slot: list[int]
    table: str
    schema: dict


def write_shards(
    docs: DataFrame,
    folder: str,
    n_shards: int,
    slots: int = 4096,
    tolerance: float = 0.005,
) -> SlotMap:
    """Write ``docs`` as the next version of the shards in ``folder`` and return its slot map.

    ``slots`` is fixed by the first version. Each slot is sorted by a single task, so use enough to
    keep them under about 1 GB. Slots are reassigned until shard sizes differ by at most
    ``tolerance`` times their mean. ``docs`` is evaluated twice, to compute slot sizes and to write
    the rows, so it must be deterministic.

    Adds ``size`` (the text's UTF-8 byte length, 0 if null, plus 1), ``virtual_slot``, ``shard``
    and ``position`` (contiguous and zero-based within the shard), replacing existing columns of
    the same names. Id and text are hashed together, so duplicate texts and null ids don't cause
    skew. Duplicate rows are all kept and stored adjacently. Long texts are never split, even if
    that leaves a shard oversized. Empty input produces a slot map and empty shards.
    """
    if not 0 < n_shards <= slots:
        raise ValueError("there must be a shard, and a slot for each shard")
    spark = docs.sparkSession
    prev_map = read_slot_map(spark, folder)
    if prev_map and len(prev_map.shard_of_slot) != slots:
        raise ValueError(
            f"{folder} was laid out with {len(prev_map.shard_of_slot)} slots"
        )

    size = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("bigint") + 1
    slot = F.pmod(F.xxhash64(*KEY), F.lit(slots)).cast("int")
    keyed = with_document_key(docs).withColumns({"size": size, "virtual_slot": slot})
    slot_stats = keyed.groupBy("virtual_slot").agg(F.sum("size"), F.count("*"))
    sizes, counts = np.zeros((2, slots), np.int64)
    for slot_id, slot_bytes, slot_rows in slot_stats.collect():
        sizes[slot_id], counts[slot_id] = slot_bytes, slot_rows
    assignments = balance_shards(
        sizes, n_shards, prev_map and prev_map.shard_of_slot, tolerance
    )

    layout = F.broadcast(
        create_local_df(spark, _layout(assignments, counts.tolist()), _LAYOUT_SCHEMA)
    )
    row_index = (
        F.row_number().over(Window.partitionBy("shard", "virtual_slot").orderBy(*KEY))
        - 1
    )
    sharded = keyed.join(layout, "virtual_slot")
    sharded = sharded.withColumn("position", F.col("first_position") + row_index)
    result_cols = {
        name: F.col(name) for name in ("size", "virtual_slot", "position", "shard")
    }
    sharded = with_results(sharded, result_cols)

    fs = HadoopFileSystem(spark, folder)
    version = prev_map.version + 1 if prev_map else 1
    with fs.new_folder(f"{folder}/version-{version}-") as path:
        ordered = sharded.sortWithinPartitions("shard", "position")
        ordered.write.partitionBy("shard").parquet(path)
        table_name = path.rpartition("/")[2]
        schema = sharded.schema.jsonValue()
        slot_map = SlotMap(
            version, n_shards, assignments, sizes.tolist(), table_name, schema
        )
        fs.create_text(_map_path(folder, version), json.dumps(slot_map._asdict()))
    return slot_map


def read_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap | None:
    """Read a version's slot map (default: latest), or return None if nothing has been written."""
    fs = HadoopFileSystem(spark, folder)
    filenames = [name for name in fs.names(f"{folder}/maps") if name.endswith(".json")]
    if not filenames:
        return None
    path = _map_path(folder, version) if version else f"{folder}/maps/{filenames[-1]}"
    return SlotMap(**json.loads(fs.read_text(path)))


def read_shards(
    spark: SparkSession, folder: str, version: int | None = None
) -> DataFrame:
    """Read a version's rows (default: latest). Filtering on ``shard`` prunes partitions."""
    slot_map = read_slot_map(spark, folder, version)
    if slot_map is None:
        raise FileNotFoundError(f"{folder} holds no shards")
    schema = StructType.fromJson(slot_map.schema)
    return spark.read.schema(schema).parquet(f"{folder}/{slot_map.table}")


def balance_shards(
    sizes: np.ndarray,
    n_shards: int,
    prev_assignments: list[int] | None = None,
    tolerance: float = 0.005,
) -> list[int]:
    """Assign each slot to a shard, given the slot sizes and any previous assignments.

    Unassigned slots go to the least loaded shard, largest first. Slots then move from the most to
    the least loaded shard until loads are within ``tolerance`` or no move would narrow the gap.
    """
    assignments = np.array(prev_assignments or [n_shards] * len(sizes))
    unassigned = np.flatnonzero(assignments >= n_shards)
    loads = np.bincount(assignments, sizes, n_shards)[:n_shards]
    for slot in unassigned[np.argsort(-sizes[unassigned], kind="stable")]:
        # Assign empty slots round-robin so that future records spread evenly.
        assignments[slot] = loads.argmin() if sizes[slot] else slot % n_shards
        loads[assignments[slot]] += sizes[slot]

    mean_load = loads.mean()
    while (gap := loads.max() - loads.min()) > tolerance * mean_load:
        source, target = loads.argmax(), loads.argmin()
        candidates = np.flatnonzero(
            (assignments == source) & (sizes > 0) & (sizes < gap)
        )
        if not len(candidates):
            break
        ideal_size = min(loads[source] - mean_load, mean_load - loads[target])
        slot = candidates[np.abs(sizes[candidates] - ideal_size).argmin()]
        assignments[slot] = target
        loads[source] -= sizes[slot]
        loads[target] += sizes[slot]
    return assignments.tolist()


def _layout(assignments: list[int], row_counts: list[int]) -> list[dict]:
    """Return each slot's shard and starting position within it, given the per-slot row counts."""
    layout, offsets = [], Counter()
    for slot, (shard, count) in enumerate(zip(assignments, row_counts)):
        layout.append(
            {"virtual_slot": slot, "shard": shard, "first_position": offsets[shard]}
        )
        offsets[shard] += count
    return layout


def _map_path(folder: str, version: int) -> str:
    return f"{folder}/maps/{version:08}.json"

"""A size-bounded Bloom filter implemented with DataFrame functions only.

It is a split block filter (Putze, Sanders and Singler, 2007): a key's hash selects one block and
one bit in each of the block's words. Each block is a row, so a lookup is a broadcast join.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill.storage.scratch import materialize

_BLOCK_COLUMN = "bloom_block"
_WORD_COLUMNS = [f"bloom_word_{i}" for i in range(4)]
_ROW_BYTES = 8 * (2 + len(_WORD_COLUMNS))
# These key counts per block give false positive rates of 0.4% and 17% respectively.
_KEYS_PER_BLOCK, _MOST_KEYS_PER_BLOCK = 16, 64


class BloomFilter(NamedTuple):
    """A Bloom filter: the key schema, the number of blocks, and one row per non-empty block."""

    key: StructType
    blocks: int
    bits: DataFrame

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows whose key may be in the filter and those whose key definitely isn't."""
        block, masks = _block_and_masks(self.key, self.blocks)
        probed = df.join(F.broadcast(self.bits), block == F.col(_BLOCK_COLUMN), "left")
        bit_checks = (
            F.col(word).bitwiseAND(mask).eqNullSafe(mask)
            for word, mask in masks.items()
        )
        may_match = reduce(and_, bit_checks)
        return tuple(
            probed.filter(cond).drop(_BLOCK_COLUMN, *_WORD_COLUMNS)
            for cond in (may_match, ~may_match)
        )


def build_bloom_filter(keys: DataFrame, max_bytes: int) -> BloomFilter | None:
    """Build a filter from materialized keys. Return None if no useful one fits in ``max_bytes``."""
    n_keys = max(keys.count(), 1)
    n_blocks = min(-(-n_keys // _KEYS_PER_BLOCK), max_bytes // _ROW_BYTES)
    if n_keys > n_blocks * _MOST_KEYS_PER_BLOCK:
        return None
    block, masks = _block_and_masks(keys.schema, n_blocks)
    words = (F.bit_or(mask).alias(word) for word, mask in masks.items())
    bits = keys.groupBy(block.alias(_BLOCK_COLUMN)).agg(*words)
    return BloomFilter(keys.schema, n_blocks, materialize(bits, "bloom-filter"))


def _block_and_masks(
    key_schema: StructType, n_blocks: int
) -> tuple[Column, dict[str, Column]]:
    """Derive a key's block index and per-word bit masks from disjoint bits of one hash."""
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in key_schema)
    )
    one = F.lit(1).cast("bigint")
    masks = {
        word: F.call_function(
            "shiftleft", one, F.shiftright(key_hash, 6 * i).bitwiseAND(63)
        )
        for i, word in enumerate(_WORD_COLUMNS)
    }
    return F.shiftrightunsigned(key_hash, 6 * len(_WORD_COLUMNS)) % n_blocks, masks

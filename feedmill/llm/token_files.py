"""Store a tokenised corpus compactly as frequency-ranked token ids in Stream VByte encoding.

The most frequent id gets rank 0, so most tokens need a single byte. A rank takes one to four
little-endian data bytes. Its length is stored separately in two bits of a control byte, so the
decoder gets four lengths from one table lookup (Lemire, Kurz and Rupp, 2018).

The output folder contains two Parquet tables, so Spark can commit them on any file system:

- ``documents``: one row per document, sorted by ``doc_id`` across files. It has ``n_tokens``, the
  ``control`` and ``data`` bytes, the file's ``part`` number and the token ``offset`` in that file.
- ``ranking``: the ``token_id`` and ``count`` of each ``rank``. It is written last.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm import arrays
from feedmill.llm.corpus import KEY
from feedmill.llm.texts import split_batches
from feedmill.llm.tokens import Vocabulary, tokenize
from feedmill.session import create_local_df

_PER_CONTROL_BYTE = 4
_SHIFTS = 2 * np.arange(_PER_CONTROL_BYTE, dtype=np.uint8)
_LENGTHS = (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS & 3) + 1
_MASKS = np.array([(1 << 8 * length) - 1 for length in range(5)], np.uint32)

_ENCODED_SCHEMA = (
    "doc_id bigint, n_tokens bigint, control binary, data binary, offset bigint"
)
_DOCUMENT_SCHEMA = f"{_ENCODED_SCHEMA}, part int"
_RANKING_SCHEMA = "rank bigint, token_id bigint, count bigint"
_CHUNK_BYTES = 256 << 10


def write_token_files(docs: DataFrame, folder: str, vocabulary: Vocabulary) -> None:
    """Tokenise each text, append the end-of-document id, and write the ids to a new ``folder``.

    Each row is one document and duplicates are kept; other columns are ignored. Null text produces
    only the end-of-document id, and texts are never truncated. Rows with the same id are ordered by
    text hash, and null ids sort last. Frequency ties are broken by token id. Empty input produces
    files with no documents. Texts are tokenised once, and token ids are shuffled instead of text.
    """
    tokens = tokenize(docs, vocabulary)
    counts = tokens.select("token_ids")
    counts = counts.mapInArrow(
        partial(_count_tokens, vocabulary), "token_id bigint, n bigint"
    )
    ranking = counts.groupBy("token_id").agg(F.sum("n").alias("count")).toArrow()
    ranking = ranking.sort_by([("count", "descending"), ("token_id", "ascending")])
    ranking = ranking.add_column(0, "rank", pa.array(np.arange(ranking.num_rows)))
    ranks = np.zeros(vocabulary.size, np.uint32)
    ranks[ranking["token_id"].to_numpy()] = ranking["rank"].to_numpy()

    ordered = tokens.repartitionByRange(*KEY).sortWithinPartitions(*KEY).drop(*KEY)
    encoded = ordered.mapInArrow(
        partial(_encode_part, vocabulary.dtype, ranks), _ENCODED_SCHEMA
    )
    with_part_id = encoded.withColumn("part", F.spark_partition_id())
    with_part_id.write.parquet(f"{folder}/documents", compression="zstd")
    ranking = create_local_df(docs.sparkSession, ranking.to_pylist(), _RANKING_SCHEMA)
    ranking.coalesce(1).write.parquet(f"{folder}/ranking")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode token files into ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's global token offset. ``token_ids`` contains the tokenizer's
    original ids as little-endian unsigned 32-bit integers.
    """
    ranking = (
        spark.read.schema(_RANKING_SCHEMA)
        .parquet(f"{folder}/ranking")
        .toArrow()
        .sort_by("rank")
    )
    ids = ranking["token_id"].to_numpy().astype("<u4")
    documents = spark.read.schema(_DOCUMENT_SCHEMA).parquet(f"{folder}/documents")

    # Safe to collect: one row per file, regardless of the number of documents.
    sizes = sorted(documents.groupBy("part").sum("n_tokens").collect())
    starts = accumulate((size for _, size in sizes), initial=0)
    part_offsets = [
        {"part": part, "shift": start} for (part, _), start in zip(sizes, starts)
    ]
    part_offsets = create_local_df(spark, part_offsets, "part int, shift bigint")
    with_offsets = documents.join(F.broadcast(part_offsets), "part")
    start = (F.col("shift") + F.col("offset")).alias("start")
    return with_offsets.select(
        "doc_id", start, "n_tokens", "control", "data"
    ).mapInArrow(
        partial(_decode_documents, ids),
        "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
    )


def encode(values: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode uint32 values as Stream VByte control and data bytes, given each row's value count."""
    values = values.astype("<u4", copy=False)
    byte_mask = np.ones((len(values), 4), bool)
    length_codes = np.zeros(len(values), np.uint8)
    for length in (1, 2, 3):
        byte_mask[:, length] = exceeds_length = values > _MASKS[length]
        length_codes += exceeds_length
    data = values.view(np.uint8)[byte_mask.ravel()]
    data_offsets = arrays.lengths_to_offsets(length_codes + 1)[
        arrays.lengths_to_offsets(counts)
    ]

    control_offsets, slot_mask = _control_layout(counts)
    slots = np.zeros(len(slot_mask), np.uint8)
    slots[slot_mask] = length_codes
    control = sum(
        slots[i::_PER_CONTROL_BYTE] << shift for i, shift in enumerate(_SHIFTS)
    )
    return arrays.pack_bytes(control, control_offsets), arrays.pack_bytes(
        data, data_offsets
    )


def decode(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Decode Stream VByte control and data bytes into uint32 values; the inverse of ``encode``."""
    _, slot_mask = _control_layout(counts)
    lengths = _LENGTHS.take(arrays.unpack_bytes(control)[0], axis=0).ravel()[slot_mask]
    offsets, (data_bytes, _) = arrays.lengths_to_offsets(lengths), arrays.unpack_bytes(
        data
    )
    if offsets[-1] != len(data_bytes):
        raise ValueError("the control bytes don't match the data bytes")
    padded = np.concatenate([data_bytes, np.zeros(4, np.uint8)])
    uint32_view = np.ndarray(len(data_bytes) + 1, "<u4", padded, strides=(1,))
    return uint32_view[offsets[:-1]] & _MASKS[lengths]


def _control_layout(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-row control byte offsets and a mask of the two-bit slots in use."""
    padding = -counts % _PER_CONTROL_BYTE
    slot_offsets = arrays.lengths_to_offsets(counts + padding)
    slot_mask = np.ones(slot_offsets[-1], bool)
    slot_mask[arrays.concat_ranges(slot_offsets[1:] - padding, padding)] = False
    return slot_offsets // _PER_CONTROL_BYTE, slot_mask


def _count_tokens(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(vocabulary.size, np.int64)
    for chunk in split_batches(batches, "token_ids"):
        ids = arrays.unpack_bytes(chunk["token_ids"])[0].view(vocabulary.dtype)
        counts += np.bincount(ids, minlength=vocabulary.size)
    yield pa.record_batch({"token_id": np.flatnonzero(counts), "n": counts[counts > 0]})


def _encode_part(
    dtype: np.dtype, ranks: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    next_offset = 0
    for chunk in split_batches(batches, "token_ids", _CHUNK_BYTES):
        ids = arrays.unpack_bytes(chunk["token_ids"])[0].view(dtype)
        counts = chunk["n_tokens"].to_numpy()
        offsets = next_offset + arrays.lengths_to_offsets(counts)
        next_offset = offsets[-1]
        columns = [
            chunk["doc_id"],
            counts,
            *encode(ranks.take(ids), counts),
            offsets[:-1],
        ]
        yield pa.record_batch(
            columns, ["doc_id", "n_tokens", "control", "data", "offset"]
        )


def _decode_documents(
    ids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "data", _CHUNK_BYTES):
        counts = chunk["n_tokens"].to_numpy()
        decoded = ids[decode(chunk["control"], chunk["data"], counts)]
        token_ids = arrays.pack_bytes(decoded, arrays.lengths_to_offsets(counts))
        yield chunk.drop_columns(["control", "data"]).append_column(
            "token_ids", token_ids
        )

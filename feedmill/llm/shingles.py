"""Compute word shingles and build an inverted index of those shared between documents.

There are about as many shingles as words, far too many for one row each. They are therefore packed
many to a row for shuffling, and only documents that pass a cheap prefilter are indexed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.llm import arrays
from feedmill.llm.corpus import shuffle_partitions
from feedmill.llm.texts import Columns, Texts, split_batches, map_texts
from feedmill.storage.scratch import materialize

# Soft limit on the shingles a task buffers at once; a single long document can exceed it.
_MAX_SHINGLES_IN_MEMORY = 1_000_000

_SUBLIST_SCHEMA = (
    "sublist bigint, docs array<bigint>, sizes array<bigint>, shingles array<bigint>"
)


def shingle_sets(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width``
    words produces a single shingle of all its words, and a text with no words produces none.
    """
    texts = Texts.of(strings).ascii_lower()
    words = texts.words()
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    padded_offsets = arrays.lengths_to_offsets(counts + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], words.counts)] = texts.hashes(
        words
    )

    shingles = arrays.hash_windows(padded, width)[
        arrays.concat_ranges(padded_offsets[:-1], counts)
    ]
    offsets = arrays.lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    first_indices = arrays.run_offsets(shingles, arrays.row_indices(offsets))[:-1]
    return shingles[first_indices], np.searchsorted(first_indices, offsets)


def shingle_set_profile(width: int) -> Column:
    """Return a struct column with the ``size`` and ``digest`` of each text's shingle set."""

    def compute_profile(strings: pa.Array) -> Columns:
        shingles, offsets = shingle_sets(strings, width)
        sets = np.split(shingles, offsets[1:-1])
        digests = [
            hashlib.blake2b(shingle_set, digest_size=16).digest()
            for shingle_set in sets
        ]
        return {"size": np.diff(offsets), "digest": pa.array(digests, pa.binary())}

    return map_texts(compute_profile, "size bigint, digest binary")


def count_private_shingles(texts: DataFrame, width: int, n_shingles: int) -> DataFrame:
    """Return ``private``, a lower bound on the number of shingles unique to each ``doc, text`` row.

    Only shingles in the lower half of the hash space are sampled, and they are compared by 32-bit
    fingerprints. Both can only undercount. Documents missing from the result have a bound of 0.
    ``n_shingles`` is the total across all rows and determines the number of buckets.
    """
    n_buckets = max(
        shuffle_partitions(texts.sparkSession),
        n_shingles // (2 * _MAX_SHINGLES_IN_MEMORY),
    )

    def emit_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shingles, docs, _ in _postings(batches, width):
            sampled = np.flatnonzero(shingles >> 63 == 0)
            # Two occurrences prove that a shingle is shared; drop the rest to avoid bucket skew.
            order = sampled[np.argsort(shingles[sampled])]
            redundant = np.flatnonzero(shingles[order[2:]] == shingles[order[:-2]]) + 2
            indices = np.sort(np.delete(order, redundant))
            fingerprints = shingles[indices].astype(np.uint32)
            yield _pack_buckets(
                shingles[indices] >> 32,
                n_buckets,
                prints=fingerprints,
                docs=docs[indices],
            )

    def compute_partial_counts(bucket: pa.Table) -> pa.Table:
        is_unique = ~arrays.is_repeated(_unpack_bucket(bucket, "prints", np.uint32))
        docs, counts = np.unique(
            _unpack_bucket(bucket, "docs", np.int64)[is_unique], return_counts=True
        )
        return pa.table(
            _pack_buckets(
                arrays.mix64(docs), n_buckets, docs=docs, counts=counts.astype(np.int32)
            )
        )

    def sum_partial_counts(bucket: pa.Table) -> pa.Table:
        docs, inverse = np.unique(
            _unpack_bucket(bucket, "docs", np.int64), return_inverse=True
        )
        counts = np.bincount(inverse, _unpack_bucket(bucket, "counts", np.int32))
        return pa.table({"doc": docs, "private": counts.astype(np.int64)})

    packed = texts.mapInArrow(
        emit_fingerprints, "bucket int, prints binary, docs binary"
    )
    counts_schema = "bucket int, docs binary, counts binary"
    packed = packed.groupBy("bucket").applyInArrow(
        compute_partial_counts, counts_schema
    )
    return packed.groupBy("bucket").applyInArrow(
        sum_partial_counts, "doc bigint, private bigint"
    )


def build_inverted_index(texts: DataFrame, width: int) -> DataFrame:
    """Index ``doc, text`` rows with unique ids, giving one row per document per shared posting list.

    Shingles that occur in exactly the same documents share one ``list``; ``weight`` is its shingle
    count and ``length`` its document count. The overlap of two documents is the total weight of the
    lists containing both. ``size`` counts all shingles of ``doc``, including those unique to it.

    Each task builds a local index first, and a shingle's list id is the XOR of its sublist ids.
    A shingle therefore produces one row per task, however many documents contain it.
    """
    sublists = materialize(
        texts.mapInArrow(partial(_sublists, width), _SUBLIST_SCHEMA), "sublists"
    )
    shingle = F.explode("shingles").alias("shingle")
    entries = sublists.select("sublist", F.size("docs").alias("n"), shingle)
    shingle_window = Window.partitionBy("shingle")
    posting_lists = entries.select(
        "sublist",
        F.bit_xor("sublist").over(shingle_window).alias("list"),
        F.sum("n").over(shingle_window).alias("length"),
    )
    shared = posting_lists.filter("length > 1").groupBy("sublist", "list", "length")
    shared = shared.agg(F.count("*").alias("weight")).join(
        sublists.drop("shingles"), "sublist"
    )
    postings = F.arrays_zip(F.col("docs").alias("doc"), F.col("sizes").alias("size"))
    return shared.select("list", "length", "weight", F.inline(postings))


def _postings(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[list[np.ndarray]]:
    """Yield parallel shingle, document id and set size arrays in chunks of whole documents."""
    buffer, n_buffered = [], 0
    for chunk in split_batches(batches):
        shingles, offsets = shingle_sets(chunk["text"], width)
        docs = chunk["doc"].to_numpy()
        sizes = np.diff(offsets)
        buffer.append((shingles, np.repeat(docs, sizes), np.repeat(sizes, sizes)))
        n_buffered += len(shingles)
        if n_buffered >= _MAX_SHINGLES_IN_MEMORY:
            yield [np.concatenate(parts) for parts in zip(*buffer)]
            buffer, n_buffered = [], 0
    if n_buffered:
        yield [np.concatenate(parts) for parts in zip(*buffer)]


def _sublists(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's distinct posting lists, along with the shingles that map to each."""
    for shingles, docs, sizes in _postings(batches, width):
        by_shingle = np.argsort(shingles)
        runs = arrays.run_offsets(shingles[by_shingle])
        ids = np.bitwise_xor.reduceat(arrays.mix64(docs[by_shingle]), runs[:-1]).view(
            np.int64
        )
        by_id = np.argsort(ids)
        groups = arrays.run_offsets(ids[by_id])
        representatives = by_id[groups[:-1]]
        lengths = np.diff(runs)[representatives]
        doc_indices = by_shingle[arrays.concat_ranges(runs[representatives], lengths)]
        yield pa.record_batch(
            {
                "sublist": ids[representatives],
                "docs": arrays.pack_lists(
                    docs[doc_indices], arrays.lengths_to_offsets(lengths)
                ),
                "sizes": arrays.pack_lists(
                    sizes[doc_indices], arrays.lengths_to_offsets(lengths)
                ),
                "shingles": arrays.pack_lists(
                    shingles[by_shingle[runs[by_id]]].view("i8"), groups
                ),
            }
        )


def _pack_buckets(
    hashes: np.ndarray, n_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition values into buckets, returning one row of packed arrays per bucket."""
    bucket_ids = (hashes % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    offsets = arrays.run_offsets(bucket_ids[order])
    packed = {
        name: arrays.pack_bytes(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[offsets[:-1]]].astype(np.int32), **packed}
    )


def _unpack_bucket(bucket: pa.Table, column: str, dtype: type) -> np.ndarray:
    return arrays.unpack_bytes(bucket[column].combine_chunks())[0].view(dtype)

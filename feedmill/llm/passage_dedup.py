"""Deduplicate long passages across the corpus using a sparse suffix array.

A full suffix array has an entry for every word. This one keeps only the suffixes that start at a
minimiser: the seed (a short word n-gram) with the smallest hash in a passage (Roberts et al.,
2004). Identical passages select the same seed, so no duplicate is missed, and about one suffix in
eighteen is kept. Suffixes whose seed occurs more than once are bucketed by seed and sorted, and
matches between neighbours are extended in both directions.

Buckets of very frequent seeds are salted to avoid skew. Each sub-bucket is searched independently,
and the first occurrences from each are then compared by passage hash, so the result stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.llm import arrays
from feedmill.llm.corpus import (
    KEY,
    join_with_bloom_filter,
    join_sparse,
    key_columns,
    with_document_key,
    with_results,
    without_positions,
)
from feedmill.llm.texts import Texts, split_batches, sanitize_text
from feedmill.operators.joins import salted_join
from feedmill.storage.scratch import materialize

_WORD_BYTES = 4
_LOW_32_MASK = np.uint64(0xFFFFFFFF)

_POSITION_SCHEMA = "doc bigint, version bigint, position int"
_SUFFIX_SCHEMA = f"{_POSITION_SCHEMA}, seed bigint, part int, split boolean, left binary, right binary"
_MATCH_SCHEMA = "doc bigint, version bigint, start int, end int, unsettled bigint"


class _PassageParams(NamedTuple):
    """The minimum passage length and the seed length, in words."""

    passage: int
    seed: int

    @property
    def reach(self) -> int:
        return self.passage - self.seed


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, bucket_size: int = 1000
) -> DataFrame:
    """Remove duplicate runs of ``min_words`` consecutive words, keeping the first occurrence.

    Words are split on ASCII whitespace and compared by hash, without normalisation. Occurrences are
    ordered by ``doc_id`` and then by position, so duplicates within a document are also removed. A
    word is removed along with its trailing whitespace. ``bucket_size`` only affects partitioning.

    Returns every input row with the deduplicated ``text``, ``removed_spans`` (``start`` and
    exclusive ``end``, as zero-based word positions) and ``n_removed_words``, replacing existing
    columns with these names. Null, empty and short texts are unchanged, and there is no limit on
    text length. Rows with the same id and text are treated as one document and get the same result.
    Other rows that share an id are ordered by text hash, and null ids sort last. Empty input gives
    empty output.
    """
    if min_words < 1:
        raise ValueError("a passage needs at least one word")
    shape = _PassageParams(min_words, max(min_words // 3, 1))
    texts_df = docs.select(*key_columns(), sanitize_text("text").alias("text"))
    suffixes_df = join_with_bloom_filter(
        texts_df, _shared_seeds(texts_df, shape, bucket_size), KEY, "inner"
    )
    suffixes_df = suffixes_df.mapInArrow(
        partial(_extract_suffixes, shape), _SUFFIX_SCHEMA
    )
    bucketed_df = suffixes_df.repartition("seed", "part")
    bucketed_df = bucketed_df.sortWithinPartitions("seed", "part", *KEY, "position")
    matches_df = materialize(
        bucketed_df.mapInArrow(partial(_search_buckets, shape), _MATCH_SCHEMA),
        "passages",
    )
    return _remove_spans(docs, _merge_spans(_later_occurrences(matches_df)))


def _shared_seeds(
    texts_df: DataFrame, shape: _PassageParams, bucket_size: int
) -> DataFrame:
    """Return the positions and sub-bucket counts of each document's non-unique minimisers."""
    seeds_df = texts_df.mapInArrow(
        partial(_list_seeds, shape), f"{_POSITION_SCHEMA}, seed bigint"
    )
    seeds_df = materialize(seeds_df, "seeds")
    shared_df = seeds_df.groupBy("seed").count().filter("count > 1")
    shared_df = shared_df.select(
        "seed", F.ceil(F.col("count") / bucket_size).cast("int").alias("parts")
    )
    candidates_df = salted_join(
        seeds_df, materialize(shared_df, "seeds"), "seed", "seed"
    )
    candidates_df = candidates_df.groupBy(*KEY).agg(
        F.collect_set(F.struct("position", "parts")).alias("wanted")
    )
    return materialize(candidates_df, "seeds")


def _later_occurrences(matches_df: DataFrame) -> DataFrame:
    """Return confirmed duplicates, plus candidates that occur earlier in another sub-bucket."""
    candidates_df = matches_df.filter(F.col("unsettled").isNotNull())
    position = F.struct(*KEY, "start")
    earliest_df = candidates_df.groupBy("unsettled")
    earliest_df = earliest_df.agg(
        F.min(position).alias("first"), F.count("*").alias("n")
    )
    earliest_df = materialize(earliest_df.filter("n > 1"), "passages")
    duplicates_df = salted_join(
        candidates_df, earliest_df, "unsettled", "unsettled"
    ).filter(position > F.col("first"))
    return matches_df.filter(F.col("unsettled").isNull()).unionByName(
        duplicates_df.select(matches_df.columns)
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per document."""
    doc_window = Window.partitionBy(*KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps_df = spans_df.withColumn("after_gap", F.col("start") > prev_max_end)
    numbered_df = gaps_df.withColumn("island", F.count_if("after_gap").over(doc_window))
    span = F.struct(F.min("start").alias("start"), F.max("end").alias("end"))
    islands_df = numbered_df.groupBy(*KEY, "island").agg(span.alias("span"))
    return islands_df.groupBy(*KEY).agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _remove_spans(docs: DataFrame, spans_df: DataFrame) -> DataFrame:
    def expand_span(span: Column) -> Column:
        return F.sequence(span.start, span.end - 1)

    text = F.col("row.text")
    spans = F.col("spans")
    removed = F.col("removed")
    words = F.regexp_extract_all(text, F.lit(r"\S+\s*"), 0)
    joined_df = join_sparse(with_document_key(docs), spans_df, KEY, "left")
    joined_df = joined_df.withColumn("words", F.when(spans.isNotNull(), words))
    deduplicated_text = F.concat(
        F.regexp_extract(text, r"^\s*", 0),
        F.array_join(without_positions(F.col("words"), removed), ""),
    )
    return with_results(
        joined_df.withColumn("removed", F.flatten(F.transform(spans, expand_span))),
        {
            "text": F.when(F.col("words").isNull(), text).otherwise(deduplicated_text),
            "removed_spans": F.coalesce(spans, F.array()),
            "n_removed_words": F.coalesce(F.array_size(removed), F.lit(0)).cast(
                "bigint"
            ),
        },
    )


class _Minimisers(NamedTuple):
    """The minimisers of a batch of texts.

    ``at`` holds each minimiser's word position in the batch. ``first`` and ``last`` hold the start
    positions of the first and last passages that selected it.
    """

    words: np.ndarray
    text_offsets: np.ndarray
    at: np.ndarray
    first: np.ndarray
    last: np.ndarray
    seeds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array, shape: _PassageParams) -> _Minimisers:
        texts = Texts.of(strings)
        words = texts.words()
        hashes = texts.hashes(words)
        seeds = arrays.hash_windows(hashes, shape.seed)
        # Pack the position into the low 32 bits so the sliding minimum also gives its position.
        # Ties go to the leftmost seed.
        minima = seeds & ~_LOW_32_MASK | np.arange(len(seeds), dtype=np.uint64)
        window_size = 1
        while step := min(window_size, shape.reach + 1 - window_size):
            minima = np.minimum(minima[:-step], minima[step:])
            window_size += step
        passage_starts, _ = words.windows(shape.passage)
        min_positions = (minima[passage_starts] & _LOW_32_MASK).astype(np.int64)
        runs = arrays.run_offsets(min_positions)
        positions = min_positions[runs[:-1]]
        first = passage_starts[runs[:-1]]
        last = passage_starts[runs[1:] - 1]
        return cls(
            hashes.astype(np.uint32),
            words.offsets,
            positions,
            first,
            last,
            seeds[positions].view("i8"),
        )

    def places(self, docs: pa.RecordBatch, indices: np.ndarray | slice) -> dict:
        doc_idx = np.searchsorted(self.text_offsets, self.at[indices], "right") - 1
        return {
            "doc": docs["doc"].take(doc_idx),
            "version": docs["version"].take(doc_idx),
            "position": (self.at[indices] - self.text_offsets[doc_idx]).astype(
                np.int32
            ),
            "seed": self.seeds[indices],
        }


def _list_seeds(
    shape: _PassageParams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in split_batches(batches):
        yield pa.record_batch(
            _Minimisers.of(docs["text"], shape).places(docs, slice(None))
        )


def _extract_suffixes(
    shape: _PassageParams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate suffixes with the left and right context covered by their seed's passages."""
    for docs in split_batches(batches):
        minimisers = _Minimisers.of(docs["text"], shape)
        positions, n_parts = (
            field.to_numpy() for field in docs["wanted"].flatten().flatten()
        )
        seed_starts = (
            np.repeat(minimisers.text_offsets[:-1], docs["wanted"].value_lengths())
            + positions
        )
        indices = np.searchsorted(minimisers.at, seed_starts)
        n_left = seed_starts - minimisers.first[indices]
        n_right = minimisers.last[indices] + shape.reach - seed_starts
        left = minimisers.words[-arrays.concat_ranges(1 - seed_starts, n_left)]
        right = minimisers.words[
            arrays.concat_ranges(seed_starts + shape.seed, n_right)
        ]

        seed_columns = minimisers.places(docs, indices)
        salt = arrays.mix64(
            arrays.mix64(seed_columns["doc"].to_numpy()) + positions.astype(np.uint64)
        )
        yield pa.record_batch(
            {
                **seed_columns,
                "part": (salt % n_parts.astype(np.uint64)).astype(np.int32),
                "split": n_parts > 1,
                "left": arrays.pack_bytes(left, arrays.lengths_to_offsets(n_left)),
                "right": arrays.pack_bytes(right, arrays.lengths_to_offsets(n_right)),
            }
        )


def _search_buckets(
    shape: _PassageParams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find duplicate passages in a stream of suffixes sorted by bucket.

    The last bucket of each batch is buffered because it may continue in the next batch.
    """
    buffered = []
    for batch in batches:
        suffixes = pa.concat_batches([*buffered, batch])
        # Duplicate input rows produce duplicate suffixes, so keep one per document and position.
        dedup_keys = [suffixes[name].to_numpy() for name in (*KEY, "position")]
        suffixes = suffixes.take(arrays.run_offsets(*dedup_keys)[:-1])
        last_bucket_start = int(_bucket_offsets(suffixes)[-2])
        buffered = [suffixes[last_bucket_start:]]
        if last_bucket_start:
            yield from _find_repeated_passages(shape, suffixes[:last_bucket_start])
    for suffixes in buffered:
        yield from _find_repeated_passages(shape, suffixes)


def _bucket_offsets(suffixes: pa.RecordBatch) -> np.ndarray:
    return arrays.run_offsets(suffixes["seed"].to_numpy(), suffixes["part"].to_numpy())


class _SeedContext:
    """Left or right seed contexts, sorted per bucket, with a longest common prefix (LCP) array."""

    def __init__(self, words: pa.Array, bucket_ids: np.ndarray, max_length: int):
        self._data, self._offsets = arrays.unpack_bytes(words)
        self.lengths = np.diff(self._offsets) // _WORD_BYTES
        sort_keys = [("bucket", "ascending"), ("words", "ascending")]
        order = pc.sort_indices(
            pa.table({"bucket": bucket_ids, "words": words}), sort_keys
        ).to_numpy()
        self._rank = np.argsort(order)

        padded = np.zeros((len(words), max_length + 1), np.uint32)
        is_valid = np.arange(max_length + 1) < self.lengths[:, None]
        padded[is_valid] = self._data.view(np.uint32)
        current, previous = order[1:], order[:-1]
        is_equal = (
            (padded[current] == padded[previous])
            & is_valid[current]
            & is_valid[previous]
        )
        lcp = np.where(
            bucket_ids[current] == bucket_ids[previous], is_equal.argmin(axis=1), -1
        )
        self._common = np.append(-1, lcp)

    def classes(self, words: int) -> np.ndarray:
        """Return a group id per suffix, grouping by bucket and the first ``words`` context words."""
        return np.cumsum(self._common < words)[self._rank]

    def hashes(self, indices: np.ndarray, words: int) -> np.ndarray:
        starts = self._offsets[indices]
        return arrays.hash_spans(self._data, starts, starts + _WORD_BYTES * words)


def _find_repeated_passages(
    shape: _PassageParams, suffixes: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Find duplicate passages in complete buckets whose suffixes are in corpus order.

    Two suffixes share a passage if the seed and their left and right matches together span the
    passage length. First occurrences in a salted bucket may still be duplicates of a passage in
    another sub-bucket, so they are emitted as candidates with their hash in ``unsettled``.
    """
    n_rows = suffixes.num_rows
    bucket_ids = arrays.row_indices(_bucket_offsets(suffixes))
    left, right = (
        _SeedContext(suffixes[side], bucket_ids, shape.reach)
        for side in ("left", "right")
    )
    positions = suffixes["position"].to_numpy()
    seeds = arrays.mix64(suffixes["seed"].to_numpy())
    is_salted = suffixes["split"].to_numpy(zero_copy_only=False)

    def build_match_batch(
        indices: np.ndarray, starts, ends, candidate_hashes: pa.Array
    ) -> pa.RecordBatch:
        keys = {name: suffixes[name].take(indices) for name in KEY}
        return pa.record_batch(
            {**keys, "start": starts, "end": ends, "unsettled": candidate_hashes}
        )

    starts = np.zeros(n_rows, np.int32)
    ends = np.zeros(n_rows, np.int32)
    for n_left in range(shape.reach + 1):
        n_right = shape.reach - n_left
        group_ids = left.classes(n_left) * (n_rows + 1) + right.classes(n_right)
        is_duplicate = np.ones(n_rows, bool)
        is_duplicate[np.unique(group_ids, return_index=True)[1]] = False
        starts[is_duplicate] = positions[is_duplicate] - n_left
        ends[is_duplicate] = np.maximum(
            ends[is_duplicate], starts[is_duplicate] + shape.passage
        )

        candidates = np.flatnonzero(
            is_salted
            & ~is_duplicate
            & (left.lengths >= n_left)
            & (right.lengths >= n_right)
        )
        if len(candidates):
            hashes = arrays.mix64(seeds[candidates] + left.hashes(candidates, n_left))
            hashes = pa.array(
                (hashes + right.hashes(candidates, n_right)).view(np.int64)
            )
            candidate_starts = positions[candidates] - n_left
            yield build_match_batch(
                candidates, candidate_starts, candidate_starts + shape.passage, hashes
            )

    duplicates = np.flatnonzero(ends)
    yield build_match_batch(
        duplicates,
        starts[duplicates],
        ends[duplicates],
        pa.nulls(len(duplicates), pa.int64()),
    )

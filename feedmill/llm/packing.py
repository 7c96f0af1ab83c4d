"""Build length-bucketed training batches with minimal padding.

Bucket boundaries are chosen by dynamic programming over the histogram of sequence lengths. Within
a bucket, sequences are shuffled by a seeded hash and split into batches that fill a token budget.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm import arrays
from feedmill.llm.corpus import KEY, with_group_position, shuffle_partitions
from feedmill.llm.tokens import Vocabulary, tokenize
from feedmill.session import create_local_df

_BUCKET_SCHEMA = (
    "n_tokens int, bucket int, padded_length int, batch_size int, first_batch bigint"
)


def pack_batches(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = 2048,
    token_budget: int = 16_384,
    buckets: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Tokenise documents into sequences and assign each to a batch, returning one row per sequence.

    Each document, including its EOS token, is split into sequences of at most ``max_length``
    tokens, so text of any length is kept in full. A sequence has ``doc_id``, its ``token_offset``
    in the document, ``n_tokens`` and ``token_ids`` (the bytes of a ``vocabulary.dtype`` array). It
    is row ``batch_row`` of batch ``batch_id``, both zero-based and contiguous, and should be padded
    to the ``padded_length`` of its ``bucket``. A batch holds as many padded sequences as fit in
    ``token_budget``; only the last batch of a bucket may have fewer.

    Each input row is one document, even if it is a duplicate or has a null id; other columns are
    ignored. A null or empty text produces only the EOS token. The order depends on ``seed``, not on
    partitioning, and only identical sequences can tie. Empty input gives empty output.
    """
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError(
            "there must be a bucket, and a sequence of max_length must fit the budget"
        )
    spark = docs.sparkSession
    sequences = _split_sequences(
        tokenize(docs, vocabulary), max_length, vocabulary.dtype.itemsize
    )

    # Safe to collect and broadcast: the histogram and bucket table have at most one row per length.
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    bucket_rows = _bucket_table(
        histogram, bucket_boundaries(histogram, buckets), token_budget
    )
    bucketed_df = sequences.join(
        F.broadcast(create_local_df(spark, bucket_rows, _BUCKET_SCHEMA)), "n_tokens"
    )

    # Each "lane" is a contiguous hash range, so the order is independent of the number of ranges.
    range_bits = (4 * shuffle_partitions(spark)).bit_length()
    hashed_df = bucketed_df.withColumn(
        "draw", F.xxhash64(F.lit(seed), *KEY, "token_offset")
    )
    hashed_df = hashed_df.withColumn("lane", F.shiftright("draw", 64 - range_bits))
    numbered_df = with_group_position(
        hashed_df, "bucket", "lane", ["draw", *KEY, "token_offset"]
    )
    return numbered_df.select(
        "doc_id",
        "token_offset",
        "n_tokens",
        "bucket",
        "padded_length",
        F.expr("first_batch + position div batch_size").alias("batch_id"),
        (F.col("position") % F.col("batch_size")).cast("int").alias("batch_row"),
        "token_ids",
    )


def build_padded_batches(sequences: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Aggregate the output of ``pack_batches`` into one row per batch, ready for training.

    ``token_ids`` holds the bytes of a ``vocabulary.dtype`` matrix with ``padded_length`` columns,
    right-padded with the EOS token. For each matrix row, ``sequences`` gives the ``doc_id``,
    ``token_offset`` and ``n_tokens``, from which a padding mask can be built. The token budget
    bounds how much a task collects per batch. Other columns are ignored, and empty input gives
    empty output.
    """
    pad_bytes = np.array(vocabulary.end_id, vocabulary.dtype).tobytes()
    padded_ids = F.rpad(
        "token_ids", F.col("padded_length") * len(pad_bytes), F.lit(pad_bytes)
    )
    metadata = F.struct("batch_row", "doc_id", "token_offset", "n_tokens")
    padded_df = sequences.withColumn("token_ids", padded_ids)
    return padded_df.groupBy("batch_id", "bucket", "padded_length").agg(
        F.sort_array(F.collect_list(metadata)).alias("sequences"),
        F.expr("listagg(token_ids) WITHIN GROUP (ORDER BY batch_row)").alias(
            "token_ids"
        ),
    )


def bucket_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` padded lengths that minimise total padding.

    ``histogram`` maps sequence lengths to their counts. Ties go to the lower boundaries.
    """
    lengths = sorted(histogram)
    buckets = min(buckets, len(lengths))
    prefix_sums = arrays.lengths_to_offsets(
        np.array([histogram[length] for length in lengths], np.int64)
    )

    # cost[k, n] is the minimum token count, including padding, of the first n lengths in k buckets.
    cost = np.full((buckets + 1, len(lengths) + 1), np.inf)
    cost[0, 0] = 0
    backpointers = np.zeros(cost.shape, np.int64)
    for end, length in enumerate(lengths, 1):
        candidates = cost[:-1, :end] + (prefix_sums[end] - prefix_sums[:end]) * length
        cost[1:, end], backpointers[1:, end] = candidates.min(
            axis=1
        ), candidates.argmin(axis=1)

    boundaries, end = [], len(lengths)
    for k in range(buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = backpointers[k, end]
    return boundaries[::-1]


def _split_sequences(
    tokens_df: DataFrame, max_length: int, bytes_per_token: int
) -> DataFrame:
    offsets = F.sequence(F.lit(0), F.col("n_tokens").cast("int") - 1, F.lit(max_length))
    offset = F.col("token_offset")
    return tokens_df.withColumn("token_offset", F.explode(offsets)).withColumns(
        {
            "n_tokens": F.least(F.col("n_tokens") - offset, F.lit(max_length)).cast(
                "int"
            ),
            "token_ids": F.substring(
                "token_ids", offset * bytes_per_token + 1, max_length * bytes_per_token
            ),
        }
    )


def _bucket_table(
    histogram: Mapping[int, int], boundaries: list[int], token_budget: int
) -> list[dict]:
    """Build a lookup row per length with its bucket, padded length, batch size and first batch id."""
    rows, first_batch = [], 0
    for bucket, (low, high) in enumerate(zip([0, *boundaries], boundaries)):
        lengths = [length for length in histogram if low < length <= high]
        batch_size = token_budget // high
        batch_spec = {
            "padded_length": high,
            "batch_size": batch_size,
            "first_batch": first_batch,
        }
        rows += [
            {"n_tokens": length, "bucket": bucket, **batch_spec} for length in lengths
        ]
        first_batch += -(-sum(histogram[length] for length in lengths) // batch_size)
    return rows

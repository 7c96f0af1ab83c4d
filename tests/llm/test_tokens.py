from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedmill.llm import queries
from feedmill.llm.packing import bucket_boundaries, pack_batches, build_padded_batches
from feedmill.llm.token_files import decode, encode, read_token_files, write_token_files
from feedmill.llm.tokens import load_vocabulary, tokenize
from feedmill.session import session_settings
from tests.compare import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_colliding_columns,
)

FRAGMENTS = [" ", "  ", "\n", "\t", "\u00a0", "\u2003", "a", "é", "日", "'s", "7"]
FRAGMENTS += ["!", "<|endoftext|>", ".", ",", "'"]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.default_vocabulary()


def encode_with_reference(vocabulary, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def encode_with_spark(spark, vocabulary, texts) -> list[list[int]]:
    rows = tokenize(make_documents(spark, enumerate(texts)), vocabulary).collect()
    return [
        np.frombuffer(row.token_ids, vocabulary.dtype).tolist() for row in sorted(rows)
    ]


def test_per_word_tokenization_matches_full_text_tokenization(
    spark, vocabulary, as_a_large_corpus
):
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(FRAGMENTS, 12)) for _ in range(2000)]
    texts += [*EDGE_CASE_TEXTS, generate_text(1, 400_000), "x" * 100_000]
    assert vocabulary.splits_at_blanks
    assert encode_with_spark(spark, vocabulary, texts) == encode_with_reference(
        vocabulary, texts
    )


def test_supports_full_text_tokenizers_and_32_bit_ids(spark):
    custom_vocabulary = load_vocabulary("word_bpe_49k.json", end_id=70_000)
    assert (
        not custom_vocabulary.splits_at_blanks and custom_vocabulary.dtype.itemsize == 4
    )
    assert encode_with_spark(
        spark, custom_vocabulary, EDGE_CASE_TEXTS
    ) == encode_with_reference(custom_vocabulary, EDGE_CASE_TEXTS)


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)))
    )
)
def test_codec_round_trip(rows):
    values = np.array(sum(rows, []), np.uint32)
    counts = np.array(list(map(len, rows)), np.int64)
    assert decode(*encode(values, counts), counts).tolist() == values.tolist()


def test_codec_byte_layout():
    control, data = encode(np.array([1, 256, 65536, 2**24, 255]), np.array([5]))
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0])]
    assert data.to_pylist() == [bytes([1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255])]
    with pytest.raises(ValueError, match="don't match"):
        decode(control, pa.array([b"cut"]), np.array([5]))


def test_sample_round_trips_through_token_files(
    spark, sample, sample_texts, vocabulary
):
    doc_ids, texts = zip(*sorted(sample_texts.items()))
    token_ids = encode_with_reference(vocabulary, texts)
    checksums = [
        zlib.crc32(np.array(doc_tokens, "<u4").tobytes()) for doc_tokens in token_ids
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert to_multiset(queries.token_files(spark, sample)) == to_multiset(
        list(expected)
    )


def test_writes_edge_case_rows_in_order_and_ranks_tokens_by_frequency(
    spark, vocabulary, tmp_path, as_a_large_corpus
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        (50, "twice"),
        (50, "twice"),
        (60, generate_text(1, 10**5)),
    ]
    rows.append((None, "last"))
    docs = with_colliding_columns(make_documents(spark, rows[::-1]), "n_tokens", "part")
    write_token_files(docs, str(tmp_path), vocabulary)

    token_ids = encode_with_reference(vocabulary, [text for _, text in rows])
    loaded_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [
        np.frombuffer(row.token_ids, "<u4").tolist() for row in loaded_rows
    ] == token_ids
    assert [row.start for row in loaded_rows] == list(
        accumulate(map(len, token_ids[:-1]), initial=0)
    )
    files = sorted((tmp_path / "documents").glob("part-*"))
    stored_doc_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and stored_doc_ids == [doc_id for doc_id, _ in rows]
    counts = Counter(token for doc_tokens in token_ids for token in doc_tokens)
    ranked_tokens = (
        pq.read_table(tmp_path / "ranking").sort_by("rank")["token_id"].to_pylist()
    )
    assert ranked_tokens == sorted(counts, key=lambda token: (-counts[token], token))


@settings(max_examples=200)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 50), max_size=8),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, buckets):
    def count_padded_tokens(boundaries) -> float:
        padded_lengths = {
            n: min((b for b in boundaries if b >= n), default=np.inf) for n in histogram
        }
        return sum(
            count * padded_lengths[length] for length, count in histogram.items()
        )

    actual = bucket_boundaries(histogram, buckets)
    assert len(actual) == min(buckets, len(histogram)) and actual == sorted(set(actual))
    assert count_padded_tokens(actual) == min(
        map(count_padded_tokens, combinations(histogram, len(actual)))
    )


def assert_full_batches(sequences: list, token_budget: int) -> None:
    batches = defaultdict(list)
    for row in sequences:
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, rows in batches.items():
        ((bucket, padded_length),) = {(row.bucket, row.padded_length) for row in rows}
        assert sorted(row.batch_row for row in rows) == list(range(len(rows)))
        assert (
            max(row.n_tokens for row in rows) <= padded_length
            and len(rows) * padded_length <= token_budget
        )
        is_last_in_bucket = (
            batch_id + 1 not in batches or batches[batch_id + 1][0].bucket != bucket
        )
        assert is_last_in_bucket or len(rows) == token_budget // padded_length


def test_packing_preserves_all_sample_tokens(spark, sample, sample_texts, vocabulary):
    sequences = sorted(queries.packing(spark, sample).collect())
    assert_full_batches(sequences, 16_384)
    tokens_by_doc = defaultdict(list)
    for row in sequences:
        assert row.token_offset == len(tokens_by_doc[row.doc_id])
        tokens_by_doc[row.doc_id] += np.frombuffer(
            row.token_ids, vocabulary.dtype
        ).tolist()
    assert tokens_by_doc == dict(
        zip(sample_texts, encode_with_reference(vocabulary, sample_texts.values()))
    )
    assert sum(row.n_tokens for row in sequences) > 0.93 * sum(
        row.padded_length for row in sequences
    )


def test_packing_edge_case_rows_is_independent_of_partitioning(spark, vocabulary):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (70, generate_text(1, 20_000)),
        *[(80, "copy")] * 200,
    ]
    docs = with_colliding_columns(make_documents(spark, rows), "bucket", "n_tokens")
    sequences = pack_batches(docs, vocabulary, 32, 100, 4).collect()
    assert_full_batches(sequences, 100)
    token_ids = encode_with_reference(vocabulary, [text for _, text in rows])
    assert sum(row.n_tokens for row in sequences) == sum(map(len, token_ids))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        assert to_multiset(
            pack_batches(docs.repartition(3), vocabulary, 32, 100, 4)
        ) == to_multiset(sequences)


def test_padded_batch_matrices_preserve_document_tokens(spark, vocabulary):
    texts = {
        **dict(enumerate(EDGE_CASE_TEXTS)),
        None: "no id",
        70: generate_text(1, 2000),
    }
    sequences = pack_batches(
        make_documents(spark, texts.items()), vocabulary, 32, 100, 4
    )
    chunks_by_doc = defaultdict(dict)
    for batch in build_padded_batches(
        with_colliding_columns(sequences, "sequences"), vocabulary
    ).collect():
        shape = len(batch.sequences), batch.padded_length
        matrix = np.frombuffer(batch.token_ids, vocabulary.dtype).reshape(shape)
        assert matrix.size <= 100
        for token_ids, sequence in zip(matrix.tolist(), batch.sequences):
            assert set(token_ids[sequence.n_tokens :]) <= {vocabulary.end_id}
            chunks_by_doc[sequence.doc_id][sequence.token_offset] = token_ids[
                : sequence.n_tokens
            ]
    tokens_by_doc = {
        doc_id: [token for offset in sorted(chunks) for token in chunks[offset]]
        for doc_id, chunks in chunks_by_doc.items()
    }
    assert tokens_by_doc == dict(
        zip(texts, encode_with_reference(vocabulary, texts.values()))
    )


def test_empty_input(spark, vocabulary, tmp_path):
    write_token_files(make_documents(spark, []), str(tmp_path), vocabulary)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert pack_batches(make_documents(spark, []), vocabulary).collect() == []
    empty_sequences = pack_batches(make_documents(spark, []), vocabulary)
    assert build_padded_batches(empty_sequences, vocabulary).collect() == []

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmill.llm import queries
from feedmill.llm.sharding import (
    balance_shards,
    read_shards,
    read_slot_map,
    write_shards,
)
from tests.compare import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    generate_text,
    count_text_scans,
    with_colliding_columns,
)


def assert_contiguous_positions(shard_positions) -> None:
    positions_by_shard = defaultdict(list)
    for shard, position in shard_positions:
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_sample_shards_are_balanced_by_byte_size(spark, sample, sample_texts):
    rows = queries.sharding(spark, sample).collect()
    encoded = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in encoded.items()
    ]
    assert to_multiset([row[:4] for row in rows]) == to_multiset(expected)
    assert_contiguous_positions((row.shard, row.slot) for row in rows)
    shard_sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(shard_sizes) == 8 and shard_sizes.max() <= 1.005 * shard_sizes.min()


def test_scans_texts_once_for_sizing_and_once_for_writing(
    spark, sample, tmp_path, plans_run
):
    write_shards(queries.read_table(spark, sample, "documents"), str(tmp_path), 8)
    assert count_text_scans(plans_run) == 2


def test_adding_shard_limits_data_movement_and_keeps_previous_version(spark, tmp_path):
    rows = [
        (doc_id, "copy " * 20 if doc_id % 3 else generate_text(doc_id, doc_id % 90))
        for doc_id in range(3000)
    ]
    output_dir = str(tmp_path)
    docs = make_documents(spark, rows)
    assert [
        write_shards(docs, output_dir, n_shards).version for n_shards in (8, 9)
    ] == [1, 2]
    old_rows_by_id = {
        row.doc_id: row for row in read_shards(spark, output_dir, 1).collect()
    }
    new_rows = read_shards(spark, output_dir).collect()
    shard_sizes = np.bincount(
        [row.shard for row in new_rows], [row.size for row in new_rows]
    )
    moved_bytes = sum(
        row.size for row in new_rows if row.shard != old_rows_by_id[row.doc_id].shard
    )
    assert len(shard_sizes) == 9 and shard_sizes.max() <= 1.006 * shard_sizes.min()
    assert moved_bytes <= 1.05 * shard_sizes.mean()
    assert all(
        row.virtual_slot == old_rows_by_id[row.doc_id].virtual_slot for row in new_rows
    )
    with pytest.raises(ValueError, match="4096 slots"):
        write_shards(docs, output_dir, 9, slots=512)


def test_rebalances_slot_map_after_shard_removal_and_data_growth():
    slot_sizes = np.random.default_rng(0).integers(0, 1000, 2000)
    assignment = balance_shards(slot_sizes, 8)
    assert balance_shards(slot_sizes, 8, assignment) == assignment
    assert all(
        new == old
        for old, new in zip(assignment, balance_shards(slot_sizes, 7, assignment))
        if old < 7
    )
    skewed_sizes = np.where(np.array(assignment) == 0, 3 * slot_sizes, slot_sizes)
    shard_sizes = np.bincount(balance_shards(skewed_sizes, 8, assignment), skewed_sizes)
    assert shard_sizes.max() <= 1.006 * shard_sizes.min()
    assert set(Counter(balance_shards(np.zeros(64, int), 8)).values()) == {8}


def test_preserves_edge_case_rows(spark, tmp_path, as_a_large_corpus):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, "twice")] * 2,
        (None, "no id"),
        (21, generate_text(1, 10**5)),
    ]
    write_shards(
        with_colliding_columns(make_documents(spark, rows), "SHARD"), str(tmp_path), 3
    )
    result = read_shards(spark, str(tmp_path))
    expected = [(doc_id, text, len((text or "").encode()) + 1) for doc_id, text in rows]
    assert to_multiset(result.select("doc_id", "text", "size")) == to_multiset(expected)
    assert_contiguous_positions(result.select("shard", "position").collect())
    assert_colliding_columns_preserved(result, but=["size", "position"])


def test_failed_write_does_not_publish_new_version(spark, tmp_path):
    docs = make_documents(spark, [(1, "a")]).repartition(2)
    write_shards(docs, str(tmp_path), 2)
    with pytest.raises(Exception, match="broken"):
        write_shards(
            docs.withColumn("x", F.raise_error("broken").cast("int")), str(tmp_path), 2
        )
    assert read_slot_map(spark, str(tmp_path)).version == 1


def test_empty_input(spark, tmp_path):
    write_shards(make_documents(spark, []), str(tmp_path), 8)
    assert read_shards(spark, str(tmp_path)).collect() == []

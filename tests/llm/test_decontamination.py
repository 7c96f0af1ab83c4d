from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from feedmill.llm import queries
from feedmill.llm.decontamination import (
    cut_benchmark_spans,
    drop_contaminated,
    find_contamination,
)
from tests.compare import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    generate_text,
    with_colliding_columns,
)


def split_words(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(docs, items) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[words[start : start + 13]].add(item_id)
    rows, ngram_sizes = [], set(map(len, ngram_index))
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in docs):
        hit_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids)),
                contaminated,
            )
        )
    return rows


def find(spark, docs, items, *colliding_columns):
    benchmark = with_colliding_columns(
        make_documents(spark, items).withColumnRenamed("doc_id", "item_id")
    )
    return find_contamination(
        with_colliding_columns(make_documents(spark, docs), *colliding_columns),
        benchmark,
    )


def outcome(result):
    return to_multiset(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    )


def test_sample_results_match_brute_force(spark, sample, sample_texts):
    items = queries.read_table(spark, sample, "benchmark").collect()
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, ids, contaminated in brute_force(
            sample_texts.items(), items
        )
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(queries.decontamination(spark, sample)) == to_multiset(expected)


def test_five_percent_contamination_threshold_is_inclusive(spark):
    docs = [
        (1, f"Secret, {generate_text(1, 19)}"),
        (2, f"secret {generate_text(2, 20)}"),
        (3, "secrets"),
    ]
    result = find(spark, docs, [(10, "SECRET!"), (9, "secret")], "N_HIT")
    assert outcome(result) == to_multiset(
        [
            (1, 20, 1, ["10", "9"], True),
            (2, 21, 1, ["10", "9"], False),
            (3, 1, 0, [], False),
        ]
    )
    assert to_multiset(drop_contaminated(result).select("doc_id")) == to_multiset(
        [(2,), (3,)]
    )
    assert_colliding_columns_preserved(result)


def test_handles_edge_cases_and_long_texts_in_corpus_and_benchmark(
    spark, as_a_large_corpus
):
    item_text = generate_text(1, 40)
    long_text = generate_text(2, 100_000)
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, item_text),
        (50, item_text),
        (None, "w1 w2"),
        (51, long_text[:50_000]),
    ]
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, item_text[30:]),
        (7, "w1-W2"),
        (60, long_text),
        (60, long_text),
    ]
    assert outcome(find(spark, docs, items)) == to_multiset(brute_force(docs, items))


def test_salts_join_key_for_frequently_quoted_passage(
    spark, as_a_large_corpus, plans_run
):
    items = [(item_id, generate_text(item_id, 15)) for item_id in range(20)]
    docs = [
        (doc_id, f"{generate_text(doc_id, 30)} {items[0][1] * (doc_id % 2)}")
        for doc_id in range(100, 300)
    ]
    assert outcome(find(spark, docs, items)) == to_multiset(brute_force(docs, items))
    assert re.search(
        r"Exchange hashpartitioning\(\S*phrase#.*_left_salt", "\n".join(plans_run)
    )


def test_removes_matching_benchmark_spans(spark):
    docs = [(1, "-- Keep: The ANSWER is 42. Keep too"), (2, "clean,  text "), (3, None)]
    cleaned = cut_benchmark_spans(
        find(spark, docs, [(1, "the answer is 42")], "pieces")
    )
    assert to_multiset(cleaned.select("doc_id", "text")) == to_multiset(
        [(1, "-- Keep: Keep too"), *docs[1:]]
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert find(spark, [], [(1, "a")]).collect() == []
    assert outcome(find(spark, [(1, "a")], [])) == to_multiset([(1, 1, 0, [], False)])

from __future__ import annotations

import random
import re

import pytest

from feedmill.llm import queries
from feedmill.llm.passage_dedup import remove_repeated_passages
from tests.compare import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    apply_random_edits,
    generate_text,
    with_colliding_columns,
)


def brute_force(texts: dict[int, str | None], width: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        matches = list(re.finditer(r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]*", text or ""))
        words, removed = [match[1] for match in matches], set()
        for start in range(len(words) - width + 1):
            if (passage := " ".join(words[start : start + width])) in seen:
                removed.update(range(start, start + width))
            seen.add(passage)
        if removed:
            retained_words = [
                match[0] for i, match in enumerate(matches) if i not in removed
            ]
            text = text[: matches[0].start()] + "".join(retained_words)
        rows.append((doc_id, len(removed), text))
    return rows


def outcome(result):
    return to_multiset(result.select("doc_id", "n_removed_words", "text"))


def test_sample_matches_brute_force(spark, sample, sample_texts):
    assert outcome(queries.passage_dedup(spark, sample)) == to_multiset(
        brute_force(sample_texts, 50)
    )


def test_removes_min_length_passage_and_keeps_shorter_passage(spark):
    min_length_passage = generate_text(1, 50)
    short_passage = generate_text(2, 49)
    rows = [
        (1, f"a {min_length_passage} b {short_passage}"),
        (2, f" c\n{min_length_passage}\nd {short_passage} e"),
    ]
    result = remove_repeated_passages(make_documents(spark, rows))
    assert to_multiset(result) == to_multiset(
        [(*rows[0], [], 0), (2, f" c\nd {short_passage} e", [(1, 51)], 50)]
    )


@pytest.mark.parametrize("width, bucket_size", [(9, 1000), (9, 3), (1, 50)])
def test_split_buckets_and_overlapping_repeats_match_brute_force(
    spark, as_a_large_corpus, width, bucket_size
):
    shared_passage = generate_text(1, 30)
    texts = [
        f"{generate_text(seed, 6, 3)} {shared_passage} {generate_text(seed + 500, 7, 2)}"
        for seed in range(120)
    ]
    texts += [generate_text(seed, 40, vocabulary=2) for seed in range(30)] + [
        "la " * 60,
        "la di " * 30,
    ]
    random.Random(0).shuffle(texts)
    texts = dict(enumerate(texts, -20))
    docs = make_documents(spark, texts.items()).repartition(4)
    result = remove_repeated_passages(docs, width, bucket_size)
    assert outcome(result) == to_multiset(brute_force(texts, width))


def test_texts_are_bloom_filtered_before_seed_join(spark, sample, plans_run):
    queries.passage_dedup(spark, sample)
    (join_plan,) = (plan for plan in plans_run if "SortMergeJoin [doc#" in plan)
    assert "bloom_word" in join_plan


def test_handles_edge_cases_and_long_texts(spark):
    long_text = generate_text(1, 150_000)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                long_text,
                apply_random_edits(long_text, 2, 5000),
            ]
        )
    )
    result = remove_repeated_passages(make_documents(spark, texts.items()), 6)
    assert outcome(result) == to_multiset(brute_force(texts, 6))


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c d"),
        (2, "x a b c"),
        (2, "p q r s"),
    ]
    docs = with_colliding_columns(
        make_documents(spark, rows), "N_REMOVED_WORDS", "spans"
    )
    result = remove_repeated_passages(docs, 3)
    assert outcome(result) == to_multiset(
        [
            (1, 0, "a b c"),
            (1, 0, "a b c"),
            (None, 3, "d"),
            (2, 3, "x "),
            (2, 0, "p q r s"),
        ]
    )
    assert_colliding_columns_preserved(result)


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []

from __future__ import annotations

from feedmill.llm import queries
from feedmill.llm.line_dedup import remove_repeated_lines
from tests.compare import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    generate_text,
    with_colliding_columns,
)


def brute_force(texts: dict[int, str | None]) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        lines, removed = (text or "").split("\n"), set()
        trimmed = [line.strip(" \t\v\f\r") for line in lines]
        nonblank_indices = [i for i, line in enumerate(trimmed) if line]
        for window_indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]
        ):
            if (window := tuple(trimmed[i] for i in window_indices)) in seen:
                removed.update(window_indices)
            seen.add(window)
        if removed:
            text = "\n".join(line for i, line in enumerate(lines) if i not in removed)
        rows.append((doc_id, len(nonblank_indices), len(removed), text))
    return rows


def outcome(result):
    return to_multiset(result.select("doc_id", "n_lines", "n_removed_lines", "text"))


def test_sample_matches_brute_force(spark, sample, sample_texts):
    assert outcome(queries.line_dedup(spark, sample)) == to_multiset(
        brute_force(sample_texts)
    )


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\n a\n\nb\r\nc\nd\ny"),
        (3, "a\nb\nz\nc\nd"),
        (4, "b\nc\nd"),
    ]
    assert outcome(remove_repeated_lines(make_documents(spark, rows))) == to_multiset(
        [
            (1, 4, 0, "a\nb\nc\nd"),
            (2, 6, 4, "x\n\ny"),
            (3, 5, 0, "a\nb\nz\nc\nd"),
            (4, 3, 3, ""),
        ]
    )


def test_handles_edge_cases_long_texts_and_skewed_windows(spark, as_a_large_corpus):
    boilerplate_texts = [f"own {i}\nhome\nabout\ncontact" for i in range(200)]
    long_text = generate_text(1, 100_000, vocabulary=70).replace(" ", "\n")
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *boilerplate_texts, long_text])
    )
    result = remove_repeated_lines(make_documents(spark, texts.items()).repartition(4))
    assert outcome(result) == to_multiset(brute_force(texts))


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    text = "a\nb\nc"
    rows = [
        (1, text),
        (1, text),
        (None, f"{text}\nd"),
        (2, f"x\n{text}"),
        (2, "p\nq\nr\ns"),
    ]
    result = remove_repeated_lines(
        with_colliding_columns(make_documents(spark, rows), "N_Lines", "removed")
    )
    assert outcome(result) == to_multiset(
        [(1, 3, 0, text)] * 2
        + [(None, 4, 3, "d"), (2, 4, 3, "x"), (2, 4, 0, "p\nq\nr\ns")]
    )
    assert_colliding_columns_preserved(result)


def test_empty_input(spark):
    assert remove_repeated_lines(make_documents(spark, [])).collect() == []

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from feedmill.llm import queries
from feedmill.llm.quality_cnn import ByteCnn, classify_quality, fit_byte_cnn
from feedmill.llm.quality_rules import apply_quality_rules, fit_ngram_model
from feedmill.llm.training import is_held_out, labelled_sample
from feedmill.session import create_local_df
from tests.compare import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    make_labelled_documents,
    physical_plan,
    generate_text,
    count_text_scans,
    with_colliding_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_indices = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    base_failed = len(words) < 20 or 100 * len(repeated_indices) > 30 * len(words)
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text or "")), len(
        lines
    ) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_indices),
        base_failed,
    )


@pytest.fixture(scope="module")
def network(spark):
    return fit_byte_cnn(*make_labelled_documents(spark))


@pytest.fixture(scope="module")
def ngram_model(spark):
    return fit_ngram_model(*make_labelled_documents(spark))


def held_out_with_labels(spark, data_dir, result):
    return result.filter(is_held_out()).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )


def test_cnn_accuracy_on_held_out_documents(spark, sample):
    rows = held_out_with_labels(
        spark, sample, queries.quality_classifier(spark, sample)
    ).collect()
    assert all(row.held_out and row.predicted == (row.score >= 0.3) for row in rows)
    assert sum(row.predicted == row.quality for row in rows) >= 0.97 * len(rows) > 50


def test_rule_metrics_are_exact_and_ngram_model_is_calibrated(
    spark, sample, sample_texts
):
    result = queries.quality_rules(spark, sample)
    expected = [
        (doc_id, *compute_expected_metrics(text))
        for doc_id, text in sample_texts.items()
    ]
    assert to_multiset(result.select("doc_id", *METRIC_COLUMNS)) == to_multiset(
        expected
    )
    rows = held_out_with_labels(spark, sample, result).collect()
    base_passed_rows = [row for row in rows if not row.base_failed]
    assert not any(row.kept for row in rows if row.base_failed)
    assert (
        sum(row.kept == row.quality for row in base_passed_rows)
        >= 0.97 * len(base_passed_rows)
        > 50
    )
    assert np.mean([(row.probability - row.quality) ** 2 for row in rows]) < 0.03


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(0)
    base_model = ByteCnn(*(rng.normal(0, 0.3, weights.shape) for weights in network))
    symbols = rng.integers(0, 514, (128, 3))
    label = np.zeros(1)

    def compute_loss(model: ByteCnn) -> float:
        return -np.log1p(-model.gradient(symbols, label).output_bias[0])

    for name, grad in base_model.gradient(symbols, label)._asdict().items():
        delta = rng.normal(0, 1e-7, grad.shape)
        perturbed_model = base_model._replace(
            **{name: getattr(base_model, name) + delta}
        )
        assert compute_loss(perturbed_model) - compute_loss(
            base_model
        ) == pytest.approx((grad * delta).sum(), rel=1e-3)


def test_models_score_long_texts_without_truncation(spark, network, ngram_model):
    clean_text = generate_text(1, 20_000)
    docs = make_documents(
        spark,
        [
            (1, clean_text),
            (2, clean_text + generate_text(2, 300_000).replace(" ", "$$$ ")),
        ],
    )
    result = apply_quality_rules(classify_quality(docs, network), ngram_model).orderBy(
        "doc_id"
    )
    assert [(row.predicted, row.kept) for row in result.collect()] == [
        (1, True),
        (0, False),
    ]


def test_edge_case_scores_depend_only_on_text(
    spark, network, ngram_model, as_a_large_corpus
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    docs = with_colliding_columns(make_documents(spark, rows), "Score", "KEPT")
    result = apply_quality_rules(classify_quality(docs, network), ngram_model)
    scores_by_text = {}
    for row in result.collect():
        assert (
            tuple(row[name] for name in METRIC_COLUMNS)
            == compute_expected_metrics(row.text)
            and not row.kept
        )
        scores = (row.score, row.probability)
        assert 0 <= min(scores) <= max(scores) <= 1
        assert scores_by_text.setdefault(row.text or "", scores) == pytest.approx(
            scores, abs=1e-5
        )
    assert result.count() == len(rows) and "Exchange" not in physical_plan(result)
    assert_colliding_columns_preserved(result)


def test_texts_exactly_at_threshold_pass(spark, ngram_model):
    repeated_text = "{0} x {0} ".format(generate_text(1, 9))
    texts = [
        generate_text(2, 19),
        generate_text(2, 20),
        repeated_text + generate_text(3, 40),
        repeated_text + generate_text(3, 41),
    ]
    result = apply_quality_rules(
        make_documents(spark, enumerate(texts)), ngram_model
    ).orderBy("doc_id")
    assert [row.base_failed for row in result.collect()] == [True, False, True, False]


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark):
    docs, labels = make_labelled_documents(spark)
    training_sample = labelled_sample(docs, labels, "quality", 40, 10**6)
    repartitioned_sample = labelled_sample(
        docs.repartition(5), labels.repartition(3), "quality", 40, 10**6
    )
    assert (
        len(training_sample.texts) == 40
        and training_sample.texts == repartitioned_sample.texts
    )
    size_limited_texts = labelled_sample(
        docs, labels, "quality", 40, 3000
    ).texts.to_pylist()
    assert 2000 < sum(map(len, size_limited_texts)) <= 3000


def test_labelled_sample_scans_texts_once(spark, sample, plans_run, scratch):
    docs, labels = (
        queries.read_table(spark, sample, name) for name in ("documents", "labels")
    )
    assert len(labelled_sample(docs, labels, "quality", 40, 10**6).texts) == 40
    assert count_text_scans(plans_run) == 1 and not list(scratch.rglob("*.parquet"))


def test_labelled_sample_handles_conflicting_null_and_unmatched_labels(spark):
    docs = make_documents(spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d")])
    pairs = [(1, 1), (1, 0), (2, 1), (3, None), (None, 1), (4, 1)]
    rows = [{"doc_id": doc_id, "quality": label} for doc_id, label in pairs]
    labels = with_colliding_columns(
        create_local_df(spark, rows, "doc_id bigint, quality int"), "text", "label"
    )
    training_sample = labelled_sample(
        with_colliding_columns(docs, "quality", "rank"), labels, "quality", 10, 100
    )
    assert sorted(zip(training_sample.texts.to_pylist(), training_sample.labels)) == [
        ("", 1),
        ("b", 0),
    ]


def test_empty_input_and_empty_training_set(spark):
    docs, labels = make_labelled_documents(spark, 0)
    network = fit_byte_cnn(docs, labels)
    model = fit_ngram_model(docs, labels)
    assert apply_quality_rules(classify_quality(docs, network), model).collect() == []
    docs = make_documents(spark, [(1, "a")])
    row = apply_quality_rules(classify_quality(docs, network), model).first()
    assert (row.score, row.probability) == (0.5, 0.5)

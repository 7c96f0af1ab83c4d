from __future__ import annotations

from pyspark.sql import functions as F

from feedmill.llm import queries
from feedmill.llm.language_id import fit_language_model, identify_language
from feedmill.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    physical_plan,
    with_colliding_columns,
)


def fit(spark, rows, **options):
    rows = [{"lang": lang, "text": text} for lang, text in rows]
    return fit_language_model(
        create_local_df(spark, rows, "lang string, text string"), **options
    )


def predict(spark, model, *texts) -> list[tuple]:
    predictions = identify_language(
        make_documents(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    return [(row.lang_pred, round(row.score, 3)) for row in predictions.collect()]


def test_accuracy_on_held_out_sample_documents(spark, sample):
    labels = queries.read_table(spark, sample, "documents").select("doc_id", "lang")
    rows = queries.language_id(spark, sample).join(labels, "doc_id").collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == labels.count() and all(0 <= row.score <= 1 for row in rows)
    assert (
        sum(row.lang == row.lang_pred for row in held_out) >= 0.98 * len(held_out) > 100
    )


def test_known_words_take_precedence_and_unknown_words_back_off_to_ngrams(spark):
    model = fit(
        spark, [("x", "aaaaa " * 9 + "ŋŋ"), ("y", "aaaa " + "bbbb " * 9), (None, "zz")]
    )
    predictions = predict(spark, model, "AAAA", "aaaaaaa", "qbbq", "qŊq")
    assert [lang for lang, _ in predictions] == ["y", "x", "y", "x"]
    assert predict(spark, model, "zz") == [("x", 0.5)]


def test_fit_counts_duplicate_rows_and_respects_max_features(spark):
    rows = [("x", "a"), ("x", "b"), ("y", "a"), ("y", "a"), ("y", "b")]
    assert predict(spark, fit(spark, rows), "a", "b") == [("y", 0.571), ("x", 0.6)]
    capped_model = fit(
        spark, [("x", "the " * 50 + "quick brown fox jumps")], max_features=25
    )
    assert 0 < sum(len(table.gains) for table in capped_model.features.values()) <= 25


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, as_a_large_corpus):
    model = fit(
        spark, [("x", "aa"), ("y", "bb"), *(("z", text) for text in EDGE_CASE_TEXTS)]
    )
    long_text = "aa " * 400_000 + "bb " * 400_001
    predictions = predict(
        spark, model, long_text, "b" * 10**6, "\u0301", *EDGE_CASE_TEXTS
    )
    assert [lang for lang, _ in predictions[:3]] == ["y", "y", "und"]
    for text, (lang, score) in zip(EDGE_CASE_TEXTS, predictions[3:]):
        assert (
            (lang, score) == ("und", 0)
            if not any(map(str.isalpha, text or ""))
            else lang == "z"
        )


def test_prediction_ignores_ids_and_extra_columns_and_does_not_shuffle(spark):
    docs = with_colliding_columns(
        make_documents(spark, [(None, "aa"), (1, "aa"), (1, "aa")]), "Score"
    )
    result = identify_language(
        docs.withColumn("lang", F.lit("y")), fit(spark, [("x", "aa")])
    )
    assert [(row.lang_pred, row.score) for row in result.collect()] == [("x", 1.0)] * 3
    assert "Exchange" not in physical_plan(result)
    assert_colliding_columns_preserved(result)


def test_handles_empty_input(spark):
    model = fit(spark, [])
    assert predict(spark, model) == [] and predict(spark, model, "text") == [("und", 0)]

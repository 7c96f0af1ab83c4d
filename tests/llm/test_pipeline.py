from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedmill.sources.tables import table_path
from feedmill.storage.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    apply_random_edits,
    make_labelled_documents,
    generate_text,
    with_colliding_columns,
)

BENCHMARK_ITEM = generate_text(3000, 30)
FOOTER = "\n".join(generate_text(seed, 8) for seed in (2000, 2001, 2002))
INJECTED_DOCS = [
    (1001, f"{generate_text(1001, 60)}\n{FOOTER}"),
    (1002, f"{generate_text(1002, 60)}\n{FOOTER}"),
    (1003, FOOTER),
    (1004, generate_text(1004, 200)),
    (1005, apply_random_edits(generate_text(1004, 200), 1, 2)),
    (1006, f"{generate_text(1006, 100)} {BENCHMARK_ITEM}"),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    docs, labels = make_labelled_documents(spark)
    docs = docs.union(make_documents(spark, INJECTED_DOCS))
    tables = {
        "documents": docs.withColumn("n_chars", F.length("text").cast("bigint")),
        "labels": labels,
        "benchmark": make_documents(spark, [(1, BENCHMARK_ITEM)]).toDF(
            "item_id", "text"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(data_dir, name))
    return data_dir


def test_each_stage_drops_only_expected_documents(spark, corpus, scratch):
    docs, dropped_ids = spark.read.parquet(table_path(corpus, "documents")), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        retained_docs = materialize(stage(spark, docs, corpus), name)
        assert retained_docs.dtypes == docs.dtypes
        dropped_ids.append(
            {
                row.doc_id
                for row in docs.join(retained_docs, "doc_id", "left_anti").collect()
            }
        )
        docs = retained_docs
    assert dropped_ids == [set(range(0, 300, 4)), {1003}, {1005}, {1006}]
    deduped_row = docs.filter("doc_id = 1002").first()
    assert deduped_row.text == generate_text(1002, 60) and deduped_row.n_chars == len(
        deduped_row.text
    )

    success_markers_before = set(scratch.rglob("_SUCCESS"))
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, corpus).collect()}
    assert packed_ids == {row.doc_id for row in docs.collect()}
    assert len(set(scratch.rglob("_SUCCESS")) - success_markers_before) == 1


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, corpus, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 5000),
        (None, generate_text(1, 10**5)),
        *[(7000, generate_text(2, 50))] * 2,
    ]
    docs = with_colliding_columns(
        make_documents(spark, rows), "score", "predicted", "n_lines", "contaminated"
    )
    result = stage(spark, docs, corpus)
    per_document_df = result.filter("token_offset = 0") if name == "packing" else result
    assert per_document_df.filter("doc_id = 7000 or doc_id is null").count() == 3
    if name != "packing":
        assert result.dtypes == docs.dtypes and result.first().score == "mine"
        assert_colliding_columns_preserved(result)
    assert stage(spark, docs.limit(0), corpus).collect() == []

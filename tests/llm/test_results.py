"""Compare corpus jobs that can be expressed in SQL against their reference queries."""

from __future__ import annotations

import pytest

from feedmill.llm import queries
from feedmill.sources.tables import table_path
from tests.compare import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents

REFERENCE_SQL = {
    queries.jaccard_join: queries.JACCARD_JOIN_SQL,
    queries.line_dedup: queries.LINE_DEDUP_SQL,
    queries.decontamination: queries.DECONTAMINATION_SQL,
}


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("odd-corpus"))
    make_documents(spark, enumerate(EDGE_CASE_TEXTS * 2)).write.parquet(
        table_path(data_dir, "documents")
    )
    benchmark = make_documents(spark, enumerate(EDGE_CASE_TEXTS[::2])).toDF(
        "item_id", "text"
    )
    benchmark.write.parquet(table_path(data_dir, "benchmark"))
    return data_dir


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
@pytest.mark.parametrize("data", ["sample", "odd_corpus"])
def test_job_matches_reference_sql(request, spark, data, job):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_SQL[job])

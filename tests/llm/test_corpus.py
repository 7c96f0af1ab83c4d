"""Tests for document identity and for joining per-document results back to the corpus."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from feedmill.llm import queries
from feedmill.llm.bloom import build_bloom_filter
from feedmill.llm.corpus import BROADCAST_BYTES_SETTING, join_sparse
from feedmill.llm.decontamination import find_contamination
from feedmill.llm.line_dedup import remove_repeated_lines
from feedmill.llm.passage_dedup import remove_repeated_passages
from feedmill.session import session_settings
from tests.compare import to_multiset
from tests.llm.corpora import make_documents, physical_plan


@pytest.fixture(scope="module")
def lookalikes(spark) -> list[str]:
    """Return two synthetic three-line texts whose 32-bit hashes collide, as in any large corpus."""
    text = F.format_string("a\n%s\nb", F.md5(F.hex("id")))
    texts = spark.range(300_000).select(text.alias("text"))
    groups = texts.groupBy(F.hash("text")).agg(
        F.sort_array(F.collect_list("text")).alias("texts")
    )
    return groups.filter("size(texts) = 2").agg(F.min("texts")).first()[0]


@pytest.mark.parametrize("doc_id", [None, 7])
def test_documents_with_same_id_and_hash_get_separate_results(
    spark, lookalikes, doc_id
):
    duplicate_text, unique_text = lookalikes
    docs = make_documents(
        spark, [(1, duplicate_text), (doc_id, duplicate_text), (doc_id, unique_text)]
    )
    expected = to_multiset([(duplicate_text,), ("",), (unique_text,)])
    assert to_multiset(remove_repeated_lines(docs).select("text")) == expected
    assert (
        to_multiset(remove_repeated_passages(docs, min_words=3).select("text"))
        == expected
    )

    result = find_contamination(
        docs, make_documents(spark, [(1, duplicate_text)]).toDF("item_id", "text")
    )
    assert to_multiset(result.filter("not contaminated").select("text")) == to_multiset(
        [(unique_text,)]
    )


@pytest.mark.parametrize("max_bytes, false_share", [(1 << 20, 0.01), (8000, 0.2)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, max_bytes, false_share
):
    bloom_filter = build_bloom_filter(spark.range(10_000), max_bytes)
    assert bloom_filter.bits.count() * 8 * len(bloom_filter.bits.columns) <= max_bytes
    candidates, rejected = bloom_filter.split(
        spark.range(110_000).select(F.col("id").cast("int"))
    )
    assert rejected.filter("id < 10000").isEmpty()
    assert (
        candidates.count()
        == 110_000 - rejected.count()
        <= 10_000 + false_share * 100_000
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit, screened", [(0, False), (100, True), (1 << 20, False)])
def test_sparse_join_matches_regular_join_at_any_broadcast_limit(
    spark, how, limit, screened
):
    edge_cases = [(None, "no id"), (3, "again"), (3, None)]
    docs = make_documents(
        spark, [*edge_cases, *((doc_id, "text") for doc_id in range(200))]
    )
    findings = make_documents(
        spark, [*edge_cases, *((doc_id, "hit") for doc_id in range(0, 300, 3))]
    )
    findings = findings.withColumnRenamed("text", "finding")
    with session_settings(spark, {BROADCAST_BYTES_SETTING: str(limit)}):
        joined = join_sparse(docs, findings, ["doc_id"], how)
    assert ("bloom" in physical_plan(joined)) == screened
    assert to_multiset(joined) == to_multiset(docs.join(findings, "doc_id", how))


@pytest.mark.parametrize(
    "job, limit",
    [
        (queries.line_dedup, 1000),
        (queries.passage_dedup, 1000),
        (queries.jaccard_join, 1000),
        (queries.decontamination, 10_000),
    ],
)
def test_bloom_prefilter_does_not_change_results(spark, sample, plans_run, job, limit):
    expected = to_multiset(job(spark, sample))
    with session_settings(spark, {BROADCAST_BYTES_SETTING: str(limit)}):
        assert to_multiset(job(spark, sample)) == expected
    assert "bloom_word" in str(plans_run)


def test_contamination_report_does_not_shuffle_text(
    spark, sample, as_a_large_corpus, capsys
):
    queries.decontamination(spark, sample).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert shuffle_inputs and not re.search("text|row#", str(shuffle_inputs))

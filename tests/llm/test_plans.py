"""Tests for query plan properties that affect how corpus jobs run on a cluster."""

from __future__ import annotations

import re

import pytest

from feedmill.llm import queries
from feedmill.llm.__main__ import main
from feedmill.llm.corpus import BROADCAST_BYTES_SETTING, broadcast_if_small
from feedmill.session import session_settings
from tests.llm.corpora import make_documents, physical_plan


@pytest.mark.parametrize("job", [queries.line_dedup, queries.decontamination])
def test_line_dedup_and_decontamination_use_no_python_udfs(
    spark, sample, plans_run, job
):
    job(spark, sample).collect()
    assert not re.findall(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", str(plans_run)
    )


@pytest.mark.parametrize("length, broadcast", [(100, True), (10_000, False)])
def test_broadcasts_only_tables_below_size_threshold(spark, length, broadcast):
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        lookup_df = broadcast_if_small(
            make_documents(spark, [(1, "x" * length)]), "test"
        )
    joined_df = make_documents(spark, [(1, "a")]).join(lookup_df, "doc_id")
    assert (
        "Broadcast" in physical_plan(joined_df)
    ) == broadcast and joined_df.count() == 1


def test_job_runs_from_cli(spark, sample, sample_texts, tmp_path):
    main(["line_dedup", sample, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(sample_texts)

"""Tests for the physical plan properties that determine how jobs scale to large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from feedmill.incremental.quarantine import classify_records
from feedmill.plans.config import parse_config
from feedmill.plans.refresh import Refresh
from feedmill.queries import changes, checks, estimates, feeds, marts, refreshes, tables
from feedmill.queries.common import load_responses
from feedmill.session import session_settings
from feedmill.sources.json_pages import read_records
from tests.awkward import day, make_df, make_response, make_response_log

AGGREGATING_JOBS = [
    tables.dedupe_latest_records,
    marts.user_activity_mart,
    marts.album_stats,
    marts.posts_analytics,
    marts.user_overview_mart,
    marts.company_activity_rollup,
    feeds.json_schema_inference,
    feeds.fetch_health,
    checks.ratio_change_alert,
    estimates.approx_active_users,
]


@pytest.fixture
def explain(spark, capsys):
    def get_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    large_table_conf = {
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, large_table_conf):
        yield get_plan


def count_body_operations(plans):
    """Count the JSON parses, shuffles and sorts in plans that reference response bodies."""
    body_plans = "".join(
        plan for plan in plans if "attempt#" in plan and "body#" in plan
    )
    return tuple(map(body_plans.count, ("from_json", "Exchange ", "- Sort ")))


@pytest.mark.parametrize(
    "job",
    [
        feeds.json_to_table,
        feeds.json_columns_to_table,
        feeds.schema_drift_report,
        changes.validated_publish,
        changes.snapshot_diff,
        changes.user_history,
        changes.ingest_with_quarantine,
    ],
    ids=lambda job: job.__name__,
)
def test_job_parses_shuffles_and_sorts_response_bodies_once(
    spark, awkward, plans_run, job
):
    job(spark, awkward).collect()
    assert count_body_operations(plans_run) == (1, 1, 1)


def test_refresh_parses_once_for_validation_schema_inference_and_load(
    spark, warehouse, plans_run
):
    feed = {"type": "api_fetch", "url": "https://service.example/todos?page={page}"}
    assets = {"inferred": feed, "declared": {**feed, "schema": "id int"}}
    responses = [
        make_response([{"id": day_no, "at": {"tags": ["a"]}}], on=day_no)
        for day_no in (1, 2, 3)
    ]
    response_log = make_response_log(spark, *responses)
    runs = Refresh(
        warehouse, [parse_config({"assets": assets}, "job")], responses=response_log
    ).catch_up()
    assert [run.succeeded for run in runs] == [True] * 3
    assert count_body_operations(plans_run) == (1, 1, 1)
    assert warehouse.read("declared").collect() == [(3,)]


def test_analytics_refresh_scans_photos_once(spark, awkward, plans_run):
    refreshes.analytics_tables_refresh(spark, awkward).collect()
    assert len(re.findall(r"FileScan parquet \[[^]]*size_kb#", "".join(plans_run))) == 1


@pytest.mark.parametrize("job", [marts.user_stats, marts.company_stats])
def test_post_statistics_do_not_shuffle_post_bodies(spark, sample, explain, job):
    lines = explain(job(spark, sample)).splitlines()
    scan_idx = next(
        i for i, line in enumerate(lines) if re.search("FileScan.*body#", line)
    )
    shuffle_idx = max(i for i in range(scan_idx) if "Exchange" in lines[i])
    assert "partial_sum(length(body" in lines[shuffle_idx + 1]


def test_review_sample_does_not_shuffle(spark, sample, explain):
    plan = explain(estimates.review_sample(spark, sample))
    assert plan.count("TakeOrderedAndProject") == 2 and "Exchange" not in plan


@pytest.mark.parametrize("job", AGGREGATING_JOBS, ids=lambda job: job.__name__)
def test_no_python_udf_cross_join_forced_broadcast_or_single_partition(
    spark, sample, explain, job
):
    forbidden_pattern = "Python|Arrow|Pandas|Cartesian|Broadcast|SinglePartition"
    assert not re.findall(forbidden_pattern, explain(job(spark, sample)))


def test_union_does_not_shuffle_and_prunes_inputs_by_filter(spark, sample, explain):
    union_df = tables.union_by_name(spark, sample)
    assert "Exchange" not in explain(union_df)
    assert explain(union_df.where("post_id = 11")).count("FileScan") == 1


def test_activity_mart_prunes_columns_and_shuffles_once(spark, sample, explain):
    plan = explain(marts.user_activity_mart(spark, sample))
    assert plan.count("Exchange") == 1 and "partial_count" in plan
    assert "title" not in plan and "body" not in plan


@pytest.mark.parametrize(
    "job", [feeds.json_to_table, feeds.json_columns_to_table, feeds.check_columns]
)
@pytest.mark.usefixtures("explain")
def test_bodies_are_parsed_once_and_endpoint_filter_is_pushed_down(
    spark, sample, plans_run, job
):
    job(spark, sample).collect()
    plan = "".join(plans_run)
    assert plan.count("from_json") == 1
    assert re.search(r"PushedFilters: \[.*(EqualTo|In)\(endpoint", plan)


def test_explode_does_not_copy_page_payload_to_each_record(spark, sample, explain):
    responses = load_responses(spark, sample, "todos")
    for df in (
        read_records(responses, "id int"),
        classify_records(responses, "id int", "id"),
    ):
        (passthrough_cols,) = re.findall(
            r"Generate .*, \[(run_date|endpoint)(.*?)\]", explain(df)
        )
        assert not re.search(r"\b(body|records)#", passthrough_cols[1])


def test_row_count_check_does_not_shuffle_response_bodies(spark, sample, explain):
    post_shuffle_plan, _, _ = explain(feeds.check_row_count(spark, sample)).rpartition(
        "Exchange"
    )
    assert "body" not in post_shuffle_plan


def test_top_n_limit_is_applied_before_shuffle(spark, sample, explain):
    plan = explain(marts.top_albums_per_owner(spark, sample))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_date_filter_prunes_partitions(spark, warehouse, explain):
    df = make_df(spark, "run_date date, v int", [(day(1), 1), (day(2), 2)])
    warehouse.publish(warehouse.stage_dates("t", df, "run_date"))
    plan = explain(warehouse.read("t").where(F.col("run_date") == day(2)))
    assert re.search(r"PartitionFilters: \[[^]]*2024-07-02", plan)

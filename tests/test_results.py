"""Compare built-in jobs against their reference SQL, where one is defined."""

from __future__ import annotations

import inspect

import pytest

from feedmill.queries import (
    changes,
    checks,
    daily,
    feeds,
    marts,
    refreshes,
    streams,
    tables,
)
from feedmill.session import JobPool
from tests.compare import assert_matches_sql

REFERENCE_SQL = {
    job: getattr(module, f"{name.upper()}_SQL")
    for module in (tables, marts, feeds, checks, changes, daily, refreshes, streams)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and hasattr(module, f"{name.upper()}_SQL")
} | {refreshes.sql_transform: refreshes.MONTHLY_REVENUE_SQL}

JOBS_WITH_LARGE_JOINS = [
    tables.lookup_join,
    tables.row_ordinal,
    marts.enrich_with_child_stats,
    marts.album_stats,
    marts.top_albums_per_owner,
    marts.posts_analytics,
    marts.user_overview_mart,
    marts.duplicate_user_groups,
    changes.activity_mart_incremental_update,
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, awkward, empty):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""
    folders = {"sample": sample, "awkward": awkward, "empty": empty}

    def compare(job, data):
        assert_matches_sql(
            job(spark.newSession(), folders[data]), folders[data], REFERENCE_SQL[job]
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = JobPool(spark, max_workers=5)
    yield {(case["job"], case["data"]): pool.submit(compare, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(comparisons, data, job):
    comparisons[job, data].result()


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("job", JOBS_WITH_LARGE_JOINS, ids=lambda job: job.__name__)
def test_splitting_skewed_keys_preserves_results(spark, awkward, job):
    assert_matches_sql(job(spark, awkward), awkward, REFERENCE_SQL[job])


def test_manifest_describes_tables_refreshed_with_inferred_schemas(spark, folder):
    manifest = daily.refresh_tables(spark, folder)
    sizes_df = manifest.drop("description", "csv_path")
    assert_matches_sql(sizes_df, folder, daily.REFRESH_TABLES_SIZES_SQL)
    for entry in manifest.collect():
        assert entry.description and entry.csv_path.endswith(f"/{entry.table_name}.csv")

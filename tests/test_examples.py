"""Small datasets with nulls, ties and duplicates, checked against hand-computed results."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from feedmill.queries import changes, checks, feeds, marts
from tests.awkward import day, make_response, write_tables
from tests.compare import to_multiset

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 2, 1)
REPORT_TIME = datetime(2024, 7, 2, 4)


def make_user(user_id, name, company, updated_at):
    return user_id, name, None, None, None, {"name": company}, updated_at


def make_todos_response(*records, **response_kwargs):
    return make_response(
        [dict(zip(("id", "title"), record)) for record in records], **response_kwargs
    )


TABLES = {
    "app_users": [
        make_user(1, "Old", "Zeta", EARLY),
        make_user(1, " Ann ", "Acme", LATE),
        make_user(1, "Ann", "Bolt ", LATE),
        *[make_user(2, "Bo", " ", None)] * 2,
        make_user(None, "Nobody", "Acme", LATE),
    ],
    "todos": [
        *[(1, 1, "a", True, EARLY)] * 2,
        (2, 1, "b", None, LATE),
        (2, 1, "b", False, LATE),
    ]
    + [(3, 9, "c", True, LATE), (None, None, "d", True, LATE)],
    "posts": [
        *[(10, 1, "four", [], EARLY)] * 2,
        (11, 1, "a", [], LATE),
        (12, 2, None, [], LATE),
    ]
    + [(13, None, "x", None, None)],
    "post_comments": [
        *[(1, 1, 10, "abc", EARLY)] * 2,
        (2, 2, 10, None, LATE),
        (3, None, 10, "", None),
        (4, None, 13, None, None),
        (5, 2, 99, "lost", LATE),
    ],
    "albums": [*[(20, 1, "x", EARLY)] * 2, (21, 1, "y", LATE), (22, 1, "z", LATE)]
    + [(20, 2, "x", LATE), (None, 1, "w", LATE)],
    "photos": [*[(20, "u", 5, LATE)] * 2, (20, "v", None, LATE), (21, "w", -1, LATE)]
    + [(None, "x", 1, LATE), *[(77, "y", 1, LATE)] * 2],
    "revenue": [
        *[(day(1), Decimal(50), 1, "web", None)] * 2,
        (day(1), Decimal(5), 1, "web", REPORT_TIME),
        (day(0), Decimal(7), 9, "web", REPORT_TIME),
        (day(5), None, 2, "web", None),
    ],
    "api_responses": [
        *[make_todos_response((1, "a"), (2, None), (3, "c"), (None, "x"))] * 2,
        make_todos_response((1, "gone"), on=2, status=503),
        make_todos_response((1, "a"), (2,), (4, "d"), (1, 7), ("5", "e"), on=3),
        make_todos_response(on=4),
    ],
}

EXPECTED = {
    marts.source_summary: [("todos", 6, 2), ("post_comments", 6, 2)],
    marts.user_activity_mart: [
        (1, 4, 2, 0.5, 2),
        (2, 0, 0, None, 2),
        (9, 1, 1, 1.0, 0),
    ],
    marts.enrich_with_child_stats: [
        *[(20, 1, "x", 3, 10, 5)] * 2,
        (20, 2, "x", 3, 10, 5),
        (21, 1, "y", 1, -1, -1),
        (22, 1, "z", 0, 0, None),
        (None, 1, "w", 0, 0, None),
    ],
    marts.album_stats: [
        (20, 1, 3, 5.0, 0.75),
        (21, 1, 1, -1.0, 0.25),
        (22, 1, 0, None, 0.0),
        (20, 2, 3, 5.0, 1.0),
    ],
    marts.album_engagement_mart: [(1, 3, 1, 4, 4 / 3), (2, 1, 0, 3, 3.0)],
    marts.top_albums_per_owner: [
        (1, 1, 20, 3, 10),
        (1, 2, 21, 1, -1),
        (2, 1, 20, 3, 10),
    ],
    marts.user_stats: [(1, "Ann", "Bolt", 3, 3.0), (2, "Bo", None, 1, None)],
    marts.company_stats: [("Bolt", 1, 3, 3.0), (None, 1, 1, None)],
    marts.posts_analytics: [
        (10, 1, 4, 2, 2, 2.0, LATE),
        (11, 1, 0, 0, 0, None, None),
        (12, 2, 0, 0, 0, None, None),
        (13, None, 1, 0, 0, None, None),
    ],
    marts.user_overview_mart: [
        (1, "Ann", "Bolt", 4, 2, 2, 3, 3, 4, 105.0),
        (2, "Bo", None, 0, 0, 2, 1, 1, 3, 0.0),
    ],
    marts.company_activity_rollup: [
        ("source", "Bolt", "todos", 4, 1),
        ("source", "Bolt", "post_comments", 2, 1),
        ("source", "Bolt", "posts", 3, 1),
        ("source", "Bolt", "albums", 5, 1),
        ("source", None, "todos", 2, 1),
        ("source", None, "post_comments", 4, 1),
        ("source", None, "posts", 2, 1),
        ("source", None, "albums", 1, 1),
        ("company", "Bolt", None, 14, 1),
        ("company", None, None, 9, 2),
        ("all", None, None, 23, 3),
    ],
    checks.check_duplicate_keys: [
        ("app_users", 6, 1, 2, 1, 3, False),
        ("todos", 6, 1, 2, 1, 2, False),
        ("posts", 5, 0, 1, 0, 1, False),
        ("post_comments", 6, 0, 1, 0, 1, False),
        ("albums", 6, 1, 1, 1, 2, False),
    ],
    checks.check_orphan_keys: [
        ("todos.user_id", 6, 1, 1, 1, False),
        ("posts.user_id", 5, 1, 0, 0, True),
        ("post_comments.user_id", 6, 2, 0, 0, True),
        ("albums.user_id", 6, 0, 0, 0, True),
        ("post_comments.post_id", 6, 0, 1, 1, False),
        ("photos.album_id", 7, 1, 2, 1, False),
    ],
    checks.revenue_restatements: [
        (day(0), 0.0, 7.0, 1, None, True),
        (day(1), 100.0, 105.0, 1, 0.05, False),
    ],
    feeds.check_row_count: [
        ("todos", day(1), 4, True, None, None, False),
        ("todos", day(3), 5, True, 4, 0.25, True),
        ("todos", day(4), 0, False, 5, -1.0, True),
    ],
    feeds.check_columns: [
        ("todos", day(1), 2, "completed,user_id", False),
        ("todos", day(3), 2, "completed,user_id", False),
        ("todos", day(4), 4, "completed,id,title,user_id", False),
    ],
    feeds.schema_drift_report: [("todos", day(3), "id", "retyped", "bigint", "string")],
    changes.snapshot_diff: [
        (day(3), 1, "updated", None, None, None),
        (day(3), 3, "deleted", None, "c", None),
        (day(3), 4, "inserted", None, "d", None),
        (day(4), 1, "deleted", None, None, None),
        (day(4), 2, "deleted", None, None, None),
        (day(4), 4, "deleted", None, "d", None),
    ],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("examples"), TABLES)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, tables, job):
    assert to_multiset(job(spark, tables)) == to_multiset(EXPECTED[job])

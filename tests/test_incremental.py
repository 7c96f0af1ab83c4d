"""Tests for incremental loads: daily runs, idempotent reruns and recovery after interruption."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedmill.incremental.activity_mart import (
    MART_TABLE,
    build_activity_mart,
    update_activity_mart,
)
from feedmill.incremental.gated import DECISIONS_TABLE, publish_validated
from feedmill.incremental.history import HISTORY_TABLE, extend_user_history
from feedmill.incremental.merge import MergeReport, merge_fetched, init_merged_table
from feedmill.incremental.quarantine import (
    load_with_quarantine,
    read_loaded,
    read_quarantine,
)
from feedmill.queries.changes import USER_HISTORY_SQL
from feedmill.queries.common import load_responses
from feedmill.storage.warehouse import Warehouse
from tests.awkward import day, make_df, make_response, make_response_log
from tests.compare import assert_matches_sql, to_multiset

TODOS_SCHEMA = "id bigint, user_id bigint, completed boolean"


def test_rejected_fetch_does_not_update_live_table_or_baseline(spark, warehouse):
    def make_response_with_nulls(run_day, null_count):
        return make_response(
            [{"user_id": None}] * null_count
            + [{"user_id": run_day}] * (10 - null_count),
            on=run_day,
        )

    log = make_response_log(
        spark,
        make_response_with_nulls(1, 1),
        make_response_with_nulls(2, 3),
        make_response_with_nulls(3, 3),
        make_response([{"userId": 1}], on=4),
        make_response_with_nulls(5, 2),
    )

    def publish_until(last_day):
        responses_df = log.filter(F.col("run_date") <= day(last_day))
        decisions_df = publish_validated(
            responses_df, warehouse, {"todos": "live"}, "user_id"
        )
        return decisions_df.orderBy("run_date").collect()

    for last_day in (1, 2, 4):
        publish_until(last_day)
        assert to_multiset(warehouse.read("live")) == to_multiset(
            [(None,)] + [(1,)] * 9
        )
    decisions = publish_until(5)
    assert [(row.outcome, row.null_rate, row.baseline_rate) for row in decisions] == [
        ("published", 0.1, 0.0),
        ("null_spike", 0.3, 0.1),
        ("null_spike", 0.3, 0.1),
        ("missing_column", 1.0, 0.1),
        ("published", 0.2, 0.1),
    ]
    assert publish_until(5) == decisions
    assert to_multiset(warehouse.read("live")) == to_multiset(
        [(None,)] * 2 + [(5,)] * 8
    )
    assert warehouse.current("live").number == 2


def test_valid_fetches_are_published_before_decisions_are_recorded(spark, warehouse):
    class InterruptedWarehouse(Warehouse):
        def publish(self, version, notes=None):
            if version.number == 3:
                raise KeyboardInterrupt
            return super().publish(version, notes)

    bodies = [[{"id": 1}], [], [{"id": 3}], [{"id": 4}]]
    log = make_response_log(
        spark,
        *(make_response(body, on=run_day) for run_day, body in enumerate(bodies, 1)),
    )
    with pytest.raises(KeyboardInterrupt):
        publish_validated(
            log, InterruptedWarehouse(spark, warehouse.root), {"todos": "live"}, "id"
        )
    assert not warehouse.exists(DECISIONS_TABLE)

    decisions = sorted(
        publish_validated(log, warehouse, {"todos": "live"}, "id").collect()
    )
    assert [row.outcome for row in decisions] == [
        "published",
        "no_rows",
        "published",
        "published",
    ]
    versions = [
        warehouse.read_version(version).collect()
        for version in warehouse.history("live")
    ]
    assert versions == [[(1,)], [(3,)], [(4,)]]


def test_quarantine_preserves_raw_json_and_reload_overwrites_only_its_run_date(
    spark, warehouse
):
    def load(*responses):
        load_with_quarantine(
            make_response_log(spark, *responses), warehouse, "t", "id bigint", "id"
        )

    # The invalid records and pages are synthetic test data.
    raw_records = [
        '{"id": 1}',
        '{"z": 1e2, "id": 9007199254740993.0,\n"x":1e400}',
        '{ "o": "\\u00e9}" }',
    ]
    mixed_body = f"[{', '.join(raw_records)}]"
    first_day_responses = [make_response(mixed_body), make_response("[{", page=2)]
    load(
        *first_day_responses,
        make_response(mixed_body, on=2),
        make_response("no", on=3, status=500),
    )
    load(make_response([{"id": 9}], on=2))
    assert warehouse.table_names() == ["t"] and warehouse.current("t").number == 2
    assert to_multiset(read_loaded(warehouse, "t")) == to_multiset(
        [(day(1), 1, 0, 1), (day(2), 1, 0, 9)]
    )
    wrong_type, missing_key, bad_json, bad_status = sorted(
        read_quarantine(warehouse, "t").collect()
    )
    assert (wrong_type.reason, wrong_type.json) == ("wrong_type", raw_records[1])
    assert (missing_key.reason, missing_key.json) == ("missing_key", raw_records[2])
    assert bad_json == (day(1), 2, -1, "bad_json", "[{")
    assert bad_status == (day(3), 1, -1, "bad_status", "no")


def test_merge_is_idempotent_and_counts_skipped_records(spark, warehouse):
    existing_rows = [(1, 1, False), (1, 2, False), (2, 2, True), (None, 3, None)]
    init_merged_table(warehouse, "todos", make_df(spark, TODOS_SCHEMA, existing_rows))
    log = make_response_log(
        spark, make_response([{"id": 1, "completed": True}, {"id": 3}, {}, {"id": "4"}])
    )
    for _ in range(2):
        assert merge_fetched(log, warehouse, "todos") == MergeReport(
            2, skipped_records=2
        )
        assert to_multiset(warehouse.read("todos")) == to_multiset(
            [
                (1, None, True, "updated"),
                (2, 2, True, "kept"),
                (None, 3, None, "kept"),
                (3, None, None, "inserted"),
            ]
        )


def test_mart_applies_pending_merges_exactly_once(spark, warehouse):
    def merge(*records):
        merge_fetched(
            make_response_log(spark, make_response(list(records))), warehouse, "todos"
        )

    def update_and_read_mart():
        update_activity_mart(warehouse, "todos")
        return to_multiset(warehouse.read(MART_TABLE).drop("todos_version"))

    existing_rows = [(1, 10, True), (1, 10, True), (2, 20, False), (3, 30, False)]
    init_merged_table(warehouse, "todos", make_df(spark, TODOS_SCHEMA, existing_rows))
    build_activity_mart(warehouse, "todos", make_df(spark, "user_id bigint", [(20,)]))
    merge({"id": 1, "user_id": 50}, {"id": 2})
    merge({"id": 1, "user_id": 40, "completed": True})
    assert (
        update_and_read_mart()
        == update_and_read_mart()
        == to_multiset([(20, 0, 0, 1), (30, 1, 0, 0), (40, 1, 1, 0)])
    )
    assert warehouse.current(MART_TABLE).rows_written == 3

    merge({"id": 1, "user_id": 40, "completed": True}, {"id": 4, "user_id": 10})
    assert update_and_read_mart() == to_multiset(
        [(10, 1, 0, 0), (20, 0, 0, 1), (30, 1, 0, 0), (40, 1, 1, 0)]
    )
    assert warehouse.current(MART_TABLE).rows_written == 1

    init_merged_table(warehouse, "todos", make_df(spark, TODOS_SCHEMA, []))
    with pytest.raises(ValueError, match="build the mart anew"):
        update_and_read_mart()


def test_incremental_history_matches_full_rebuild(spark, warehouse, awkward):
    responses_df = load_responses(spark, awkward, "users")
    for last_day in (0, 2, 3, 3, 4, 7):
        history_df = extend_user_history(
            responses_df.filter(F.col("run_date") <= day(last_day)), warehouse
        )
    assert_matches_sql(history_df, awkward, USER_HISTORY_SQL)
    version_before = warehouse.current(HISTORY_TABLE)
    extend_user_history(responses_df, warehouse)
    assert warehouse.current(HISTORY_TABLE) == version_before


def test_history_update_writes_only_new_or_expired_rows(spark, warehouse):
    for run_day, names in enumerate([["Ann", "Bo", "Cy"], ["Ann ", "Bob"]], 1):
        users = [{"id": user_id, "name": name} for user_id, name in enumerate(names)]
        history_df = extend_user_history(
            make_response_log(spark, make_response(users, on=run_day)), warehouse
        )
    assert to_multiset(history_df.drop("company")) == to_multiset(
        [
            (0, day(1), None, "Ann"),
            (1, day(1), day(2), "Bo"),
            (1, day(2), None, "Bob"),
            (2, day(1), day(2), "Cy"),
        ]
    )
    assert warehouse.current(HISTORY_TABLE).rows_written == 3


def test_history_with_late_arriving_responses_matches_full_rebuild(
    spark, warehouse, tmp_path
):
    def make_users_response(*names, **response_kwargs):
        return make_response(
            [{"id": n, "name": name} for n, name in enumerate(names)], **response_kwargs
        )

    responses = [
        make_users_response("Ann", "Bo"),
        make_users_response(on=2, status=503),
        make_users_response("Ann", "Bo", on=3),
    ]
    late_responses = [
        make_users_response("Anna", "Bo", on=2, attempt=2),
        make_users_response("Ann", on=0),
        make_users_response(on=3, attempt=2, status=500),
    ]
    assert (
        extend_user_history(make_response_log(spark, *responses), warehouse).count()
        == 2
    )
    for num_late in range(1, len(late_responses) + 1):
        log = make_response_log(spark, *responses, *late_responses[:num_late])
        rebuilt_df = extend_user_history(
            log, Warehouse(spark, tmp_path / str(num_late))
        )
        assert to_multiset(extend_user_history(log, warehouse)) == to_multiset(
            rebuilt_df
        )
    assert to_multiset(rebuilt_df.drop("company")) == to_multiset(
        [(0, day(0), day(2), "Ann"), (0, day(2), None, "Anna"), (1, day(1), None, "Bo")]
    )

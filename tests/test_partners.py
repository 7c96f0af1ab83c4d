"""Compare the partner feed jobs with a reference implementation using Python's JSON parser."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from feedmill.operators.flatten import flatten
from feedmill.queries import partners
from feedmill.sources.tables import table_path
from tests.awkward import MAX_BIGINT, make_df
from tests.compare import to_multiset


@pytest.fixture(params=["sample", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def pages(folder: str, endpoint: str) -> dict[tuple, object]:
    """Map each (run_date, page_no) to its latest attempt's parsed JSON, or None if unusable."""
    responses = (
        pq.read_table(table_path(folder, "partner_responses"))
        .sort_by("attempt")
        .to_pylist()
    )
    latest_attempts = {
        (row["run_date"], row["page_no"]): row
        for row in responses
        if row["endpoint"] == endpoint
    }

    def parse_body(row: dict) -> object:
        try:
            return (
                json.loads(row["body"] or "") if (row["status"] or 400) < 400 else None
            )
        except ValueError:
            return None

    return {page_key: parse_body(row) for page_key, row in latest_attempts.items()}


def as_type(kind: type, value: object, *path: str) -> object:
    for field_name in path:
        value = value.get(field_name) if isinstance(value, dict) else None
    if kind is float and type(value) is int:
        return float(value)
    is_valid = type(value) is kind and (
        kind is not int or -MAX_BIGINT - 1 <= value <= MAX_BIGINT
    )
    return value if is_valid else None


def is_list_of(value: object, *item_types: type) -> bool:
    return isinstance(value, list) and all(
        isinstance(item, item_types) for item in value
    )


def test_tickets_are_unwrapped_from_latest_complete_fetch(spark, folder):
    envelopes = pages(folder, "tickets")
    records_by_page = {
        page_key: as_type(list, envelope, "data")
        for page_key, envelope in envelopes.items()
    }
    failed_dates = {
        run_date
        for (run_date, _), records in records_by_page.items()
        if not is_list_of(records, dict)
    }
    latest_date = max(
        {run_date for run_date, _ in envelopes} - failed_dates, default=None
    )
    fields = [(int, "id"), (int, "requester", "id"), (str, "subject"), (bool, "solved")]
    expected = [
        (*page_key, position)
        + tuple(as_type(kind, ticket, *path) for kind, *path in fields)
        + (as_type(int, envelopes[page_key], "total"),)
        for page_key in envelopes
        if page_key[0] == latest_date
        for position, ticket in enumerate(records_by_page[page_key])
    ]
    assert to_multiset(partners.envelope_feed_refresh(spark, folder)) == to_multiset(
        expected
    )


def test_devices_are_normalized_into_three_related_tables(spark, folder):
    expected = []
    for page_key, devices in pages(folder, "devices").items():
        for position, device in enumerate(devices if is_list_of(devices, dict) else []):
            device_key = (*page_key, position, as_type(int, device, "id"))
            expected.append(
                ("devices", *device_key, as_type(int, device, "user_id"), *[None] * 4)
            )
            for session_no, session in enumerate(
                as_type(list, device, "sessions") or []
            ):
                seconds = as_type(float, session, "seconds")
                session_key = (*device_key, None, session_no)
                expected.append(("sessions", *session_key, seconds, None, None))
                for screen_no, screen in enumerate(
                    as_type(list, session, "screens") or []
                ):
                    expected.append(
                        ("screens", *session_key, None, screen_no, as_type(str, screen))
                    )
    assert to_multiset(partners.nested_feed_to_tables(spark, folder)) == to_multiset(
        expected
    )


def test_loads_scalar_arrays_row_arrays_and_column_oriented_json(spark, folder):
    expected = []
    for page_key, ids in pages(folder, "optouts").items():
        for position, value in enumerate(
            ids if is_list_of(ids, int, float, str, type(None)) else []
        ):
            expected.append(
                (
                    "optouts",
                    *page_key,
                    str(position),
                    as_type(int, value),
                    None,
                    None,
                    None,
                )
            )
    for page_key, rows in pages(folder, "ratings").items():
        for position, row in enumerate(rows if is_list_of(rows, list) else []):
            values = map(as_type, (int, int, float), [*row, None, None, None])
            expected.append(("ratings", *page_key, str(position), *values, None))
    for page_key, columns in pages(folder, "quotas").items():
        if isinstance(columns, dict) and is_list_of(list(columns.values()), dict):
            for row_label in set().union(*columns.values()):
                user_id = as_type(int, columns, "user_id", row_label)
                plan = as_type(str, columns, "plan", row_label)
                expected.append(
                    ("quotas", *page_key, row_label, user_id, None, None, plan)
                )
    assert to_multiset(partners.json_shapes_to_table(spark, folder)) == to_multiset(
        expected
    )


def test_flatten_concatenates_nested_field_names_and_keeps_null_elements(spark):
    schema = "id int, site struct<geo: struct<lat: int>, tags: array<string>>"
    df = make_df(
        spark, schema, [(1, {"geo": {"lat": 5}, "tags": ["a", None]}), (2, None)]
    )
    assert [row.asDict() for row in flatten(df, ["id"]).collect()] == [
        {"id": 1, "site_geo_lat": 5},
        {"id": 2, "site_geo_lat": None},
    ]
    tags_df = flatten(df, ["id"], {"site.tags": "tag"})
    assert (tags_df.columns, tags_df.collect()) == (
        ["id", "tag_no", "tag"],
        [(1, 0, "a"), (1, 1, None)],
    )

"""Tests for JSON parsing and schema inference. The malformed pages are synthetic test data."""

from __future__ import annotations

import json
import random
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedmill.queries.refreshes import inferred_schema_ingest
from feedmill.queries.shared_sql import RESPONSES_CTE, explode_fields_sql
from feedmill.session import case_sensitive
from feedmill.sources.fetches import summarize_fetches
from feedmill.sources.json_forms import (
    COLUMNS,
    EITHER,
    RECORDS,
    JsonLayout,
    with_raw_records,
)
from feedmill.sources.json_inference import (
    InferenceOptions,
    infer_schema,
    profile_fields,
)
from feedmill.sources.json_pages import (
    PageError,
    ParsedLog,
    parse_pages,
    read_records,
    rejected_pages,
)
from tests.awkward import MAX_BIGINT, make_response, make_response_log
from tests.compare import to_multiset, sql_rows


def pages(spark, *bodies):
    return make_response_log(
        spark, *(make_response(body, page=n) for n, body in enumerate(bodies))
    )


def records(log, schema, *args, **kwargs):
    rows = (
        read_records(log, schema, *args, **kwargs)
        .orderBy("page_no", "position")
        .collect()
    )
    return [row.record for row in rows]


def read_inferred_records(log, layout=RECORDS, **inference_options):
    parsed = ParsedLog.of(log, form=layout).stored()
    schema = infer_schema(parsed.records(), InferenceOptions(**inference_options))
    return (
        parsed.inferred_records(schema)
        .orderBy("page_no", "position")
        .select("record.*")
    )


def profile_log_fields(log):
    return profile_fields(ParsedLog.of(log).records())


def test_only_well_formed_arrays_of_objects_are_valid_pages(spark):
    valid_bodies = [
        "[]",
        " [ ]\n",
        "[{}]",
        '[{"a": {"b": 1, "b": 2}}]',
        '[{"a": "\\u00e9\\ud83d\\ude00"}]',
    ]
    invalid_bodies = [
        *(
            None,
            "",
            " ",
            "null",
            '""',
            "7",
            "{}",
            '{"id": 1}',
            "<html>",
            "[",
            '[{"id": 1},',
        ),
        *("[1]", "[null]", '[""]', '["{}"]', "[[]]", "[{}, 1]", "[{}, null]", "[[{}]]"),
        *("[{}] x", "[{}][{}]", "[{}],[{}]", "[{}]]", '[{}]],"end":0}', '[{}]],"x":[1'),
        *("[{}]}}", '[{}],"x":[]', '[{}]},"x":{"y":1', '[]},"page":{"x":[]'),
        *(
            "[{},]",
            "[{'id': 1}]",
            "[{id: 1}]",
            '[{"a": NaN}]',
            '[{"a": 01}]',
            '[{"a": +1}]',
        ),
        *('[{"a": "\t"}]', '[{"a": "\\q"}]', '[{"a": [1}]', "[{}] // note", "\ufeff[]"),
    ]
    log = pages(spark, *valid_bodies, *invalid_bodies)
    expected = [(len(valid_bodies) + n, "bad_json") for n in range(len(invalid_bodies))]
    assert to_multiset(rejected_pages(log).select("page_no", "problem")) == to_multiset(
        expected
    )
    assert records(log, "a string") == [(None,), (None,), ("é\U0001f600",)]
    assert [(row.field, row.present) for row in profile_log_fields(log).collect()] == [
        ("a", 2)
    ]


def test_fuzzed_page_validation_matches_stdlib_parser(spark):
    def is_valid(body):
        try:
            parsed = json.loads(body)
        except ValueError:
            return False
        return isinstance(parsed, list) and all(
            isinstance(item, dict) for item in parsed
        )

    def make_fuzzed_body(rng):
        body = list('[{"a": [1.5, {"b": null}], "c": "x\\u00e9"}, {}, {"a": true}]')
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(body) + 1)
            body[offset : offset + rng.randrange(3)] = rng.choice(
                [*'[]{},:"\\ 0-.e\t\0', "", "null"]
            )
        return "".join(body)

    bodies = [make_fuzzed_body(random.Random(seed)) for seed in range(3000)]
    for fields in ((), ["a"], None):
        valid_df = (
            parse_pages(pages(spark, *bodies), fields)
            .filter("problem IS NULL")
            .select("body")
        )
        assert to_multiset(valid_df) == to_multiset(
            [(body,) for body in bodies if is_valid(body)]
        )


def test_numbers_parse_to_nearest_double(spark):
    rng = random.Random(0)
    digits = [str(rng.randrange(10 ** rng.randrange(1, 24))) for _ in range(4000)]
    numbers = [
        f"{integer_part}.{fraction}"
        for integer_part, fraction in zip(digits, reversed(digits))
    ]
    body = "[" + ",".join(f'{{"x": {number}}}' for number in numbers) + "]"
    assert records(pages(spark, body), "x double") == [
        (float(number),) for number in numbers
    ]


def test_type_mismatches_parse_as_null(spark):
    values = [
        "12",
        '"12"',
        "12.0",
        "12.5",
        "1e2",
        "true",
        '"true"',
        "null",
        "[1]",
        '{"v": 1}',
    ]
    values += [
        str(MAX_BIGINT),
        str(MAX_BIGINT + 1),
        str(-MAX_BIGINT - 1),
        '""',
        '"NaN"',
    ]
    body = ",".join(f'{{"i": {v}, "d": {v}, "b": {v}, "s": {v}}}' for v in values)
    null_row = (None, None, None, None)
    assert records(
        pages(spark, f"[{body}]"), "i bigint, d double, b boolean, s string"
    ) == [
        (12, 12.0, None, None),
        (None, None, None, "12"),
        (None, 12.0, None, None),
        (None, 12.5, None, None),
        (None, 100.0, None, None),
        (None, None, True, None),
        (None, None, None, "true"),
        *[null_row] * 3,
        (MAX_BIGINT, float(MAX_BIGINT), None, None),
        (None, float(MAX_BIGINT), None, None),
        (-MAX_BIGINT - 1, -float(MAX_BIGINT), None, None),
        (None, None, None, ""),
        (None, None, None, "NaN"),
    ]


def test_nested_values_are_type_checked_individually(spark):
    body = [
        {
            "at": {"city": "Ur", "zip": 7},
            "tags": ["a", 1, None],
            "n": {"x": 1, "y": "2"},
        },
        {"at": '{"city": "Ur"}', "tags": "a", "n": []},
        {"at": {}, "AT": {"city": "Ur"}, "tags": []},
    ]
    schema = (
        "at struct<city: string, zip: string>, tags array<string>, n map<string, int>"
    )
    assert records(pages(spark, body), schema) == [
        (("Ur", None), ["a", None, None], {"x": 1, "y": None}),
        (None, None, None),
        ((None, None), [], None),
    ]


def test_dates_and_timestamps_are_parsed_from_strings(spark):
    body = [
        {"on": "2024-07-01", "at": "2024-07-01T02:03:04.000005Z"},
        {"on": 7, "at": "soon"},
    ]
    assert records(pages(spark, body), "`on` date, at timestamp_ntz") == [
        (date(2024, 7, 1), datetime(2024, 7, 1, 2, 3, 4, 5)),
        (None, None),
    ]


def test_duplicate_json_keys_use_last_value(spark):
    log = pages(
        spark, '[{"a": "x", "b": {"c": 1, "c": 2}, "a": 1}, {"a": 5, "a": null}]'
    )
    assert records(log, "a bigint, b struct<c: bigint>") == [(1, (2,)), (None, None)]
    profile_df = profile_log_fields(log).select(
        "field", "column_no", "data_type", "present", "filled"
    )
    assert to_multiset(profile_df) == to_multiset(
        [("a", 0, "bigint", 2, 1), ("b", 1, "struct", 1, 1)]
    )
    assert summarize_fetches(log, filled=["a"]).first().filled == {"a": 1}
    assert records(pages(spark, '[{"a": 1, "a": "x"}]'), "a bigint") == [(None,)]


def test_responses_are_deduplicated_to_latest_attempt(spark):
    retry_response = make_response([{"id": 2}], attempt=2)
    log = make_response_log(
        spark,
        retry_response,
        make_response([{"id": 1}]),
        retry_response,
        make_response([{"id": 3}], page=2),
        make_response([{"id": 4}], page=2, attempt=2, status=500),
    )
    assert records(log, "id bigint") == [(2,)]


def test_rejected_pages_are_reported_or_raise_in_strict_mode(spark, warehouse, caplog):
    log = pages(spark, [{"id": 1}], "[{")
    ParsedLog.of(log).report_rejected(warehouse)
    assert [row.page_no for row in warehouse.read("rejected_pages").collect()] == [1]
    assert "1 rejected pages" in caplog.text
    with pytest.raises(
        PageError, match=r"bad_json on page 1 of todos, 2024-07-01.*page=1"
    ):
        read_records(log, "id bigint", strict=True)
    assert records(log.filter("page_no = 0"), "id bigint", strict=True) == [(1,)]


def test_parses_column_oriented_pages(spark):
    log = pages(
        spark,
        {"b": ["x", None, 3], "a": [1, None, "2"]},
        {"other": [0]},
        '{"a": 1, "a": [9]}',
        {},
        {"a": [], "b": []},
        {"a": [1, 2], "b": ["x"]},
        {"a": [1], "other": []},
        {"a": [1], "b": None},
        {"a": "[1]"},
        [{"a": [1]}],
    )
    null_row = (None, None)
    expected = [(1, "x"), null_row, null_row, null_row, (9, None)]
    assert records(log, "a bigint, b string", COLUMNS) == expected
    rejected = rejected_pages(log, COLUMNS).orderBy("page_no").collect()
    assert [row.problem for row in rejected] == ["unequal_lengths"] * 2 + [
        "bad_json"
    ] * 3
    assert read_inferred_records(log, COLUMNS).columns == ["b", "a", "other"]
    with pytest.raises(PageError, match="unequal_lengths on page 5"):
        read_records(log, "a bigint", COLUMNS, strict=True)


def test_inference_orders_columns_by_first_appearance_and_widens_types(spark):
    log = pages(
        spark,
        [
            {"z": 1, "n": 1, "geo": {"lat": 1, "OBJECT<": None}},
            {"z": "007", "void": None},
        ],
        [
            {
                "n": 2.5,
                "a.b": [1, 2.5],
                "geo": {"lat": 0.5},
                "z": {"k": True},
                "empty": {},
            }
        ],
    )
    df = read_inferred_records(log)
    assert df.dtypes == [
        ("z", "string"),
        ("n", "double"),
        ("geo", "struct<OBJECT<:string,lat:double>"),
        ("void", "string"),
        ("a.b", "array<double>"),
        ("empty", "string"),
    ]
    assert df.collect() == [
        ("1", 1.0, (None, 1.0), None, None, None),
        ("007", None, None, None, None, None),
        ('{"k":true}', 2.5, (None, 0.5), None, [1.0, 2.5], "{}"),
    ]


def test_inference_raises_when_field_count_exceeds_max_columns(spark):
    log = pages(spark, [{"a": 1, "b": {"c": 1, "d": 1}}])
    assert read_inferred_records(log, max_columns=4).collect() == [(1, (1, 1))]
    for limit in (1, 3):
        with pytest.raises(ValueError, match=f"more than {limit} fields"):
            read_inferred_records(log, max_columns=limit)


def test_object_is_inferred_as_struct_across_all_null_patterns(spark):
    names = [f"f{bit:02}" for bit in range(12)]
    payload = [
        {
            "address": {
                name: "x" if bitmask >> bit & 1 else None
                for bit, name in enumerate(names)
            }
        }
        for bitmask in range(4096)
    ]
    assert [
        row.asDict(True)
        for row in read_inferred_records(pages(spark, payload)).collect()
    ] == payload


def test_objects_with_dynamic_keys_can_be_kept_as_json_strings(spark):
    payload = [
        {"votes": {f"user{n}": n}, "at": [{"x": n, "by": {str(n): 1}}]}
        for n in range(1200)
    ]
    df = read_inferred_records(pages(spark, payload), keep_whole=("votes", "at.by"))
    assert df.dtypes == [
        ("votes", "string"),
        ("at", "array<struct<by:string,x:bigint>>"),
    ]
    assert [json.loads(row.votes) for row in df.collect()] == [
        record["votes"] for record in payload
    ]


def test_integers_mixed_with_floats_keep_precision_at_any_depth(spark):
    large_int = 2**53 + 1
    payload = [
        {"id": n, "at": {"ids": [{"id": n}]}, "both": [large_int, 1e2]}
        for n in (large_int, 12.5)
    ]
    df = read_inferred_records(pages(spark, payload), keep_mixed=True)
    json_rows = df.select(F.to_json(F.struct("*"))).collect()
    assert [json.loads(text) for (text,) in json_rows] == payload
    assert (
        profile_log_fields(pages(spark, payload))
        .filter("field = 'id'")
        .first()
        .data_type
        == "double"
    )


def test_unnamed_rows_are_read_by_position_or_label(spark):
    def load(shape, *bodies):
        log = pages(spark, *bodies)
        layout = JsonLayout(shape)
        df = read_inferred_records(log, layout)
        return df.columns, df.collect(), rejected_pages(log, layout).count()

    assert load("scalars", [7, None], [], [1, []], [{}], {}) == (
        ["0"],
        [(7,), (None,)],
        3,
    )
    assert load("arrays", [[1, "a"], [], [2]], [[1], None], [[1], ""], [{}]) == (
        ["0", "1"],
        [(1, "a"), (None, None), (2, None)],
        3,
    )
    labelled_body = (
        '{"a": 0, "a": {"10": 1, "9": 0, "9": 2}, "b": {"x": "y", "10": null}}'
    )
    assert load("objects", labelled_body, {}, {"a": {}, "b": None}, {"a": [1]}, []) == (
        ["row_label", "a", "b"],
        [("9", 2, None), ("x", None, "y"), ("10", 1, None)],
        3,
    )


def test_records_are_extracted_from_response_envelope(spark):
    duplicate_keys_body = '{"n": 1, "page": {"items": 0, "items": [{"id": 1, "n": 7}, {"id": 2}]}, "n": 5}'
    log = pages(
        spark,
        duplicate_keys_body,
        {"page": {"items": [{"n": 7}]}},
        {"page": {}},
        [{"id": 3}],
    )
    layout = JsonLayout(records_path=("page", "items"), envelope=(("n", ("n",)),))
    expected = [(1, 5), (2, 5), (None, None)]
    assert (
        records(log, "id int, n int", layout)
        == read_inferred_records(log, layout).collect()
        == expected
    )
    assert sorted(row.page_no for row in rejected_pages(log, layout).collect()) == [
        2,
        3,
    ]
    assert records(log, "id int") == records(log, "id int", EITHER) == [(3,)]


def test_raw_records_are_extracted_verbatim_from_large_page(spark):
    raw_records = [
        '{"a": 1e400 , "b": {"c": [{}, {"}": "\\"{"}]}}',
        "{\n}",
        '{"z": "\\\\"}',
    ] * 10_000
    raw_records.append(json.dumps({"long": '"' * 200_000}))
    extracted_df = with_raw_records(
        pages(spark, f" [ {' , '.join(raw_records)} ] "), F.lit(True)
    )
    assert extracted_df.first().texts == raw_records


FIELD_NAMES = st.sampled_from(["a", "A", "b c", "d.e", "`", "é", "", "*"])
NUMBERS = st.integers(-MAX_BIGINT - 1, MAX_BIGINT) | st.just(0.25)
SCALARS = st.none() | st.booleans() | NUMBERS | st.text(max_size=4)
VALUES = st.recursive(
    SCALARS,
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(FIELD_NAMES, inner),
    max_leaves=5,
)


def without_nulls(value):
    """Recursively drop null fields, since a table cannot distinguish them from missing fields."""
    if isinstance(value, dict):
        return {
            name: without_nulls(item)
            for name, item in value.items()
            if item is not None
        }
    return [without_nulls(item) for item in value] if isinstance(value, list) else value


@given(
    st.lists(st.dictionaries(FIELD_NAMES, VALUES, min_size=1), min_size=2, max_size=4)
)
def test_arbitrary_records_round_trip_with_inferred_schema(spark, warehouse, payload):
    log = pages(spark, payload)
    with case_sensitive(spark):
        parsed = ParsedLog.of(log).stored()
        schema = infer_schema(parsed.records(), InferenceOptions(keep_mixed=True))
        warehouse.replace("feed", parsed.inferred_records(schema))
        json_rows = (
            warehouse.read("feed")
            .orderBy("position")
            .select(F.to_json("record"))
            .collect()
        )
    assert [without_nulls(json.loads(text)) for (text,) in json_rows] == without_nulls(
        payload
    )


def test_inferred_ingest_preserves_all_fields_of_latest_fetches(spark, folder):
    ingested_df = inferred_schema_ingest(spark, folder).filter(
        "table_name <> 'raw_revenue'"
    )
    expected_sql = f"""
        WITH {RESPONSES_CTE}
        SELECT 'raw_' || endpoint, run_date, field, num_records, count(kind)
        FROM ({explode_fields_sql("loaded")}) JOIN (
            FROM fetches WHERE succeeded
            QUALIFY run_date = max(run_date) OVER (PARTITION BY endpoint)
        ) USING (endpoint, run_date) GROUP BY ALL"""
    columns_df = ingested_df.select(
        "table_name", "run_date", "column_name", "num_records", "filled"
    )
    assert to_multiset(columns_df) == to_multiset(sql_rows(folder, expected_sql))

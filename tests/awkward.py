"""Small tables of edge-case test data. All names, addresses and malformed pages are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedmill.session import as_schema, create_local_df
from feedmill.sources.tables import SCHEMAS, table_path

MAX_BIGINT = 2**63 - 1
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded ",
    "\tTab\u00a0",
    'say "hi", twice',
    '"',
    "back\\",
    "one\ntwo",
    "one\r\ntwo",
    "\rreturn\r",
    "NULL",
    "007",
    "#note",
    "Z",
    "e\u0301",
    "\uffee",
    "\U0001f600",
    '{"name": "x"}',
]


def day(number: int) -> date:
    return date(2024, 7, 1) + timedelta(number - 1)


def make_response(
    body: object,
    *,
    endpoint: str = "todos",
    on: int = 1,
    page: int = 1,
    attempt: int = 1,
    status: int | None = 200,
) -> dict:
    """Build a response log row. The body is serialized to JSON unless it is a string or None."""
    return {
        "page_no": page,
        "endpoint": endpoint,
        "run_date": day(on),
        "attempt": attempt,
        "url": f"https://service.example/{endpoint}?page={page}",
        "fetched_at": datetime(2024, 7, 1, 2) + timedelta(on - 1, seconds=60 - attempt),
        "status": status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def make_df(
    spark: SparkSession, schema: str, rows: Sequence[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. ``schema`` is DDL or a known table name."""
    struct_type = as_schema(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return create_local_df(spark, records, struct_type)


def make_response_log(spark: SparkSession, *responses: dict) -> DataFrame:
    return make_df(spark, "api_responses", responses)


def write_tables(
    spark: SparkSession, folder: Path, tables: Mapping[str, Sequence]
) -> str:
    """Write all known tables to ``folder``. Those missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_df(spark, name, tables.get(name, ())).toArrow(),
            table_path(folder, name),
        )
    return str(folder)


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate tables with few keys and many nulls, ties, duplicates, bad pages and bad values."""
    rng = random.Random(seed)
    pick = rng.choice
    ids = [None, -1, 0, 7, 7, 7, MAX_BIGINT, *range(1, 14)]
    day_end = datetime(2024, 5, 28, 23, 59, 59, 999_999)
    timestamps = [None, *(day_end + timedelta(n) for n in (0, 1, 5, 9))]
    flags = [None, True, False]
    emails = [
        None,
        "",
        " ",
        "a@x.example",
        " A@X.example ",
        "Ä@x.example",
        "ä@x.example",
        "12",
    ]
    phones = [None, "", "-", "1-2", "+12", "012", "١٢", *[None] * 12]
    periods = [None, *(date(2024, 1, 29) + timedelta(n) for n in (0, 1, 2, 5, 6, 40))]
    amounts = [None, *map(Decimal, ("0", "0.01", "100", "105", "-100", "5", "-5"))]

    def make_booking_time(period: date | None) -> datetime | None:
        report_cutoff = datetime.combine(
            period or day(1), datetime.min.time()
        ) + timedelta(hours=28)
        return pick([None, report_cutoff, report_cutoff - timedelta(microseconds=1)])

    row_factories = {
        "app_users": lambda: (
            pick(ids[:-3]),
            pick(EDGE_CASE_STRINGS),
            pick([*emails, *[None] * 12]),
            pick(phones),
            pick(
                [
                    None,
                    {
                        "city": pick(EDGE_CASE_STRINGS),
                        "zipcode": "007",
                        "geo": {"lat": 0.0, "lng": None},
                    },
                ]
            ),
            pick(
                [
                    None,
                    {
                        "name": pick(EDGE_CASE_STRINGS[:5] + ["Acme", " Acme", "acme"]),
                        "motto": None,
                    },
                ]
            ),
            pick(timestamps),
        ),
        "todos": lambda: (
            pick(ids),
            pick(ids),
            pick(EDGE_CASE_STRINGS),
            pick(flags),
            pick(timestamps),
        ),
        "legacy_todos": lambda: (
            pick([None, "0000007", "7", "T-7"]),
            pick(EDGE_CASE_STRINGS),
            pick([None, 0, 1]),
            pick([None, 7.0, 0.5]),
            pick([None, "low"]),
        ),
        "posts": lambda: (
            pick(ids),
            pick(ids),
            pick(EDGE_CASE_STRINGS),
            pick(
                [None, [], [None], [pick(EDGE_CASE_STRINGS), pick(EDGE_CASE_STRINGS)]]
            ),
            pick(timestamps),
        ),
        "post_comments": lambda: (
            pick(ids),
            pick(ids[:12]),
            pick(ids),
            pick(EDGE_CASE_STRINGS),
            pick(timestamps),
        ),
        "albums": lambda: (
            pick(ids),
            pick(ids[:8]),
            pick(EDGE_CASE_STRINGS),
            pick(timestamps),
        ),
        "photos": lambda: (
            pick(ids[:15]),
            pick(EDGE_CASE_STRINGS),
            pick([None, -1, 0, 5, 2**40]),
            pick(timestamps),
        ),
        "revenue": lambda: (
            (period := pick(periods)),
            pick(amounts),
            pick(ids),
            pick([None, "web", "Web", "web "]),
            make_booking_time(period),
        ),
    }
    tables = {"api_responses": _make_edge_case_responses(rng, ids)}
    for name, make_row in row_factories.items():
        rows = [make_row() for _ in range(50)]
        tables[name] = [*rows, *rows[:8], *[rows[9]] * 20, (None,) * len(rows[0])]
        rng.shuffle(tables[name])
    return tables


def _make_edge_case_responses(rng: random.Random, ids: list) -> list[dict]:
    pick = rng.choice
    mistyped_values = [
        "12",
        12.5,
        12.0,
        1e30,
        True,
        1,
        MAX_BIGINT + 1,
        [],
        [1],
        {"name": 1},
        None,
    ]
    field_values = {
        "id": [*ids, 20, 21],
        "user_id": [*ids, 30],
        "post_id": ids,
        "album_id": ids,
        "completed": [True, False],
        "size_kb": [0, 5, -1],
        "name": ["Ann", "Ann", " Ann ", "ann"],
        "company": [
            {"name": "Acme"},
            {"name": "Acme "},
            {"name": "Acme"},
            {"name": ""},
            {},
        ],
        "address": [
            {"city": "7", "zipcode": 7, "geo": {"lat": 1, "lng": "2"}},
            {"geo": "far"},
        ],
    }
    endpoint_fields = {
        "todos": ["id", "user_id", "title", "completed", "updated_at"],
        "comments": ["id", "user_id", "post_id", "body"],
        "albums": ["id", "user_id", "title"],
        "photos": ["album_id", "url", "size_kb"],
        "users": ["id", "name", "email", "address", "company"],
        "posts": ["id", "user_id", "body"],
    }
    revenue_fields = ["amount", "user_id", "channel"]
    malformed_bodies = [None, "", "[", '[{"id": 1}', "[{}] x", "<html>"]
    malformed_bodies += ["{}", "[1]", "[null]", "[[]]", '["{}"]']

    def make_record(endpoint: str, on: int) -> dict:
        names = [name for name in endpoint_fields[endpoint] if rng.random() > 0.05]
        if on == 3:
            names = ["userId" if name == "user_id" else name for name in names]
        if rng.random() < 0.1:
            names.append(pick(["Title", "a.b `c`", "position"]))
        rng.shuffle(names)
        return {
            n: pick(
                mistyped_values
                if rng.random() < 0.1
                else field_values.get(n, EDGE_CASE_STRINGS)
            )
            for n in names
        }

    def make_body(endpoint: str, on: int) -> str:
        size = 0 if on == 4 else pick([0, 3, 6, 9])
        payload = (
            {
                n: [pick([*mistyped_values, "web"]) for _ in range(size)]
                for n in revenue_fields
            }
            if endpoint == "revenue"
            else [make_record(endpoint, on) for _ in range(size)]
        )
        return json.dumps(
            payload, indent=pick([None, 1]), ensure_ascii=pick([True, False])
        )

    responses = [
        make_response({"period": ["a"], "amount": []}, endpoint="revenue", page=9)
    ]
    for endpoint in [*endpoint_fields, "revenue"]:
        for on in (1, 2, 3, 4, 6, 7):
            for page in (0, 1, MAX_BIGINT):
                page_key = {"endpoint": endpoint, "on": on, "page": page}
                valid = {
                    "body": make_body(endpoint, on),
                    "status": pick([200, 203, 399]),
                }
                invalid = pick(
                    [
                        {"body": pick(malformed_bodies)},
                        {**valid, "status": pick([None, 400, 503])},
                    ]
                )
                last_attempt_fails = (
                    page == 1 and on in (1, 2, 7) and rng.random() < 0.4
                )
                attempts = (
                    [valid, invalid]
                    if last_attempt_fails
                    else pick([[valid], [invalid, valid]])
                )
                responses += [
                    make_response(**kwargs, **page_key, attempt=2 * n + 1)
                    for n, kwargs in enumerate(attempts)
                ]
    responses += rng.sample(responses, 20)
    rng.shuffle(responses)
    return responses

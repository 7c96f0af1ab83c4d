from __future__ import annotations

import pytest

from feedmill import configs
from feedmill.plans.config import (
    ConfigError,
    load_config,
    parse_config,
    scheduled_tables,
    select_tables,
)
from feedmill.sources.json_forms import JsonLayout
from feedmill.sources.landing import StopCondition

FETCH_CONFIG = {"type": "api_fetch", "url": "https://service.example/v1/todos/"}


@pytest.mark.parametrize(
    ("assets", "complaint"),
    [
        ({"a": {"type": "magic"}}, "'magic' is not a type"),
        ({"a": {"depends_on": ["nowhere"]}}, "'nowhere' is not an earlier table"),
        (
            {"a": {"depends_on": ["b"]}, "b": FETCH_CONFIG},
            "'b' is not an earlier table",
        ),
        ({"a": {"depends_on": ["a"]}}, "'a' is not an earlier table"),
        ({"a": {"depend_on": ["stored"]}}, "'depend_on' is not a key"),
        ({"a": {"depends_on": [1]}}, "expected a list of names"),
        ({"a": {"type": "api_fetch"}}, "needs a url"),
        ({"a": {**FETCH_CONFIG, "form": "rows"}}, "'rows' is not a form"),
        (
            {"a": {**FETCH_CONFIG, "envelope_fields": ["total"]}},
            "only a feed with a records_path",
        ),
        ({"a": {**FETCH_CONFIG, "end": {"code": 404}}}, "'code' is not a key"),
        (
            {"a": {**FETCH_CONFIG, "max_pages": 0}},
            "max_pages must be a positive number",
        ),
        ({"a": {"sql_file": "missing.sql"}}, "missing.sql"),
        (
            {"a": {"type": "album_stats", "depends_on": ["stored"]}},
            "don't fit album_stats",
        ),
        (
            {"a": {"type": "source_summary", "depends_on": "stored", "args": {"x": 1}}},
            "'x'",
        ),
        ({"a": {"checks": [{"check": "vibes"}]}}, "'check' must be one of"),
        ({"a": "text"}, "expected a mapping"),
        ({"../a": {}}, "not a table name"),
        ({"stored": {}}, "also listed as a source"),
    ],
)
def test_rejects_invalid_table_configs(assets, complaint):
    with pytest.raises(ConfigError, match=complaint):
        parse_config({"sources": ["stored"], "assets": assets}, "job")


def test_defaults(tmp_path):
    path = tmp_path / "nightly.yaml"
    path.write_text(
        "assets:\n"
        "  raw: {type: api_fetch, url: 'https://service.example/v1/todos/?all=1'}\n"
        "  twice: {depends_on: [raw, raw]}\n"
        "  bare:\n"
    )
    raw_table, duplicate_input_table, default_table = load_config(path).tables
    assert (raw_table.group, raw_table.feed.endpoint, raw_table.feed.paged) == (
        "nightly",
        "todos",
        False,
    )
    assert duplicate_input_table.is_stack and duplicate_input_table.inputs == ("raw",)
    assert default_table.is_stack and default_table.description
    assert load_config(path, group="other").tables[0].group == "other"


def test_selection_matches_exact_names_and_preserves_build_order():
    raw_config = {
        "assets": {"raw": FETCH_CONFIG, "raw_copy": {"depends_on": "raw"}},
        "schedules": [
            {"name": "all", "cron": "0 2 * * *"},
            {"name": "one", "asset_selection": "raw_copy"},
        ],
    }
    jobs = [
        parse_config(raw_config, "job"),
        parse_config({"assets": {"other": {}}}, "second"),
    ]

    def select_names(selection):
        return [table.name for table in select_tables(jobs, selection)]

    assert select_names("*") == select_names(["*"]) == ["raw", "raw_copy", "other"]
    assert (
        select_names(["raw_copy", "raw"])
        == select_names(scheduled_tables(jobs, "all"))
        == ["raw", "raw_copy"]
    )
    assert select_names(scheduled_tables(jobs, "one")) == ["raw_copy"]
    with pytest.raises(ConfigError, match="'copy' is not a declared table"):
        select_names("copy")
    with pytest.raises(ConfigError, match="'never' is not a schedule"):
        scheduled_tables(jobs, "never")


def test_rejects_conflicting_or_out_of_order_jobs():
    upstream_job = parse_config({"assets": {"raw": FETCH_CONFIG}}, "owner")
    downstream_job = parse_config(
        {"sources": ["raw"], "assets": {"copy": {"depends_on": "raw"}}}, "reader"
    )
    conflicting_feed = {**FETCH_CONFIG, "url": "https://other.example/todos"}
    conflicting_job = parse_config({"assets": {"b": conflicting_feed}}, "rival")
    for jobs, expected_error in [
        ([upstream_job, upstream_job], "two configs"),
        ([downstream_job, upstream_job], "must come before"),
        ([upstream_job, conflicting_job], "'endpoint' name of its own"),
    ]:
        with pytest.raises(ConfigError, match=expected_error):
            select_tables(jobs)


def test_all_bundled_job_configs_load():
    config_names = [
        path.stem
        for path in configs.CONFIG_DIR.glob("*.yaml")
        if path.stem != "output_checks"
    ]
    assert all(config.tables for config in configs.load_bundled_configs(*config_names))


def test_parses_feed_stop_condition_limits_and_envelope():
    settings = {
        "end": {"status": 404},
        "max_pages": 9,
        "max_columns": 7,
        "records_path": "data.data",
        "envelope_fields": {"listed": "meta.total"},
    }
    (table,) = parse_config(
        {"assets": {"a": {**FETCH_CONFIG, **settings}}}, "job"
    ).tables
    assert (table.feed.end, table.feed.max_pages) == (StopCondition(status=404), 9)
    assert table.feed.form == JsonLayout(
        "records", ("data", "data"), (("listed", ("meta", "total")),)
    )
    assert table.inference.max_columns == 7

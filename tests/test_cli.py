from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from feedmill.cli import main
from feedmill.configs import CONFIG_DIR
from feedmill.sources.tables import table_path


@pytest.fixture
def feedmill(warehouse, capsys):
    def run(command, *args):
        exit_code = main([command, *map(str, args), "--output", warehouse.root])
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    return run


def test_refresh_show_and_expire(feedmill, sample):
    job_args = [CONFIG_DIR / "activity_typed.yaml", "--sources", sample]
    exit_code, output = feedmill(
        "refresh", *job_args, "--latest", "--schedule", "nightly_activity"
    )
    assert exit_code == 0 and output.count(": refreshed") == 4
    assert feedmill("expired") == (0, "")

    exit_code, output = feedmill("refresh", *job_args, "--select", "final_analytics")
    assert exit_code == 0 and output.count(": refreshed") == 1
    expired_paths = feedmill("expired")[1].splitlines()
    assert len(expired_paths) == 2 and all(
        "final_analytics" in p and Path(p).exists() for p in expired_paths
    )
    exit_code, output = feedmill("verify")
    assert exit_code == 0 and output.count(": same") == 4
    assert "merged_data" in feedmill("show")[1].split()
    assert feedmill("show", "merged_data")[1].startswith("|  | id | user_id | title |")


def test_exit_codes_distinguish_table_failures_from_usage_errors(feedmill, sample):
    job_args = [CONFIG_DIR / "activity.yaml", "--sources", sample]
    exit_code, output = feedmill(
        "refresh", *job_args, "--logged", "--run-date", "1999-01-01"
    )
    assert exit_code == 1 and "raw_todos: failed, no response" in output
    exit_code, output = feedmill("refresh", *job_args, "--select", "raw")
    assert exit_code == 2 and "'raw' is not a declared table" in output
    exit_code, output = feedmill("refresh", CONFIG_DIR / "marts.yaml")
    assert exit_code == 2 and "has never been stored" in output


def test_dry_run_prints_schema_without_writing(feedmill, warehouse, sample):
    job_args = [CONFIG_DIR / "revenue_alert.yaml", "--sources", sample]
    exit_code, output = feedmill("refresh", *job_args, "--dry-run")
    assert (
        exit_code == 0
        and "daily_revenue struct<period:date,total:decimal(28,2)>" in output
    )
    assert not Path(warehouse.root).exists()


def test_fetch_logs_and_reports_unreachable_feed(feedmill, warehouse, tmp_path):
    # The URL is fake, and its unsupported scheme is rejected before any connection is opened.
    config_path = tmp_path / "job.yaml"
    config_path.write_text(
        "assets: {raw: {type: api_fetch, url: 'nowhere://service.example/todos'}}"
    )
    assert feedmill("fetch", config_path) == (
        1,
        "todos: 1 pages, 1 refused, 0 unreadable\n",
    )
    assert sorted(row.attempt for row in warehouse.read("api_responses").collect()) == [
        1,
        2,
        3,
    ]


def test_check_prints_summary(feedmill, sample):
    exit_code, output = feedmill(
        "check", CONFIG_DIR / "output_checks.yaml", "--sources", sample
    )
    assert exit_code == 1 and "FAILED: 2 of 10 checks need attention." in output
    assert "but it lacks due_date." in output
    assert feedmill("check", CONFIG_DIR / "marts.yaml")[0] == 2


def test_stream_processes_available_files(feedmill, warehouse, awkward, tmp_path):
    (tmp_path / "todos").mkdir()
    shutil.copy(table_path(awkward, "todos"), tmp_path / "todos")
    assert feedmill("stream", "latest_todos", tmp_path)[0] == 0
    assert not warehouse.read("live_latest_todos").isEmpty()


def test_incremental_loads(feedmill, warehouse, awkward):
    def load(*args):
        return feedmill(*args, "--sources", awkward)

    assert (
        "keys merged" in load("merge", "todos", "todos", "--run-date", "2024-07-06")[1]
    )
    photo_args = [
        "photos",
        "pictures",
        "--schema",
        "album_id bigint",
        "--key",
        "album_id",
    ]
    assert " in quarantine" in load("quarantine", *photo_args)[1]
    assert load("gate", "albums", "--max-increase", 1)[1].startswith(
        "albums, 2024-07-07: "
    )
    assert load("history")[0] == 0
    assert {"todos", "pictures", "raw_albums", "user_history"} <= set(
        warehouse.table_names()
    )


def test_crontab_lines(feedmill):
    _, output = feedmill("crontab", CONFIG_DIR / "marts.yaml")
    assert output.startswith("0 4 * * * feedmill refresh ")
    assert output.endswith(" --schedule nightly_marts\n")

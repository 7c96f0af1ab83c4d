from __future__ import annotations

import csv
import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedmill.plans.config import ConfigError, parse_config
from feedmill.plans.manifest import RefreshError, read_manifests, run_folder
from feedmill.plans.operations import OPERATIONS
from feedmill.plans.refresh import Refresh
from feedmill.session import case_sensitive, is_case_sensitive
from feedmill.sources.csv_files import read_csv
from feedmill.storage.files import HadoopFileSystem
from feedmill.storage.warehouse import TableNotFoundError, Warehouse
from tests.awkward import (
    EDGE_CASE_STRINGS,
    day,
    make_df,
    make_response,
    make_response_log,
)
from tests.compare import to_multiset


def make_fetch_config(endpoint, **settings):
    return {
        "type": "api_fetch",
        "url": f"https://service.example/{endpoint}",
        **settings,
    }


FEEDS = parse_config(
    {
        "assets": {
            "todos": make_fetch_config("todos", schema="id bigint"),
            "notes": make_fetch_config("notes", schema="text string"),
            "merged": {
                "depends_on": ["todos", "notes"],
                "description": "Both",
                "preview_order": "id",
            },
        }
    },
    "feeds",
)
MARTS = parse_config(
    {
        "sources": ["todos", "notes"],
        "assets": {"mart": {"depends_on": ["todos", "notes"]}},
    },
    "marts",
)
EDGE_CASE_NAMES = [
    "",
    "*",
    "a.b",
    "`",
    'x, "y"',
    "position",
    "record",
    "_deleted",
    "_metadata",
]


@pytest.fixture
def log(spark):
    """Response log in which both feeds succeed on day 1 and a notes page returns 503 on day 2."""
    return make_response_log(
        spark,
        make_response([{"id": 1}, {"id": 1}]),
        make_response([{"text": "old"}], endpoint="notes"),
        make_response([{"id": 2}], on=2),
        make_response([{"text": "new"}], endpoint="notes", on=2),
        make_response([], endpoint="notes", on=2, page=2, status=503),
    )


def statuses(manifest):
    return {name: entry.status for name, entry in manifest.entries.items()}


def read_exported_table(warehouse, name):
    path = f"{warehouse.export_folder}/{name}.csv"
    return read_csv(warehouse.spark, path, warehouse.read(name).schema)


def total_part_file_bytes(folder):
    return sum(path.stat().st_size for path in Path(folder).rglob("part-*"))


def test_refresh_writes_tables_exports_and_manifest_and_rerun_overwrites(
    spark, warehouse, log
):
    refresh = Refresh(warehouse, [FEEDS], responses=log)
    refresh.run(day(1))
    manifest = refresh.run_latest()
    expected = to_multiset([(1, None), (1, None), (None, "old")])
    assert (
        to_multiset(warehouse.read("merged"))
        == to_multiset(read_exported_table(warehouse, "merged"))
        == expected
    )

    entry = manifest.entries["merged"]
    assert (entry.group_name, entry.description, entry.run_date) == (
        "feeds",
        "Both",
        day(1),
    )
    assert (entry.num_records, entry.num_columns) == (3, 2)
    assert Path(entry.csv_path).is_dir()
    assert entry.preview.splitlines()[2:] == [
        "| 0 | 1 |  |",
        "| 1 | 1 |  |",
        "| 2 |  | old |",
    ]
    assert read_manifests(warehouse).count() == 6
    (markdown_path,) = Path(run_folder(warehouse, manifest.run_id)).glob("*.md")
    assert entry.preview in markdown_path.read_text()
    assert not is_case_sensitive(spark)


def test_failed_fetch_keeps_previous_table_and_skips_only_same_job_dependents(
    warehouse, log
):
    refresh = Refresh(warehouse, [FEEDS, MARTS], responses=log)
    refresh.run(day(1))
    manifest = refresh.run(day(2))
    assert statuses(manifest) == {
        "todos": "refreshed",
        "notes": "failed",
        "merged": "skipped",
        "mart": "refreshed",
    }
    assert (
        to_multiset(warehouse.read("notes"))
        == to_multiset(read_exported_table(warehouse, "notes"))
        == to_multiset([("old",)])
    )
    assert to_multiset(warehouse.read("mart")) == to_multiset(
        [(2, None), (None, "old")]
    )
    assert manifest.entries["merged"].num_records == 3
    assert manifest.entries["mart"].data_date == day(1)
    with pytest.raises(
        RefreshError, match=r"notes: bad_status from https://.*/notes\?page=2"
    ):
        manifest.raise_on_failure()
    assert "no response" in refresh.run(day(3)).entries["todos"].error


def test_failed_write_keeps_previous_table_and_export(spark, warehouse):
    def invert(df):
        return df.select((1 / F.col("id")).alias("inverse"))

    raw_config = {
        "sources": "ids",
        "assets": {"inverses": {"type": "invert", "depends_on": "ids"}},
    }
    config = parse_config(
        raw_config, "job", operations={**OPERATIONS, "invert": invert}
    )
    for first_id in (1, 0):
        warehouse.replace("ids", spark.range(first_id, 3))
        manifest = Refresh(warehouse, [config]).run()
    assert "DIVIDE_BY_ZERO" in manifest.entries["inverses"].error
    expected = to_multiset([(1.0,), (0.5,)])
    assert (
        to_multiset(warehouse.read("inverses"))
        == to_multiset(read_exported_table(warehouse, "inverses"))
        == expected
    )


def test_selective_refresh_leaves_other_tables_and_exports_unchanged(warehouse, log):
    def get_unselected_mtimes():
        files = (path for path in Path(warehouse.root).rglob("*") if path.is_file())
        unselected = [
            p
            for p in files
            if {"notes", "merged"} & {Path(part).stem for part in p.parts}
        ]
        return {path: path.stat().st_mtime_ns for path in unselected}

    Refresh(warehouse, [FEEDS, MARTS], responses=log).run(day(1))
    mtimes_before = get_unselected_mtimes()
    manifest = Refresh(
        warehouse, [FEEDS, MARTS], ["mart", "todos"], responses=log
    ).run_latest()
    assert statuses(manifest) == {"todos": "refreshed", "mart": "refreshed"}
    assert to_multiset(read_exported_table(warehouse, "mart")) == to_multiset(
        [(2, None), (None, "old")]
    )
    assert mtimes_before and get_unselected_mtimes() == mtimes_before


def test_compressed_export_is_under_a_third_of_plain_csv_size(spark, warehouse):
    url = F.format_string("https://img.example/p/%x.jpg", F.hash("id"))
    photos_df = spark.range(5000).withColumn("url", url)
    warehouse.replace("photos", photos_df)
    config = parse_config(
        {"sources": "photos", "assets": {"t": {"depends_on": "photos"}}}, "job"
    )
    entry = Refresh(warehouse, [config]).run().raise_on_failure().entries["t"]
    assert to_multiset(read_exported_table(warehouse, "t")) == to_multiset(photos_df)
    plain_csv_bytes = sum(len(f"{row.id},{row.url}\n") for row in photos_df.collect())
    assert total_part_file_bytes(entry.csv_path) < plain_csv_bytes / 3


@pytest.mark.parametrize("texts", [EDGE_CASE_STRINGS, []], ids=["awkward", "empty"])
@pytest.mark.parametrize(
    ("settings", "ending", "opener"),
    [({}, ".csv.gz", gzip.open), ({"plain_export": True}, ".csv", open)],
    ids=["gzip", "plain"],
)
def test_export_is_readable_by_stdlib_csv(
    spark, warehouse, settings, ending, opener, texts
):
    warehouse.replace(
        "notes", make_df(spark, "id bigint, text string", list(enumerate(texts)))
    )
    raw_config = {
        "sources": "notes",
        "assets": {"t": {"depends_on": "notes", **settings}},
    }
    manifest = (
        Refresh(warehouse, [parse_config(raw_config, "job")]).run().raise_on_failure()
    )
    part_files = list(Path(manifest.entries["t"].csv_path).glob("part-*"))
    rows = []
    assert part_files and all(path.name.endswith(ending) for path in part_files)
    for path in part_files:
        with opener(path, "rt", newline="", encoding="utf-8") as file:
            header, *data_rows = csv.reader(file)
        assert header == ["id", "text"]
        rows += data_rows
    assert to_multiset(rows) == to_multiset(
        [(str(row_id), text or "") for row_id, text in enumerate(texts)]
    )
    assert read_exported_table(warehouse, "t").count() == len(texts)


@pytest.mark.parametrize("published", [False, True])
def test_resume_after_interrupt_skips_completed_tables(
    spark, warehouse, log, published
):
    class InterruptingWarehouse(Warehouse):
        def publish(self, version, notes=None):
            if version.table != "merged":
                return super().publish(version, notes)
            if published:
                super().publish(version, notes)
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        Refresh(
            InterruptingWarehouse(spark, warehouse.root), [FEEDS], responses=log
        ).run(day(1))
    assert warehouse.exists("merged") == published
    assert not Path(warehouse.export_folder, "merged.csv").exists()

    restarted = Refresh(warehouse, [FEEDS], responses=log)
    manifest = restarted.resume()
    assert manifest.entries["todos"].status == "already_done"
    assert manifest.entries["merged"].status == (
        "already_done" if published else "refreshed"
    )
    assert [warehouse.current(name).number for name in manifest.entries] == [1, 1, 1]
    assert (
        warehouse.read("merged").count()
        == read_exported_table(warehouse, "merged").count()
        == 3
    )
    assert restarted.resume() is None


def test_interrupted_and_resumed_run_writes_fewer_bytes_than_plain_exports(
    spark, warehouse
):
    class InterruptingWarehouse(Warehouse):
        def publish(self, version, notes=None):
            if version.table == "copy":
                raise KeyboardInterrupt
            return super().publish(version, notes)

    url = F.format_string("https://img.example/albums/summer/photo-%d.jpg", "id")
    photos_df = spark.range(5000).withColumn("url", url)
    warehouse.replace("photos", photos_df)
    bytes_before = total_part_file_bytes(warehouse.root)
    assets = {"raw": {"depends_on": "photos"}, "copy": {"depends_on": "raw"}}
    configs = [parse_config({"sources": "photos", "assets": assets}, "job")]
    with pytest.raises(KeyboardInterrupt):
        Refresh(InterruptingWarehouse(spark, warehouse.root), configs).run()
    manifest = Refresh(warehouse, configs).resume()
    assert statuses(manifest) == {"raw": "already_done", "copy": "refreshed"}
    for name in assets:
        assert (
            to_multiset(warehouse.read(name))
            == to_multiset(read_exported_table(warehouse, name))
            == to_multiset(photos_df)
        )
    plain_csv_bytes = sum(len(f"{row.id},{row.url}\n") for row in photos_df.collect())
    assert (
        total_part_file_bytes(warehouse.root) - bytes_before
        < len(assets) * plain_csv_bytes
    )


def test_rerun_retries_failed_tables_and_their_dependents(spark, warehouse, log):
    Refresh(warehouse, [FEEDS], responses=log).run(day(1))
    failed_run = Refresh(warehouse, [FEEDS, MARTS], responses=log).run(day(2))
    retry_log = make_response_log(
        spark, make_response([], endpoint="notes", on=2, page=2, attempt=2)
    )
    rerun = Refresh(warehouse, [FEEDS, MARTS], responses=log.union(retry_log)).run(
        day(2), failed_run.run_id
    )
    assert list(statuses(rerun).values()) == ["already_done", *["refreshed"] * 3]
    assert to_multiset(warehouse.read("mart")) == to_multiset(
        [(2, None), (None, "new")]
    )


def test_catch_up_runs_each_day_once_and_exports_the_result(warehouse, log):
    first_day_log = log.filter(F.col("run_date") == day(1))
    assert len(Refresh(warehouse, [FEEDS], responses=first_day_log).catch_up()) == 1
    (second_run,) = Refresh(warehouse, [FEEDS], responses=log).catch_up()
    assert second_run.entries["todos"].run_date == day(2)
    assert to_multiset(read_exported_table(warehouse, "todos")) == to_multiset([(2,)])
    assert (
        "notes?page=2"
        in read_manifests(warehouse).filter("status = 'failed'").first().error
    )


def test_catch_up_builds_tables_excluded_from_a_selective_refresh(warehouse, log):
    Refresh(warehouse, [FEEDS], "todos", responses=log).run(day(2))
    runs = Refresh(warehouse, [FEEDS], responses=log).catch_up()
    assert list(map(statuses, runs)) == [
        {"notes": "refreshed", "merged": "refreshed"},
        {"notes": "failed", "merged": "skipped"},
    ]
    assert to_multiset(read_exported_table(warehouse, "merged")) == to_multiset(
        [(2, None), (None, "old")]
    )
    assert all(
        Path(entry.csv_path).exists() for run in runs for entry in run.entries.values()
    )


def test_catch_up_reprocesses_a_day_after_a_successful_fetch_retry(
    spark, warehouse, log
):
    Refresh(warehouse, [FEEDS], responses=log).catch_up()
    assert Refresh(warehouse, [FEEDS], responses=log.union(log)).catch_up() == []
    retry_log = make_response_log(
        spark, make_response([], endpoint="notes", on=2, page=2, attempt=2)
    )
    (rerun,) = Refresh(warehouse, [FEEDS], responses=log.union(retry_log)).catch_up()
    assert statuses(rerun) == {"notes": "refreshed", "merged": "refreshed"}
    assert to_multiset(warehouse.read("merged")) == to_multiset(
        [(2, None), (None, "new")]
    )


@pytest.mark.parametrize("takes_effect", [False, True], ids=["before", "after"])
@pytest.mark.parametrize("step", ["/versions/", "/_replaced/", "/exports/copy.csv"])
def test_export_matches_table_after_failed_rename(
    spark, warehouse, monkeypatch, step, takes_effect
):
    original_rename = HadoopFileSystem.rename
    failed_targets = []

    def fail_rename_once(fs, source, target):
        if failed_targets or step not in target:
            return original_rename(fs, source, target)
        failed_targets.append(target)
        if takes_effect:
            original_rename(fs, source, target)
        raise OSError("failed on purpose")

    config = parse_config(
        {"sources": "ids", "assets": {"copy": {"depends_on": "ids"}}}, "job"
    )
    warehouse.replace("ids", spark.range(1))
    Refresh(warehouse, [config]).run()
    warehouse.replace("ids", spark.range(2))
    monkeypatch.setattr(HadoopFileSystem, "rename", fail_rename_once)
    entry = Refresh(warehouse, [config]).run().entries["copy"]
    assert (
        failed_targets
        and entry.num_records == {"failed": 1, "refreshed": 2}[entry.status]
    )
    expected = to_multiset(spark.range(entry.num_records))
    assert (
        to_multiset(warehouse.read("copy"))
        == to_multiset(read_exported_table(warehouse, "copy"))
        == expected
    )
    assert Refresh(warehouse, [config]).run().entries["copy"].num_records == 2


def test_all_days_table_reports_rejected_pages_or_fails_in_strict_mode(warehouse, log):
    assets = {
        "lenient": make_fetch_config("notes", all_days=True),
        "strict": make_fetch_config("notes", all_days=True, strict=True),
    }
    manifest = Refresh(
        warehouse, [parse_config({"assets": assets}, "job")], responses=log
    ).run()
    assert to_multiset(read_exported_table(warehouse, "lenient")) == to_multiset(
        [("old", day(1)), ("new", day(2))]
    )
    assert to_multiset(
        warehouse.read("lenient_rejected_pages").select("page_no", "problem")
    ) == to_multiset([(2, "bad_status")])
    assert "page 2 of notes, 2024-07-02" in manifest.entries["strict"].error


def test_catch_up_builds_all_days_table_once_per_batch_of_new_responses(
    spark, warehouse, log
):
    assets = {
        "all": make_fetch_config("notes", all_days=True),
        "copy": {"depends_on": "all"},
    }
    configs = [parse_config({"assets": assets}, "job")]
    log_with_late_page = log.union(
        make_response_log(
            spark, make_response([{"text": "late"}], endpoint="notes", page=2)
        )
    )
    runs = [
        Refresh(warehouse, configs, responses=df).catch_up()
        for df in (log, log, log_with_late_page)
    ]
    assert list(map(len, runs)) == [1, 0, 1] and warehouse.read("copy").count() == 3


def test_scratch_tables_are_deleted_after_publish_or_failure(warehouse, log, scratch):
    assets = {
        "all": make_fetch_config("notes", all_days=True),
        "strict": make_fetch_config("notes", all_days=True, strict=True),
        "numbered": {
            "type": "row_ordinal",
            "depends_on": "all",
            "args": {"order_by": ["text"]},
        },
    }
    manifest = Refresh(
        warehouse, [parse_config({"assets": assets}, "job")], responses=log
    ).run()
    assert statuses(manifest) == {
        "all": "refreshed",
        "strict": "failed",
        "numbered": "refreshed",
    }
    assert to_multiset(warehouse.read("numbered").drop("run_date")) == to_multiset(
        [(0, "new"), (1, "old")]
    )
    assert list(scratch.iterdir()) == []


def test_missing_source_invalid_sql_or_invalid_schema_fails_before_writing(
    warehouse, log, tmp_path
):
    (tmp_path / "bad.sql").write_text("SELECT no_such_column FROM todos")
    bad_sql_config = {
        "sources": "todos",
        "assets": {"t": {"depends_on": "todos", "sql_file": "bad.sql"}},
    }
    configs = [FEEDS, parse_config(bad_sql_config, "sql", tmp_path)]
    with pytest.raises(ConfigError, match="'t'.*no_such_column"):
        Refresh(warehouse, configs, responses=log).run(day(1))
    with pytest.raises(ConfigError, match="'t': invalid schema"):
        Refresh(
            warehouse,
            [
                parse_config(
                    {"assets": {"t": make_fetch_config("t", schema="id big")}}, "job"
                )
            ],
        )
    with pytest.raises(TableNotFoundError, match="'notes'"):
        Refresh(warehouse, [FEEDS, MARTS], ["todos", "mart"], responses=log).run(day(1))
    assert not Path(warehouse.root).exists()


def test_schema_is_inferred_on_each_run_and_is_case_sensitive(spark, warehouse):
    log = make_response_log(
        spark,
        make_response([{"id": 1}]),
        make_response([{"title": "a"}, {"Title": 1}, {}], on=2),
    )
    assets = {
        "todos": make_fetch_config("todos"),
        "copy": {"depends_on": "todos", "single_file": True},
    }
    refresh = Refresh(
        warehouse, [parse_config({"assets": assets}, "job")], responses=log
    )
    assert refresh.run(day(1)).entries["copy"].num_columns == 1
    entry = refresh.run(day(2)).entries["copy"]
    assert Path(entry.csv_path).read_text() == "title,Title\na,\n,1\n,\n"
    with case_sensitive(spark):
        assert warehouse.read("copy").dtypes == [
            ("title", "string"),
            ("Title", "bigint"),
        ]


@pytest.mark.parametrize(
    ("body", "columns", "rows"),
    [
        ({"b": [1, 2], "a": ["x", None]}, ["b", "a"], [(1, "x"), (2, None)]),
        (
            [dict.fromkeys(EDGE_CASE_NAMES, 1)],
            EDGE_CASE_NAMES,
            [(1,) * len(EDGE_CASE_NAMES)],
        ),
        ([{}, {}], [], [(), ()]),
        ([], [], []),
    ],
    ids=["columns", "odd_names", "no_fields", "no_records"],
)
def test_edge_case_payloads_are_stored_and_unioned(
    spark, warehouse, body, columns, rows
):
    assets = {
        "todos": make_fetch_config("todos"),
        "none": {},
        "both": {"depends_on": ["none", "todos"]},
    }
    config = parse_config({"assets": assets}, "job")
    log = make_response_log(spark, make_response(body))
    manifest = Refresh(warehouse, [config], responses=log).run(day(1))
    entry = manifest.raise_on_failure().entries["both"]
    assert (entry.num_records, entry.num_columns) == (len(rows), len(columns))
    assert warehouse.read("both").columns == columns
    assert to_multiset(warehouse.read("both")) == to_multiset(rows)


def test_sql_on_inferred_schema_is_syntax_checked_before_writing(
    warehouse, log, tmp_path
):
    def refresh_with_sql(query):
        (tmp_path / "q.sql").write_text(query)
        assets = {
            "todos": make_fetch_config("todos"),
            "t": {"depends_on": "todos", "sql_file": "q.sql"},
        }
        config = parse_config({"assets": assets}, "job", tmp_path)
        return Refresh(warehouse, [config], responses=log).run(day(1))

    with pytest.raises(ConfigError, match="SYNTAX"):
        refresh_with_sql("SELECT id FROM todos WHERE (")
    assert not Path(warehouse.root).exists()
    refresh_with_sql("SELECT sum(id) AS total FROM todos;").raise_on_failure()
    assert to_multiset(read_exported_table(warehouse, "t")) == to_multiset([(2,)])


def test_version_failing_quality_checks_is_not_published(spark, warehouse):
    daily_payloads = [
        [{"id": 1}] * 9 + [{}],
        [{"id": 2}] * 8 + [{}] * 2,
        [{"id": 3}, {}],
        [],
    ]
    log = make_response_log(
        spark, *(make_response(body, on=n) for n, body in enumerate(daily_payloads, 1))
    )
    checks = [{"check": "row_count"}, {"check": "null_spike", "column": "id"}]
    config = parse_config(
        {"assets": {"t": make_fetch_config("todos", schema="id int", checks=checks)}},
        "job",
    )
    entries = [
        m.entries["t"] for m in Refresh(warehouse, [config], responses=log).catch_up()
    ]
    assert [entry.status for entry in entries] == [
        "refreshed",
        "refreshed",
        "failed",
        "failed",
    ]
    assert "but it is 0.3" in entries[2].error
    assert to_multiset(warehouse.read("t")) == to_multiset([(2,)] * 8 + [(None,)] * 2)

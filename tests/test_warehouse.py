from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedmill.operators.components import connected_components
from feedmill.session import session_settings
from feedmill.sources.tables import read_stored
from feedmill.storage.scratch import materialize, materialize_step, scratch_folder
from feedmill.storage.warehouse import TableNotFoundError, Warehouse
from tests.awkward import day, make_df
from tests.compare import to_multiset


def test_readers_see_only_published_versions_with_snapshot_isolation(spark, warehouse):
    staged = warehouse.stage("ids", spark.range(3))
    with pytest.raises(TableNotFoundError, match="'ids'"):
        warehouse.read("ids")
    warehouse.publish(staged, {"by": "first"})
    snapshot_df = warehouse.read("ids")
    warehouse.replace("ids", spark.range(5))
    assert (snapshot_df.count(), warehouse.read("ids").count()) == (3, 5)
    assert [(v.rows_written, v.notes) for v in warehouse.history("ids")] == [
        (3, {"by": "first"}),
        (5, {}),
    ]


def test_failed_write_keeps_previous_table_and_leaves_no_orphan_files(spark, warehouse):
    warehouse.replace("ids", spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.replace(
            "ids", spark.range(4, numPartitions=1).select(1 / (F.col("id") - 3))
        )
    assert warehouse.read("ids").count() == 3
    warehouse.append("ids", spark.range(1))
    assert warehouse.superseded_folders("ids") == []


def test_compression_defaults_to_zstd_unless_session_sets_a_codec(spark, warehouse):
    def get_codecs():
        footers = map(pq.read_metadata, Path(warehouse.root).rglob("part-*.parquet"))
        return {footer.row_group(0).column(0).compression for footer in footers}

    warehouse.replace("t", spark.range(4))
    assert get_codecs() == {"ZSTD"}
    with session_settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        warehouse.append("t", spark.range(4, 8))
    assert get_codecs() == {"ZSTD", "SNAPPY"}
    assert to_multiset(warehouse.read("t")) == to_multiset(spark.range(8))


def test_table_can_be_rebuilt_from_itself(spark, warehouse):
    warehouse.replace("ids", spark.range(4))
    warehouse.replace("ids", warehouse.read("ids").filter("id > 1"))
    assert to_multiset(warehouse.read("ids")) == to_multiset([(2,), (3,)])


def test_rejects_conflicting_concurrent_write(spark, warehouse):
    first_staged, second_staged = (
        warehouse.stage("ids", spark.range(n)) for n in (1, 2)
    )
    warehouse.publish(first_staged)
    with pytest.raises(FileExistsError):
        warehouse.publish(second_staged)


def test_superseded_folders_exclude_current_and_in_progress_versions(spark, warehouse):
    old_version = warehouse.replace("ids", spark.range(1))
    abandoned_version = warehouse.stage("ids", spark.range(2))
    warehouse.replace("ids", spark.range(3))
    warehouse.stage("ids", spark.range(4))
    superseded = {Path(folder).name for folder in warehouse.superseded_folders("ids")}
    assert superseded == {old_version.written, abandoned_version.written}


def test_upserts_and_deletes_match_reference_model_across_compactions(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, max_folders=3)
    rng = random.Random(1)
    expected = {key: [0, 0] for key in [None, *range(8)]}
    warehouse.replace(
        "t", make_df(spark, "k int, v int", [(k, 0) for k in expected] * 2)
    )
    for step in range(1, 11):
        keys = rng.sample([None, *range(12)], 4)
        changes = {key: [step] * rng.randrange(3) for key in keys}
        rows = [(k, v, False) for k, values in changes.items() for v in values]
        rows += [(k, None, True) for k, values in changes.items() if not values]
        version = warehouse.upsert(
            "t", make_df(spark, "k int, v int, _deleted boolean", rows), ["k"]
        )
        expected |= changes
        assert len(version.folders) <= 3
        assert to_multiset(warehouse.read("t")) == to_multiset(
            [(k, v) for k in expected for v in expected[k]]
        )


def test_small_appends_are_compacted_without_rewriting_a_large_table(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, max_folders=3)
    base = warehouse.append("ids", spark.range(100))
    for start in range(100, 106):
        latest = warehouse.append("ids", spark.range(start, start + 1))
    assert len(latest.folders) <= 3 and base.written in latest.folders
    assert to_multiset(warehouse.read("ids")) == to_multiset(spark.range(106))
    assert to_multiset(warehouse.read_written([latest])) == to_multiset([(105,)])


def test_partition_overwrite_affects_only_specified_dates(spark, warehouse):
    def overwrite_partitions(rows, *days):
        df = make_df(spark, "run_date date, v int", [(day(n), v) for n, v in rows])
        warehouse.publish(warehouse.stage_dates("t", df, "run_date", map(day, days)))

    overwrite_partitions([(1, 1), (2, 2), (3, 3)], 1, 2, 3)
    first_day_files = [
        path for path in warehouse.read("t").inputFiles() if str(day(1)) in path
    ]
    overwrite_partitions([(2, 20)], 2, 3)
    assert to_multiset(warehouse.read("t")) == to_multiset([(day(1), 1), (day(2), 20)])
    assert first_day_files and set(first_day_files) < set(
        warehouse.read("t").inputFiles()
    )


def test_rejects_writes_with_mismatched_schema_or_key(spark, warehouse):
    warehouse.upsert("ids", spark.range(1), ["id"])
    with pytest.raises(ValueError, match="id:bigint.*id:string"):
        warehouse.upsert("ids", make_df(spark, "id string", [("1",)]), ["id"])
    with pytest.raises(ValueError, match="another key"):
        warehouse.append("ids", spark.range(1))


def test_special_and_reserved_column_names_round_trip(spark, warehouse):
    df = make_df(
        spark, "`a.b` int, `c d` int, _deleted boolean, _write int", [(1, 2, True, 3)]
    )
    warehouse.replace("t", df)
    assert warehouse.read("t").columns == df.columns
    assert to_multiset(warehouse.read("t")) == to_multiset(df)


def test_table_without_columns_preserves_row_count(spark, warehouse):
    warehouse.replace("t", spark.range(2).select())
    assert (warehouse.read("t").count(), warehouse.read("t").columns) == (2, [])


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden", "a*"])
def test_rejects_invalid_table_names(spark, warehouse, name):
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.replace(name, spark.range(1))


def test_source_lookup_checks_warehouse_first(spark, warehouse, awkward):
    warehouse.replace("todos", spark.range(1))
    assert read_stored(warehouse, "todos", awkward).columns == ["id"]
    assert "size_kb" in read_stored(warehouse, "photos", awkward).columns
    with pytest.raises(TableNotFoundError, match="'videos'"):
        read_stored(warehouse, "videos", awkward)


def test_scratch_folder_requires_checkpoint_dir_on_a_cluster(
    spark, tmp_path, monkeypatch
):
    spark_conf = {"spark.checkpoint.dir": str(tmp_path)}
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _, key, default=None: spark_conf.get(key)
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert Path(scratch_folder(spark, "test")).parent == tmp_path
    spark_conf.clear()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(spark, "test")


def test_materialize_step_deletes_only_its_own_intermediate_tables(spark, scratch):
    earlier_df = materialize(spark.range(3), "earlier")

    def run_inner_step():
        return materialize(earlier_df.filter("id > 0"), "working")

    result_df = materialize_step(
        spark, lambda: materialize_step(spark, run_inner_step, "inner"), "outer"
    )
    later_df = materialize(result_df, "later")
    labels = sorted(path.name.split("-")[1] for path in scratch.iterdir())
    assert labels == ["earlier", "later", "outer"]
    assert (
        to_multiset(result_df) == to_multiset(later_df) == to_multiset([(1,), (2,)])
        and earlier_df.count() == 3
    )


def test_failed_step_deletes_its_scratch_tables(spark, scratch):
    def run_failing_step():
        materialize(spark.range(3), "working")
        assert list(scratch.rglob("*.parquet"))
        raise ValueError("stopped")

    with pytest.raises(ValueError, match="stopped"):
        materialize_step(spark, run_failing_step, "failing")
    assert not list(scratch.rglob("*.parquet"))


def test_connected_components_deletes_intermediate_tables(spark, scratch):
    roots_df = connected_components(spark.range(5).select("id", F.col("id") + 1))
    assert len(list(scratch.rglob("_SUCCESS"))) == 1
    assert to_multiset(roots_df) == to_multiset([(node, 0) for node in range(1, 6)])

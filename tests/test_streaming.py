from __future__ import annotations

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedmill.queries import streams
from feedmill.sources.tables import SCHEMAS, load_table, table_path
from feedmill.storage.warehouse import Warehouse
from feedmill.streaming import feeds
from feedmill.streaming.catalog import STREAMS
from feedmill.streaming.runner import get_batch_row_counts, read_parquet_stream
from tests.awkward import make_response, make_response_log
from tests.compare import assert_matches_sql, to_multiset

REFERENCE_SQL = {
    "comments": streams.STREAM_JSON_INGEST_SQL,
    "merged_feed": streams.STREAM_MERGED_FEED_SQL,
    "latest_todos": streams.STREAM_LATEST_TODOS_SQL,
    "user_activity": streams.STREAM_USER_ACTIVITY_MART_SQL,
    "enriched_albums": streams.STREAM_ALBUM_ENRICHMENT_SQL,
    "company_stats": streams.STREAM_COMPANY_STATS_SQL,
    "revenue_alerts": streams.STREAM_REVENUE_ALERT_SQL,
    "null_spikes": streams.STREAM_NULL_SPIKE_MONITOR_SQL,
}


class CrashingWarehouse(Warehouse):
    """Fails in a stream's second micro-batch, just before or just after ``table`` is published."""

    def __init__(self, warehouse, table, crash_after_publish):
        super().__init__(warehouse.spark, warehouse.root)
        self._table = table
        self._published = crash_after_publish

    def publish(self, version, notes=None):
        if (version.table, notes["batch_id"]) != (self._table, 1):
            return super().publish(version, notes)
        if self._published:
            super().publish(version, notes)
        raise OSError("crashed on purpose")


def run(job, warehouse, input_folder, static_folder=None):
    def read_stream(name):
        return read_parquet_stream(
            warehouse.spark, input_folder / name, SCHEMAS[name], files_per_batch=1
        )

    read_static = partial(load_table, warehouse.spark, static_folder)
    job.start(read_stream, read_static, warehouse).awaitTermination()


def write_input_batch(job, source_folder, input_folder, batch_index):
    """Write every third row of each streamed table as stream input, starting at ``batch_index``."""
    for name in job.streamed:
        table = pq.read_table(table_path(source_folder, name))
        (input_folder / name).mkdir(exist_ok=True)
        batch = table.take(list(range(batch_index, table.num_rows, 3)))
        pq.write_table(batch, input_folder / name / f"{batch_index}.parquet")


@pytest.mark.parametrize(
    "published", [False, True], ids=["before_publish", "after_publish"]
)
@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_crash_without_data_loss_or_duplicates(
    warehouse, awkward, tmp_path, name, published
):
    job = STREAMS[name]
    for batch_index in (2, 1):
        write_input_batch(job, awkward, tmp_path, batch_index)
    with pytest.raises(StreamingQueryException, match="crashed on purpose"):
        run(job, CrashingWarehouse(warehouse, job.table, published), tmp_path, awkward)
    assert not warehouse.read(job.table).isEmpty()

    write_input_batch(job, awkward, tmp_path, 0)
    run(job, warehouse, tmp_path, awkward)
    result_df = warehouse.read(job.table).drop("body_count", "total_chars")
    assert_matches_sql(result_df, awkward, REFERENCE_SQL[name])
    assert [version.notes["batch_id"] for version in warehouse.history(job.table)] == [
        0,
        1,
        2,
    ]


def test_records_batch_row_counts_and_restart_without_input_is_noop(
    warehouse, awkward, tmp_path
):
    job = STREAMS["merged_feed"]
    for batch_index in (0, 1):
        write_input_batch(job, awkward, tmp_path, batch_index)
        run(job, warehouse, tmp_path)
    run(job, warehouse, tmp_path)
    batch_files = [tmp_path.glob(f"*/{batch_index}.parquet") for batch_index in (0, 1)]
    row_counts = [
        sum(pq.read_metadata(file).num_rows for file in files) for files in batch_files
    ]
    assert get_batch_row_counts(warehouse, job.table) == dict(enumerate(row_counts))
    assert warehouse.read(job.table).count() == sum(row_counts)


def test_running_stream_processes_new_files(spark, warehouse, awkward, tmp_path):
    job = STREAMS["latest_todos"]
    write_input_batch(job, awkward, tmp_path, 0)
    todos_df = read_parquet_stream(spark, tmp_path / "todos", SCHEMAS["todos"])
    query = feeds.stream_latest_todos(todos_df, warehouse, every="100 milliseconds")
    try:
        query.processAllAvailable()
        staging_folder = tmp_path / "waiting"
        staging_folder.mkdir()
        for batch_index in (1, 2):
            write_input_batch(job, awkward, staging_folder, batch_index)
        (staging_folder / "todos").rename(tmp_path / "todos" / "later")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        warehouse.read(job.table), awkward, REFERENCE_SQL["latest_todos"]
    )


def test_stream_rejects_existing_table_without_matching_checkpoint(
    warehouse, awkward, tmp_path
):
    job = STREAMS["merged_feed"]
    warehouse.replace(
        job.table, warehouse.spark.range(1), {"stream_id": "gone", "batch_id": 5}
    )
    write_input_batch(job, awkward, tmp_path, 0)
    with pytest.raises(StreamingQueryException, match="checkpoint is gone"):
        run(job, warehouse, tmp_path)


def test_page_is_replaced_only_by_a_higher_attempt_number(spark, warehouse, tmp_path):
    def ingest_page(ids, attempt, status=200):
        records = [{"id": record_id} for record_id in ids]
        response = make_response(
            records, endpoint="comments", attempt=attempt, status=status
        )
        log = make_response_log(spark, response, response).coalesce(1)
        log.write.mode("append").parquet(str(tmp_path / "api_responses"))
        run(STREAMS["comments"], warehouse, tmp_path)
        return sorted(row.id for row in warehouse.read(feeds.COMMENTS).collect())

    assert ingest_page([1, 2], attempt=2) == [1, 2]
    assert ingest_page([9], attempt=1) == [1, 2]
    assert ingest_page([9], attempt=4, status=503) == []
    assert ingest_page([1, 2], attempt=2) == []
    assert ingest_page([5], attempt=5) == [5]
    attempts_df = warehouse.read(feeds.responses_table_name(feeds.COMMENTS)).select(
        "attempt", "problem"
    )
    assert to_multiset(attempts_df) == to_multiset(
        [(1, None), (2, None), (4, "bad_status"), (5, None)]
    )


def test_state_store_partition_count_matches_session_shuffle_partitions(
    spark, awkward, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            streams, "scratch_warehouse", lambda spark: Warehouse(spark, tmp_path)
        )
        streams.stream_latest_todos(session, awkward)
    assert len(list(tmp_path.glob("checkpoints/*/state/0/[0-9]*"))) == 3

"""Run streaming queries with exactly-once writes to warehouse tables.

Spark's checkpoint determines which files belong to each batch and retries an interrupted batch.
Every table version records the batch that wrote it, so a retried batch skips the tables that it
has already written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from feedmill.session import session_settings
from feedmill.storage.warehouse import VersionMetadata, TableVersion, Warehouse

# These jobs accept arbitrarily late data, so their state keeps one entry per key indefinitely.
# RocksDB stores it off-heap, and changelog checkpointing saves only the changes from each batch.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read Parquet files from ``folder`` and its subfolders as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.option("recursiveFileLookup", "true").parquet(str(folder))


@dataclass(frozen=True)
class IdempotentBatchWriter:
    """Writer for a single micro-batch of a stream that commits to each table at most once."""

    warehouse: Warehouse
    stream_id: str
    batch_id: int

    def append(self, table: str, rows: DataFrame) -> TableVersion:
        return self._earlier(table, rows) or self.warehouse.append(
            table, rows, self._notes
        )

    def upsert(self, table: str, rows: DataFrame, key: Sequence[str]) -> TableVersion:
        return self._earlier(table, rows) or self.warehouse.upsert(
            table, rows, key, self._notes
        )

    def replace(self, table: str, rows: DataFrame) -> TableVersion:
        return self._earlier(table, rows) or self.warehouse.replace(
            table, rows, self._notes
        )

    def replace_days(
        self, table: str, rows: DataFrame, run_dates: Sequence[date]
    ) -> TableVersion:
        """Overwrite the given ``run_date`` partitions of a table."""
        if committed := self._earlier(table, rows):
            return committed
        staged = self.warehouse.stage_dates(
            table, rows, "run_date", replacing=run_dates
        )
        return self.warehouse.publish(staged, self._notes)

    @property
    def _notes(self) -> VersionMetadata:
        return {"stream_id": self.stream_id, "batch_id": self.batch_id}

    def _earlier(self, table: str, rows: DataFrame) -> TableVersion | None:
        """Return the version committed by a previous attempt of this batch, if any."""
        current = self.warehouse.current(table)
        if current is None:
            return None
        if current.notes.get("stream_id") != self.stream_id:
            raise ValueError(
                f"table {table!r} was written by another job, or this stream's checkpoint is gone"
            )
        if current.notes["batch_id"] < self.batch_id:
            return None
        # Force evaluation, because Spark commits a batch's state only when its rows are computed.
        rows.write.format("noop").mode("append").save()
        return current


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, IdempotentBatchWriter], object],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query, passing each micro-batch to ``write_batch``.

    If ``every`` is set to a trigger interval such as "1 minute", the query keeps polling for new
    files. Otherwise it processes the available files and stops.
    """

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        stream_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(rows, IdempotentBatchWriter(warehouse, stream_id, batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with session_settings(stream.sparkSession, _STATE_STORE_SETTINGS):
        return writer.option(
            "checkpointLocation", f"{warehouse.root}/checkpoints/{name}"
        ).start()


def start_upserts(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    key: Sequence[str],
    every: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into ``table`` by ``key``, writing only changed keys."""
    return start_stream(
        stream,
        warehouse,
        table,
        lambda rows, writer: writer.upsert(table, rows, key),
        "update",
        every,
    )


def get_batch_row_counts(warehouse: Warehouse, table: str) -> dict[int, int]:
    """Return the number of rows each batch wrote to a table, keyed by batch ID."""
    return {v.notes["batch_id"]: v.rows_written for v in warehouse.history(table)}

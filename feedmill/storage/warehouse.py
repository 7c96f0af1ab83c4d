"""Versioned Parquet tables with atomic commits.

Spark's built-in overwrite deletes the old table before writing the new one. Here every write goes
to a new directory, and a small numbered manifest then lists the directories in the table::

    <root>/tables/<name>/data/_feedmill_write=<version>-<random>/part-*.parquet
    <root>/tables/<name>/versions/<version>.json

Readers use the latest manifest, so they never see a failed or partial write. Published directories
are never modified or deleted; ``superseded_folders`` lists those eligible for cleanup.
A table has one writer at a time. Files are compressed with zstd unless the session sets a codec.
"""

from __future__ import annotations

import dataclasses
import json
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType

from feedmill.functions.text import column
from feedmill.session import create_local_df
from feedmill.storage.files import HadoopFileSystem

DELETED = "_deleted"
_WRITE_PARTITION_COLUMN = "_feedmill_write"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_VALID_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*")

VersionMetadata = Mapping[str, Any]
Partitioning = str | list[str] | None


class TableNotFoundError(LookupError):
    """A table was asked for that has never been stored."""


def validate_name(name: str, label: str = "table name") -> str:
    """Validate that ``name`` is safe to use as a directory name."""
    if not isinstance(name, str) or not _VALID_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a {label}: use letters, digits, '_' and '-'")
    return name


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table.

    ``folders`` maps each data directory, oldest first, to its row count if known.
    ``written`` is the directory added by this version, containing ``rows_written`` rows. If ``key``
    is set, rows in newer directories replace older rows with the same key. ``notes`` holds
    arbitrary metadata from the writing job and is published atomically with the data.
    """

    table: str
    number: int
    schema: StructType
    folders: dict[str, int | None]
    written: str | None
    rows_written: int
    key: Sequence[str] = ()
    partition_by: Partitioning = None
    notes: VersionMetadata = field(default_factory=dict)

    def noted_day(self, name: str) -> date | None:
        """Parse an ISO date from the version metadata, or return None if it is not set."""
        value = self.notes.get(name)
        return date.fromisoformat(str(value)) if value else None


class Warehouse:
    """Manages the tables and exports under one output directory."""

    def __init__(self, spark: SparkSession, root: str, max_folders: int = 16):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)
        self.export_folder = f"{self.root}/exports"
        self._max_folders = max_folders

    def table_names(self) -> list[str]:
        return [
            name
            for name in self.files.names(f"{self.root}/tables")
            if self.exists(name)
        ]

    def exists(self, name: str) -> bool:
        return self.files.exists(self._record_path(name, 1))

    def current(self, name: str) -> TableVersion | None:
        """Return the latest published version of a table, or None if there is none."""
        version_number = self._last_number(name)
        return self.version(name, version_number) if version_number else None

    def require(self, name: str) -> TableVersion:
        """Return the latest published version of a table, or raise ``TableNotFoundError``."""
        version = self.current(name)
        if version is None:
            raise TableNotFoundError(
                f"table {name!r} has never been stored in {self.root}"
            )
        return version

    def version(self, name: str, version_number: int) -> TableVersion:
        manifest = json.loads(
            self.files.read_text(self._record_path(name, version_number))
        )
        return TableVersion(
            **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
        )

    def history(self, name: str, after: int = 0) -> list[TableVersion]:
        """Return the versions published after version ``after``, oldest first."""
        return [
            self.version(name, n) for n in range(after + 1, self._last_number(name) + 1)
        ]

    def read(self, name: str) -> DataFrame:
        """Read the latest published snapshot. Later writes don't affect the DataFrame."""
        return self.read_version(self.require(name))

    def read_version(self, version: TableVersion) -> DataFrame:
        """Read a published or staged version."""
        if not version.schema.fields:
            return self.spark.range(version.rows_written).select()
        rows = self._merge(version, list(version.folders), keep_deletions=False)
        return rows.select(*map(column, version.schema.names))

    def read_written(self, versions: Sequence[TableVersion]) -> DataFrame:
        """Read the changes from a table's given appends or upserts; upserts include ``_deleted``."""
        folders = [version.written for version in versions]
        return self._merge(versions[-1], folders, keep_deletions=True).drop(
            _WRITE_PARTITION_COLUMN
        )

    def stage(
        self, name: str, rows: DataFrame, partition_by: Partitioning = None
    ) -> TableVersion:
        """Write ``rows`` as the table's next version without making it visible to readers."""
        version_number = self._last_number(name) + 1
        schema = rows.schema.toNullable()
        if not schema.fields:
            return TableVersion(name, version_number, schema, {}, None, rows.count())
        folder, count = self._write(name, version_number, rows, partition_by)
        return TableVersion(
            name,
            version_number,
            schema,
            {folder: count},
            folder,
            count,
            (),
            partition_by,
        )

    def stage_dates(
        self,
        name: str,
        rows: DataFrame,
        date_column: str,
        replacing: Iterable[date] = (),
        then_by: str | None = None,
    ) -> TableVersion:
        """Stage an append to a date-partitioned table, overwriting the ``replacing`` partitions."""
        staged = self.stage(
            name, rows, [date_column, then_by] if then_by else date_column
        )
        entries = self.files.names(f"{self._data_path(name)}/{staged.written}")
        new_partitions = [
            entry for entry in entries if entry.startswith(f"{date_column}=")
        ]
        replaced = {f"{date_column}={day}" for day in replacing}
        retained = [
            path
            for path in self._folders_under(staged)
            if path.split("/")[1] not in replaced
        ]
        folders = dict.fromkeys(
            [
                *retained,
                *(f"{staged.written}/{partition}" for partition in new_partitions),
            ]
        )
        return dataclasses.replace(staged, folders=folders)

    def publish(
        self, version: TableVersion, notes: VersionMetadata | None = None
    ) -> TableVersion:
        """Commit a staged version, making it visible to readers."""
        version = dataclasses.replace(version, notes=dict(notes or {}))
        manifest = json.dumps(
            {**vars(version), "schema": version.schema.jsonValue()}, default=str
        )
        self.files.create_text(
            self._record_path(version.table, version.number), manifest
        )
        return version

    def withdraw(self, version: TableVersion) -> None:
        """Roll back the version that the caller has just published."""
        manifest_path = self._record_path(version.table, version.number)
        self.files.rename(
            manifest_path, f"{manifest_path}.withdrawn-{uuid.uuid4().hex}"
        )

    def replace(
        self, name: str, rows: DataFrame, notes: VersionMetadata | None = None
    ) -> TableVersion:
        """Overwrite the table with ``rows``."""
        return self.publish(self.stage(name, rows), notes)

    def append(
        self, name: str, rows: DataFrame, notes: VersionMetadata | None = None
    ) -> TableVersion:
        """Append ``rows`` to the table."""
        return self.publish(self._stage_on_top(name, rows, key=()), notes)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        notes: VersionMetadata | None = None,
    ) -> TableVersion:
        """Replace all stored rows for each key in ``rows``, writing only ``rows``.

        A row with ``_deleted`` set to true is a tombstone: it deletes its key and inserts nothing.
        """
        return self.publish(self._stage_on_top(name, rows, key), notes)

    def superseded_folders(self, name: str) -> list[str]:
        """List unreferenced data directories left by older versions and interrupted writes."""
        current = self.current(name)
        if current is None:
            return []
        referenced = {
            current.written,
            *(folder.split("/")[0] for folder in current.folders),
        }
        return [
            f"{self._data_path(name)}/{folder}"
            for folder in self.files.names(self._data_path(name))
            if folder not in referenced
            and _parse_version_number(folder) <= current.number
        ]

    def _stage_on_top(
        self, name: str, rows: DataFrame, key: Sequence[str]
    ) -> TableVersion:
        staged = self.stage(name, rows)
        if key:
            schema = StructType([f for f in staged.schema if f.name != DELETED])
            staged = dataclasses.replace(staged, schema=schema, key=list(key))
        folders = {**self._folders_under(staged), **staged.folders}
        staged = dataclasses.replace(
            staged, folders={f: n for f, n in folders.items() if n}
        )
        return (
            self._compact(staged) if len(staged.folders) > self._max_folders else staged
        )

    def _folders_under(self, staged: TableVersion) -> dict[str, int | None]:
        """Return the previous version's data directories after checking layout compatibility."""
        if staged.number == 1:
            return {}
        previous = self.version(staged.table, staged.number - 1)
        _check_layout(previous, staged)
        return previous.folders

    def _compact(self, version: TableVersion) -> TableVersion:
        """Compact the newest directories, stopping at one with more rows than all newer ones combined.

        A large table is therefore rewritten only after as many rows have been added or changed.
        """
        names = list(version.folders)
        row_counts = list(version.folders.values())
        start = len(names) - 2
        while start > 0 and row_counts[start - 1] <= sum(row_counts[start:]):
            start -= 1
        rows = self._merge(version, names[start:], keep_deletions=start > 0).drop(
            _WRITE_PARTITION_COLUMN
        )
        folder, count = self._write(version.table, version.number, rows)
        folders = {**dict(zip(names[:start], row_counts)), folder: count}
        return dataclasses.replace(version, folders=folders)

    def _merge(
        self, version: TableVersion, folders: list[str], keep_deletions: bool
    ) -> DataFrame:
        """Read ``folders``, keeping only rows from each key's latest write if the table is keyed."""
        rows = self._scan(version, folders)
        if not version.key:
            return rows
        if len(folders) > 1:
            row_version = F.substring_index(_WRITE_PARTITION_COLUMN, "-", 1).cast(
                "bigint"
            )
            join_keys = {
                f"_changed_key{i}": column(name) for i, name in enumerate(version.key)
            }
            latest_versions = (
                self._scan(version, folders[1:])
                .groupBy(*(key.alias(alias) for alias, key in join_keys.items()))
                .agg(F.max(row_version).alias("_newest"))
            )
            # A null-safe join reshuffles both sides, so AQE can split skewed partitions.
            key_conditions = [
                key.eqNullSafe(F.col(alias)) for alias, key in join_keys.items()
            ]
            rows = rows.join(
                latest_versions,
                [*key_conditions, row_version < F.col("_newest")],
                "left_anti",
            )
        return rows if keep_deletions else rows.filter(~F.col(DELETED).eqNullSafe(True))

    def _scan(self, version: TableVersion, folders: Sequence[str]) -> DataFrame:
        schema = StructType(list(version.schema.fields))
        if version.key:
            schema.add(DELETED, BooleanType())
        schema.add(_WRITE_PARTITION_COLUMN, StringType())
        if not folders:
            return create_local_df(self.spark, [], schema)
        base_path = self._data_path(version.table)
        paths = [f"{base_path}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )

    def _write(
        self,
        name: str,
        version_number: int,
        rows: DataFrame,
        partition_by: Partitioning = None,
    ) -> tuple[str, int]:
        observation = Observation()
        rows = rows.observe(observation, F.count(F.lit(1)).alias("rows"))
        codec = self.spark.conf.get(_CODEC_SETTING, "zstd")
        with self.files.new_folder(
            f"{self._data_path(name)}/{_WRITE_PARTITION_COLUMN}={version_number}-"
        ) as path:
            rows.write.parquet(path, partitionBy=partition_by, compression=codec)
        return path.rpartition("/")[2], observation.get["rows"]

    def _last_number(self, name: str) -> int:
        """Find the latest version number by exponential search; manifest numbers have no gaps."""
        version_number, step = 0, 1
        while step:
            if self.files.exists(self._record_path(name, version_number + step)):
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        return version_number

    def _data_path(self, name: str) -> str:
        return f"{self.root}/tables/{validate_name(name)}/data"

    def _record_path(self, name: str, version_number: int) -> str:
        return f"{self.root}/tables/{validate_name(name)}/versions/{version_number:010d}.json"


def _parse_version_number(folder: str) -> int:
    return int(folder.removeprefix(f"{_WRITE_PARTITION_COLUMN}=").partition("-")[0])


def _check_layout(current: TableVersion | None, staged: TableVersion) -> None:
    """Raise if the staged schema, key or partitioning is incompatible with the current version."""
    if current is None:
        return
    current_types, staged_types = (
        {f.name: f.dataType for f in v.schema} for v in (current, staged)
    )
    if current_types != staged_types:
        raise ValueError(
            f"table {current.table!r} is {current.schema.simpleString()}, "
            f"not {staged.schema.simpleString()}"
        )
    if current.partition_by != staged.partition_by or (
        current.key and current.key != staged.key
    ):
        raise ValueError(
            f"table {current.table!r} is stored with another key or partitioning"
        )

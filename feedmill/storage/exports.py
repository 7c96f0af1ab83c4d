"""CSV exports that preserve free text, nested values and microsecond precision.

An export is stored at ``<folder>/<table>.csv`` as a directory of part files, each with a header,
or optionally as a single file. It is staged first and then moved into place, so a failed write
leaves the previous export intact. Previous exports are archived under ``<folder>/_replaced``.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from feedmill.functions.text import NESTED_TYPES, as_text, column
from feedmill.storage.files import HadoopFileSystem

# Comma-delimited, with quotes escaped by doubling and whitespace preserved. By default, Spark
# escapes with backslashes and trims values on write.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Higher compression levels are slower and save only a few percent more.
_GZIP = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def export_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.csv"


def export_csv(df: DataFrame, folder: str, name: str, single_file: bool = False) -> str:
    """Export a table to CSV, replacing the previous export, and return the output path."""
    staging_path = stage_export(df, folder, name, single_file)
    return publish_export(
        HadoopFileSystem(df.sparkSession, folder), staging_path, folder, name
    )


def stage_export(
    df: DataFrame,
    folder: str,
    name: str,
    single_file: bool = False,
    compress: bool = False,
) -> str:
    """Write an export to a staging location and return its path.

    ``single_file`` writes everything in one task, so it is only suitable for small tables.
    ``compress`` writes the part files as ``.csv.gz``. A single file is never compressed, because
    readers infer the codec from the file extension and its name ends in ``.csv``.
    """
    fs = HadoopFileSystem(df.sparkSession, folder)
    with fs.new_folder(f"{folder}/_staged/{name}-") as staging_path:
        if not df.columns:
            fs.create_text(f"{staging_path}/part-00000.csv", "\n")
        elif single_file:
            _write_csv(df.coalesce(1), staging_path, compress=False)
        else:
            _write_csv(df, staging_path, compress)
    if not single_file:
        return staging_path
    (part_file,) = (
        entry for entry in fs.names(staging_path) if entry.startswith("part-")
    )
    return f"{staging_path}/{part_file}"


def publish_export(
    fs: HadoopFileSystem, staging_path: str, folder: str, name: str
) -> str:
    """Move a staged export to its final path. This is a no-op if it is already published."""
    target_path = export_path(folder, name)
    if not fs.exists(staging_path):
        return target_path
    suffix = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    backup_path = export_path(f"{folder}/_replaced", f"{name}-{suffix}")
    try:
        if fs.exists(target_path):
            fs.rename(target_path, backup_path)
        fs.rename(staging_path, target_path)
    except Exception:
        # A rename can report failure even though it succeeded.
        if fs.exists(staging_path):
            if fs.exists(backup_path):
                fs.rename(backup_path, target_path)
            raise
    return target_path


def replaced_exports(fs: HadoopFileSystem, folder: str) -> list[str]:
    """List superseded exports that are eligible for cleanup."""
    return [f"{folder}/_replaced/{name}" for name in fs.names(f"{folder}/_replaced")]


def _write_csv(df: DataFrame, path: str, compress: bool) -> None:
    csv_columns = [
        (
            as_text(column(f.name), f.dataType).alias(f.name)
            if isinstance(f.dataType, (*NESTED_TYPES, BinaryType))
            else column(f.name)
        )
        for f in df.schema
    ]
    # In single-column output, an unquoted null would produce an empty line, which readers skip.
    writer = df.select(csv_columns).write.option("quoteAll", len(csv_columns) == 1)
    writer.options(**CSV_DIALECT, **_TIME_FORMATS, **(_GZIP if compress else {})).csv(
        path
    )

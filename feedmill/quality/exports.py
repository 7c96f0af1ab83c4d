"""Reconcile CSV exports with their source tables."""

from __future__ import annotations

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedmill.functions.fingerprint import row_fingerprint
from feedmill.functions.text import column
from feedmill.functions.totals import sum_or_zero
from feedmill.session import JobPool, short_error_message, create_local_df
from feedmill.sources.csv_files import read_csv
from feedmill.storage.exports import export_path
from feedmill.storage.files import HadoopFileSystem

_EXPORT_CHECK_SCHEMA = (
    "table_name string, stored_records bigint, exported_records bigint, passed boolean, "
    "reason string"
)


def check_exports(tables: Mapping[str, DataFrame], export_folder: str) -> DataFrame:
    """Compare each table with its CSV export to detect stale or corrupt exports.

    Both sides are aggregated to a row count and a sum of row fingerprints, so no rows are shuffled
    and row order doesn't matter. Empty strings are treated as null, as in CSV. Returns one row of
    ``table_name, stored_records, exported_records, passed, reason`` per table, even if its export
    is missing or unreadable.
    """
    spark = next(iter(tables.values())).sparkSession
    with JobPool(spark) as pool:
        results = pool.map(
            lambda name: _verify_export(name, tables[name], export_folder), tables
        )
        return create_local_df(spark, list(results), _EXPORT_CHECK_SCHEMA)


def _verify_export(table_name: str, df: DataFrame, export_folder: str) -> dict:
    spark = df.sparkSession
    path = export_path(export_folder, table_name)
    string_cols = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
    table_stats = _compute_count_and_checksum(
        df.withColumns(
            {name: F.nullif(column(name), F.lit("")) for name in string_cols}
        )
    )
    result = {
        "table_name": table_name,
        "stored_records": table_stats.records,
        "passed": False,
    }
    if not HadoopFileSystem(spark, path).exists(path):
        return {**result, "reason": "missing"}
    try:
        export_stats = _compute_count_and_checksum(read_csv(spark, path, df.schema))
    except (PySparkException, Py4JJavaError) as error:
        return {**result, "reason": f"unreadable: {short_error_message(error)}"}
    reason = None if export_stats == table_stats else "different rows"
    return {
        **result,
        "exported_records": export_stats.records,
        "passed": not reason,
        "reason": reason,
    }


def _compute_count_and_checksum(df: DataFrame) -> Row:
    checksum = sum_or_zero(row_fingerprint(df.schema).cast("decimal(28,0)"))
    return df.agg(F.count("*").alias("records"), checksum.alias("checksum")).first()

"""Build DataFrames from table definitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from feedmill.operators.joins import HOT_KEY_ROWS_SETTING
from feedmill.operators.sql import check_syntax, run_sql
from feedmill.operators.stack import empty_table, union_tables
from feedmill.plans.config import ConfigError, DerivedTable, FetchedTable, Table
from feedmill.plans.fetched import declared_schema, table_rows
from feedmill.session import short_error_message, create_local_df, session_settings
from feedmill.sources.json_pages import ParsedLog
from feedmill.sources.tables import LOG_SCHEMA


def derive_table(
    spark: SparkSession, table: DerivedTable, inputs: Mapping[str, DataFrame]
) -> DataFrame:
    """Build a derived table's DataFrame. ``inputs`` must be in ``depends_on`` order."""
    if table.operation:
        return table.operation(*inputs.values(), **table.args)
    if table.sql is not None:
        return run_sql(spark, table.sql, inputs, table.args)
    return union_tables(inputs, **table.args) if inputs else empty_table(spark)


def plan_tables(
    spark: SparkSession, tables: Sequence[Table], stored_dfs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Plan the tables against empty inputs to fail fast on invalid SQL or arguments.

    Tables that depend on an inferred schema can't be planned in advance. They are omitted from the
    result, and only their SQL syntax is checked.
    """
    planned_dfs = {name: df.limit(0) for name, df in stored_dfs.items()}
    empty_log_df = create_local_df(spark, [], LOG_SCHEMA)
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "off"}):
        for table in tables:
            try:
                if isinstance(table, FetchedTable):
                    if table.schema is not None:
                        parsed = ParsedLog.of(
                            empty_log_df, declared_schema(table), table.feed.form
                        )
                        planned_dfs[table.name] = table_rows(table, parsed)
                elif all(name in planned_dfs for name in table.inputs):
                    planned_dfs[table.name] = derive_table(
                        spark, table, {n: planned_dfs[n] for n in table.inputs}
                    )
                elif table.sql is not None:
                    check_syntax(spark, table.sql, table.args)
            except (PySparkException, LookupError, TypeError, ValueError) as error:
                raise ConfigError(
                    f"table {table.name!r}: {short_error_message(error)}"
                ) from error
    return planned_dfs

"""Run a user's SQL query over named inputs."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from feedmill.functions.text import quote_identifier

_FINAL_SEMICOLON = re.compile(r";(?:[ \t]*--[^\n']*|\s*\n\s*--[^\n]*)*\s*\Z")


def run_sql(
    spark: SparkSession,
    query: str,
    inputs: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Plan ``query`` with each input exposed as a CTE and ``:name`` markers bound to parameters.

    Parameters are bound as values, which prevents SQL injection. Input names are scoped to this
    query, so they don't replace session views and concurrent jobs can reuse them. The SQL is
    wrapped in a subquery, so non-query statements are rejected. An invalid query fails here,
    before execution.
    """
    views = {name: f"input_{uuid.uuid4().hex}" for name in inputs}
    ctes = ", ".join(
        f"{quote_identifier(name)} AS (TABLE {view})" for name, view in views.items()
    )
    statement = f"SELECT * FROM ({_FINAL_SEMICOLON.sub('', query)}\n)"
    if ctes:
        statement = f"WITH {ctes} {statement}"
    try:
        for name, view in views.items():
            inputs[name].createTempView(view)
        return spark.sql(statement, dict(parameters or {}))
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def check_syntax(
    spark: SparkSession, query: str, parameters: Mapping[str, Any]
) -> None:
    """Raise ``ParseException`` if the SQL doesn't parse as a query. Needs no input tables."""
    try:
        run_sql(spark, query, {}, parameters)
    except AnalysisException as error:
        if isinstance(error, ParseException):
            raise

"""Spark session creation, configuration and related helpers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_CASE_SENSITIVE = "spark.sql.caseSensitive"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A refresh runs many similar plans, more than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression adds many JVM round trips.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("feedmill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def case_sensitive(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable case-sensitive column resolution to match JSON semantics."""
    return session_settings(spark, {_CASE_SENSITIVE: "true"})


def is_case_sensitive(spark: SparkSession) -> bool:
    """Return whether the session resolves column names case-sensitively."""
    return spark.conf.get(_CASE_SENSITIVE).lower() == "true"


def as_schema(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    schema = as_schema(schema)
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


class JobPool(ThreadPoolExecutor):
    """Thread pool whose Spark jobs inherit the caller's job group and scheduler pool."""

    def __init__(self, spark: SparkSession, max_workers: int = 8):
        super().__init__(max_workers, thread_name_prefix="feedmill")
        self._spark = spark

    def submit(self, fn, /, *args, **kwargs) -> Future:
        return super().submit(
            inheritable_thread_target(self._spark)(fn), *args, **kwargs
        )


def short_error_message(error: Exception) -> str:
    """Return the error message without the query plan or stack trace that Spark appends."""
    java_error = getattr(error, "java_exception", None)
    message = java_error.toString() if java_error else str(error)
    return message.strip().partition("\n")[0] or type(error).__name__

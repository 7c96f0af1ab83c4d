"""Scratch storage that survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from feedmill.storage.files import HadoopFileSystem

# The current thread's innermost active ``scratch_scope``, if any.
_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in the block when it exits, even on error.

    Tables created earlier or by other threads are unaffected.
    """
    with ExitStack() as scope:
        token = _SCOPE.set(scope)
        try:
            yield
        finally:
            _SCOPE.reset(token)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends.

    Within a ``scratch_scope`` it lasts until that ends.
    """
    root, scope = _shared_root(spark), _SCOPE.get()
    fs = HadoopFileSystem(spark, root)
    prefix = f"{root}/feedmill-{purpose}-"
    if scope is None:
        return fs.session_folder(prefix)
    return scope.enter_context(fs.passing_folder(prefix))


def materialize(
    rows: DataFrame,
    purpose: str,
    compression: str | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back to truncate lineage.

    Partition columns come last in the result.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, purpose)}/rows"
    rows.write.parquet(path, partitionBy=partition_by, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``step``, then delete its intermediate scratch tables."""
    path = f"{scratch_folder(spark, purpose)}/rows"
    with scratch_scope():
        df = step()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` inside a ``scratch_scope``, e.g. for each streaming micro-batch."""
    with scratch_scope():
        yield materialize(rows, purpose)

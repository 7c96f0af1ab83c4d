from __future__ import annotations

from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from feedmill.llm.corpus import BROADCAST_BYTES_SETTING
from feedmill.session import session_settings
from feedmill.sources.tables import table_path


@pytest.fixture
def as_a_large_corpus(spark: SparkSession, as_on_a_cluster) -> Iterator[None]:
    """Force shuffle joins for all lookup tables and split task input into many Arrow batches."""
    overrides = {
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with session_settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def sample_texts(sample: str) -> dict[int, str]:
    table = pq.read_table(table_path(sample, "documents"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))

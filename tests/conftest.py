from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from feedmill.operators.joins import HOT_KEY_ROWS_SETTING
from feedmill.session import build_session, session_settings
from feedmill.storage.warehouse import Warehouse
from tests.awkward import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.compare")

# Every Hypothesis example runs a Spark job, so use few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Test jobs are too short to benefit from the optimising (C2) JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.default.parallelism": "2",
            # Checksum files would double the number of small files that the tests write.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def scratch(tmp_path, monkeypatch) -> Path:
    """Redirect all of the test's scratch tables to an empty temporary folder."""
    folder = tmp_path / "scratch"
    monkeypatch.setattr(
        "feedmill.storage.scratch._shared_root", lambda spark: str(folder)
    )
    return folder


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small tables: shuffle joins, many tasks, key salting."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "6",
        HOT_KEY_ROWS_SETTING: "5",
    }
    with session_settings(spark, overrides):
        yield


@pytest.fixture
def plans_run(spark, monkeypatch):
    """Capture the physical plans of DataFrame actions and writes across all threads."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(df, *args):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df, *args)

        return wrapper

    for name in ("collect", "count", "isEmpty", "toArrow"):
        monkeypatch.setattr(df_class, name, capture_plan(getattr(df_class, name)))
    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    return plans


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the sample dataset of the service's tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory) -> str:
    return write_tables(
        spark, tmp_path_factory.mktemp("awkward"), make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request) -> str:
    """Parametrize a test over the sample, edge-case and empty dataset folders."""
    return request.getfixturevalue(request.param)

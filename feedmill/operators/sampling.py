"""Reproducible uniform random sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(rows: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    Rows are ranked by a random value. Each task emits only its ``size`` lowest-valued rows, so the
    table is scanned once and not shuffled. The sample is deterministic for a given seed and input
    partitioning.
    """
    return rows.orderBy(F.rand(seed)).limit(size)

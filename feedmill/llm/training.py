"""Classifier training data: the holdout split and a size-limited random sample."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.llm.texts import sanitize_text
from feedmill.session import create_local_df
from feedmill.storage.scratch import materialized

_FOLDS = 5


class Sample(NamedTuple):
    """Untruncated texts in random order, with binary (0/1) labels."""

    texts: pa.Array
    labels: np.ndarray

    @property
    def prior_logit(self) -> float:
        """The smoothed log-odds of the positive class, or 0 for an empty sample."""
        return float(np.log((self.labels.sum() + 1) / ((1 - self.labels).sum() + 1)))


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a row is in the 20% evaluation holdout. Null ids are never held out."""
    fold = F.crc32(F.col(id_column).cast("string").cast("binary")) % _FOLDS
    return F.coalesce(fold == 0, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int, max_bytes: int
) -> Sample:
    """Sample up to ``max_rows`` labelled documents totalling at most ``max_bytes`` of text.

    Sampling is deterministic by id and independent of partitioning. Rows with a null id or label
    are ignored. Duplicate ids resolve to the minimum label and the lexicographically greatest
    text. The corpus text is scanned only once.
    """
    labelled = labels.filter(F.col(label_column).isNotNull()).groupBy("doc_id")
    labelled = labelled.agg(
        (F.min(label_column).cast("int") > 0).cast("int").alias("label")
    )
    labelled = labelled.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_rows = (
        labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).collect()
    )

    ids = [
        {"doc_id": row.doc_id, "rank": rank} for rank, row in enumerate(sampled_rows)
    ]
    ids = create_local_df(docs.sparkSession, ids, "doc_id bigint, rank int")
    texts = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    texts = texts.groupBy("rank").agg(F.max(sanitize_text("text")).alias("text"))
    with materialized(texts, "sample") as materialized_texts:
        selected = (
            _take_within_budget(materialized_texts, max_bytes).toArrow().sort_by("rank")
        )
    selected_labels = [
        sampled_rows[rank].label for rank in selected["rank"].to_pylist()
    ]
    return Sample(
        selected["text"].combine_chunks(), np.array(selected_labels, np.float32)
    )


def _take_within_budget(texts: DataFrame, byte_budget: int) -> DataFrame:
    """Greedily select texts in ``rank`` order, skipping any that exceed the remaining budget.

    Ranks and sizes are collected to the driver, so ``texts`` must have a bounded row count.
    """
    selected = []
    for rank, size in sorted(texts.select("rank", F.octet_length("text")).collect()):
        if size <= byte_budget:
            selected.append({"rank": rank})
            byte_budget -= size
    return texts.join(
        F.broadcast(create_local_df(texts.sparkSession, selected, "rank int")), "rank"
    )

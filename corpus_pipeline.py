"""From raw documents to training batches: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables. All but the last preserve the input columns, regardless of names or nulls.
No stage truncates long texts, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm.corpus import with_document_key, with_results
from feedmill.llm.decontamination import drop_contaminated, find_contamination
from feedmill.llm.jaccard_join import drop_near_duplicates
from feedmill.llm.line_dedup import remove_repeated_lines
from feedmill.llm.packing import pack_batches
from feedmill.llm.quality_cnn import classify_quality, fit_byte_cnn
from feedmill.llm.queries import default_vocabulary, read_table, training_labels
from feedmill.storage.scratch import materialize_step


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score at or above the quality classifier's threshold.

    Rows are scored on text only, even with a null or duplicate id. Null text is treated as empty.
    """
    model = fit_byte_cnn(docs, training_labels(spark, sf_dir))
    return with_results(
        classify_quality(_pack_rows(docs), model).filter("predicted = 1"), {}
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans and drop documents that lose all their lines.

    A span is kept in the document with the smallest id, nulls last. Identical rows get the same
    result, and texts that were already null or empty are kept. ``n_chars`` is recomputed for
    modified texts.
    """
    is_modified = F.col("n_removed_lines") > 0
    cleaned = remove_repeated_lines(_pack_rows(docs))
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.when(is_modified, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
    all_lines_removed = is_modified & (F.col("n_removed_lines") == F.col("n_lines"))
    return with_results(cleaned.filter(~all_lines_removed), updates)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate cluster (Jaccard >= 0.75).

    Rows with a null id or no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark word overlap, leaving the rest unchanged.

    Rows are checked on text only, even with a null or duplicate id. Null text is uncontaminated.
    """
    contamination = find_contamination(
        _pack_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return with_results(drop_contaminated(contamination), {})


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates and null ids, and pack the sequences into batches.

    Null or empty text produces only the end-of-sequence token.
    """
    return pack_batches(docs, default_vocabulary())


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet.

    Once a stage is materialized, its scratch tables and the previous stage's output are released.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        name, stage = STAGES[num_stages - 1]
        return materialize_step(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir), name
        )

    return run_stages(len(STAGES))


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select id, text and a ``row`` struct, so operator output can't overwrite input columns."""
    return with_document_key(docs).select("row.doc_id", "row.text", "row")

"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "A b\tC\vd\fe\rF",
    "12345 !!! ...",
    "É é İ ß ǅ Σας e\u0301",
    "no\u00a0break\u2003space \u00a0 x\u0085y\u2028z",
    "日本語のテキスト 😀 русский текст",
    "nul\x00in\x1ftext\x7f",
    "it's  they'll 'quoted' <|endoftext|> x<|endoftext|>y  \n\n  end ",
    "same same same same same same same same same same same same",
    "line\r\nline\r\n\r\nline",
]

# Output and intermediate column names used by the operators, plus one name that needs quoting.
COLLIDING_COLUMNS = [
    "doc",
    "version",
    "row",
    "found",
    "size",
    "position",
    "lines",
    "words",
    "hash",
    "a.b",
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_colliding_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with those the operators use, each set to "mine"."""
    return docs.select(
        "*",
        *(F.lit("mine").alias(name) for name in [*COLLIDING_COLUMNS, *extra_columns]),
    )


def assert_colliding_columns_preserved(
    result: DataFrame, but: Iterable[str] = ()
) -> None:
    assert len(result.columns) == len({name.lower() for name in result.columns})
    row = result.first()
    assert all(row[name] == "mine" for name in COLLIDING_COLUMNS if name not in but)


def make_labelled_documents(
    spark: SparkSession, num_docs: int = 300
) -> tuple[DataFrame, DataFrame]:
    """Return documents and quality labels. Every fourth document is symbol-heavy or repetitive."""

    def make_text(doc_id: int) -> str:
        words = generate_text(doc_id, 80).split()
        if doc_id % 4:
            return " ".join(words)
        return "$$$ ".join(words) if doc_id % 8 else " ".join(sorted(words[:8] * 10))

    rows = [
        {"doc_id": doc_id, "quality": int(doc_id % 4 > 0)} for doc_id in range(num_docs)
    ]
    labels = create_local_df(spark, rows, "doc_id bigint, quality int")
    return (
        make_documents(
            spark, [(doc_id, make_text(doc_id)) for doc_id in range(num_docs)]
        ),
        labels,
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_text_scans(plans: Iterable[str]) -> int:
    """Count the Parquet scans in ``plans`` that read the text column of a documents table."""
    return sum(
        len(re.findall(r"FileScan parquet \[doc_id#\w+,text#", plan)) for plan in plans
    )

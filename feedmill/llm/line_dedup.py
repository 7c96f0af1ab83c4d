"""Deduplicate runs of lines across the corpus, using only built-in DataFrame functions.

This is the three-line rule of the C4 corpus (Raffel et al., 2020). Only hashes and line numbers
are shuffled to find duplicates. A window shared by most documents does not cause skew: map-side
aggregation reduces it to its earliest occurrence, and the join that finds later ones is salted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.llm.corpus import (
    KEY,
    index_range,
    join_groups,
    join_sparse,
    with_document_key,
    with_results,
    without_positions,
)
from feedmill.storage.scratch import materialize

_WHITESPACE = " \t\v\f\r"


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove duplicate runs of ``window`` consecutive lines, keeping the first occurrence.

    Text is split on line feeds, and lines are trimmed and compared by a 96-bit hash. Blank lines
    are excluded from windows and never removed. Occurrences are ordered by ``doc_id`` and then by
    line number, so duplicates within a document are also removed.

    Returns every input row with the deduplicated ``text``, ``n_lines`` (non-blank lines before
    removal) and ``n_removed_lines``, replacing existing columns with these names. Null and empty
    texts and texts with too few lines are unchanged, and there is no limit on text length. Rows
    with the same id and text are treated as one document and get the same result. Other rows that
    share an id are ordered by text hash, and null ids sort last. Empty input gives empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one line")
    keyed_df = with_document_key(docs)
    windows_df = materialize(_hash_line_windows(keyed_df, window), "line-windows")
    lines_df = join_sparse(
        keyed_df, _find_duplicate_lines(windows_df), KEY, "left"
    ).withColumn("lines", _split_lines())

    lines, removed = F.col("lines"), F.col("removed")
    deduplicated_text = F.array_join(without_positions(lines, removed), "\n")
    return with_results(
        lines_df,
        {
            "text": F.when(removed.isNull(), F.col("row.text")).otherwise(
                deduplicated_text
            ),
            "n_lines": F.size(
                F.filter(lines, lambda line: _trim_line(line) != "")
            ).cast("bigint"),
            "n_removed_lines": F.coalesce(F.array_size(removed), F.lit(0)).cast(
                "bigint"
            ),
        },
    )


def _split_lines() -> Column:
    return F.split(F.coalesce("row.text", F.lit("")), "\n")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITESPACE))


def _hash_line_windows(keyed_df: DataFrame, window_size: int) -> DataFrame:
    """Return one row per window with its ``digest``, corpus position (``place``) and line numbers."""
    numbered_lines = F.transform(
        _split_lines(),
        lambda line, i: F.struct(i.alias("number"), _trim_line(line).alias("content")),
    )
    non_blank_df = keyed_df.select(
        *KEY, F.filter(numbered_lines, lambda line: line.content != "").alias("lines")
    )
    starts = index_range(F.size("lines") - window_size + 1)
    windows = F.transform(
        starts, lambda start: F.slice("lines", start + 1, window_size)
    )
    content = F.col("window.content")
    return non_blank_df.select(*KEY, F.explode(windows).alias("window")).select(
        F.struct(
            F.xxhash64(content).alias("long"), F.hash(content).alias("short")
        ).alias("digest"),
        F.struct(*KEY, F.col("window")[0].number.alias("line")).alias("place"),
        F.col("window.number").alias("numbers"),
    )


def _find_duplicate_lines(windows_df: DataFrame) -> DataFrame:
    """Return the line numbers covered by duplicate windows, for each document that has any."""
    counts_df = windows_df.groupBy("digest").agg(
        F.min("place").alias("earliest"), F.count("*").alias("occurrences")
    )
    repeated_df = counts_df.filter("occurrences > 1").drop("occurrences")
    duplicates_df = join_groups(windows_df, repeated_df, "digest").filter(
        "place > earliest"
    )
    duplicate_lines_df = duplicates_df.select(
        "place.doc", "place.version", F.explode("numbers").alias("line")
    )
    return duplicate_lines_df.groupBy(*KEY).agg(F.collect_set("line").alias("removed"))

"""Find and remove benchmark passages in training text, using DataFrame functions only.

The hashes of the benchmark's word n-grams are broadcast as a set, and every document n-gram is
looked up in it during the scan. The few candidates are then verified against the benchmark's
words, and nothing else is shuffled. The default broadcast limit fits two million n-grams as
hashes, or forty million as a Bloom filter, whose false positives are removed by the verification.
Raise the limit for a larger benchmark, or the join will shuffle all n-grams. If the benchmark's
words are too large to broadcast, the join salts passages that occur in many documents.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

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

# Every non-alphanumeric ASCII character is a word separator.
_IN_WORD = r"[\p{Alnum}\P{ASCII}]"
_SEPARATOR = r"[\p{ASCII}&&\P{Alnum}]"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, max_percent: int = 5
) -> DataFrame:
    """Find the words of each document that are covered by a benchmark n-gram.

    ``benchmark`` has ``item_id`` and ``text``. Its n-grams are all runs of ``window`` consecutive
    words in an item; a shorter item is one n-gram, and an item without words has none. Matching is
    case-insensitive for ASCII letters only.

    Every row is returned with ``n_words``, ``hit_words`` (0-based positions), ``n_hit``,
    ``item_ids`` (sorted as strings) and ``contaminated``, which is true if at least one word and at
    least ``max_percent`` percent of the words match. These replace columns of the same names.

    A null text has no words, and there is no limit on text length. Each row is evaluated on its own
    text, even if its id is null or duplicated. Duplicate items count once, and an item with a null
    id matches but isn't listed. Empty ``docs`` yields no rows, and an empty benchmark no hits.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    keyed_docs = with_document_key(docs)
    hits = _find_benchmark_hits(keyed_docs, _benchmark_windows(benchmark, window))
    # Count words before the join, so no text is shuffled if the caller selects only the metrics.
    counted = keyed_docs.withColumn(
        "n_words", F.regexp_count(_text(), F.lit(f"{_IN_WORD}+"))
    )
    n_words = F.col("n_words").cast("bigint")
    n_hit = F.coalesce(F.array_size("hit_words"), F.lit(0)).cast("bigint")
    return with_results(
        join_sparse(counted, hits, KEY, "left"),
        {
            "n_words": n_words,
            "hit_words": F.coalesce("hit_words", F.array()),
            "n_hit": n_hit,
            "item_ids": F.coalesce("item_ids", F.array()),
            "contaminated": (n_hit > 0) & (100 * n_hit >= max_percent * n_words),
        },
    )


def drop_contaminated(annotated: DataFrame) -> DataFrame:
    """Drop the contaminated documents from the output of ``find_contamination``."""
    return annotated.filter(~F.col("contaminated"))


def cut_benchmark_spans(annotated: DataFrame) -> DataFrame:
    """Remove the matched words from each text in the output of ``find_contamination``.

    A word is removed with its trailing separators. Null texts and texts without hits are unchanged.
    """
    hit_words = F.col("row.hit_words")
    word_pattern = F.lit(f"{_IN_WORD}+{_SEPARATOR}*")
    pieces = F.when(
        F.size(hit_words) > 0, F.regexp_extract_all(_text(), word_pattern, 0)
    )
    cleaned_text = F.concat(
        F.regexp_extract(_text(), f"^{_SEPARATOR}*", 0),
        F.array_join(without_positions(F.col("pieces"), hit_words), ""),
    )
    text = F.when(F.col("pieces").isNull(), F.col("row.text")).otherwise(cleaned_text)
    return with_results(
        with_document_key(annotated).withColumn("pieces", pieces), {"text": text}
    )


def _text() -> Column:
    return F.coalesce("row.text", F.lit(""))


def _words(text: Column) -> Column:
    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowercased, f"{_SEPARATOR}+"), "")


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per n-gram (``phrase``) of length ``width``."""
    starts = F.explode(index_range(F.size("words") - F.col("width") + 1))
    ngram = F.slice("words", F.col("start") + 1, F.col("width"))
    return df.withColumn("start", starts).withColumn("phrase", ngram).drop("words")


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct benchmark n-gram (``phrase``) with the ids of the items containing it."""
    items = benchmark.select(
        F.col("item_id").cast("string"), _words(F.col("text")).alias("words")
    )
    items = items.withColumn("width", F.least(F.array_size("words"), F.lit(window)))
    by_ngram = _explode_ngrams(items.filter(F.array_size("words") > 0)).groupBy(
        "phrase"
    )
    return materialize(
        by_ngram.agg(F.collect_set("item_id").alias("items")), "benchmark-windows"
    )


def _find_benchmark_hits(
    keyed_docs: DataFrame, benchmark_ngrams: DataFrame
) -> DataFrame:
    """Return the matched word positions and item ids of each document with at least one hit."""
    widths = sorted(
        width
        for (width,) in benchmark_ngrams.select(F.size("phrase")).distinct().collect()
    )
    words = keyed_docs.select(*KEY, _words(_text()).alias("words"))
    doc_ngrams = _explode_ngrams(
        words.withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
    )

    ngram_hash = F.xxhash64("phrase").alias("hash")
    benchmark_hashes = benchmark_ngrams.select(ngram_hash)
    candidates = join_sparse(
        doc_ngrams.select("*", ngram_hash), benchmark_hashes, ["hash"], "left_semi"
    )
    matches = join_groups(candidates, benchmark_ngrams, "phrase", costly=True)
    positions = F.sequence("start", F.col("start") + F.col("width") - 1)
    hit_positions = matches.select(
        *KEY, "items", F.explode(positions).alias("position")
    )
    return hit_positions.groupBy(*KEY).agg(
        F.sort_array(F.collect_set("position")).alias("hit_words"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
            "item_ids"
        ),
    )

"""Predefined jobs over a folder with the ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm.decontamination import find_contamination
from feedmill.llm.jaccard_join import near_duplicate_groups
from feedmill.llm.language_id import fit_language_model, identify_language
from feedmill.llm.line_dedup import remove_repeated_lines
from feedmill.llm.packing import pack_batches
from feedmill.llm.passage_dedup import remove_repeated_passages
from feedmill.llm.quality_cnn import classify_quality, fit_byte_cnn
from feedmill.llm.quality_rules import apply_quality_rules, fit_ngram_model
from feedmill.llm.sharding import read_shards, write_shards
from feedmill.llm.token_files import read_token_files, write_token_files
from feedmill.llm.tokens import Vocabulary, load_vocabulary
from feedmill.llm.training import is_held_out
from feedmill.sources.tables import table_path
from feedmill.storage.scratch import scratch_folder

SHARDS = 8

_LOWERED_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels of the training split, excluding held-out documents."""
    return read_table(spark, folder, "labels").filter(~is_held_out())


def default_vocabulary() -> Vocabulary:
    """Load the byte-level BPE tokenizer from ``TOKENIZER_DIR``, with end-of-document id 2."""
    return load_vocabulary("byte_bpe_50k.json", end_id=2)


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words, keeping the first occurrence."""
    deduped = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    return deduped.select("doc_id", "n_removed_words", "removed_spans", "text")


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group (5-word shingles, Jaccard >= 0.75)."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


# Assumes doc_id is unique.
JACCARD_JOIN_SQL = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))
    ]) AS shingle
    FROM docs WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n + b.n - shared)
), reached AS (
    SELECT doc_id, doc_id AS origin FROM docs
    UNION
    SELECT other, origin FROM reached JOIN links ON doc_id = one WHERE origin < other
)
SELECT doc_id, n AS n_shingles, min(origin) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, then read back each one's offset and checksum."""
    folder = scratch_folder(spark, "token-files")
    write_token_files(
        read_table(spark, sf_dir, "documents"), folder, default_vocabulary()
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum
    )


def sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to eight size-balanced shards and return each document's location.

    ``slot`` is the document's position in its shard. Shards are balanced by bytes, so the key alone
    does not determine the shard, and ``grown_shard`` (the shard after scaling to nine) is null.
    """
    folder = scratch_folder(spark, "shards")
    write_shards(read_table(spark, sf_dir, "documents"), folder, SHARDS)
    return read_shards(spark, folder).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into length-bucketed batches of token sequences."""
    return pack_batches(read_table(spark, sf_dir, "documents"), default_vocabulary())


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans, keeping the first occurrence."""
    deduped = remove_repeated_lines(read_table(spark, sf_dir, "documents"))
    return deduped.select("doc_id", "n_lines", "n_removed_lines", "text")


# Assumes doc_id is unique.
LINE_DEDUP_SQL = """
WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT doc_id, unnest(range(len(parts))) AS place, unnest(parts) AS line FROM split)
), runs AS (
    SELECT doc_id, place, list(place) OVER ahead AS places, list(content) OVER ahead AS run
    FROM lines WHERE content <> ''
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later AS (
    SELECT * FROM runs WHERE len(run) = 3
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(places) AS place, true AS removed FROM later
)
SELECT doc_id, count(*) FILTER (content <> '') AS n_lines, count(removed) AS n_removed_lines,
    CASE WHEN count(line) > 0 THEN
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), '')
    END AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, place)
GROUP BY doc_id
"""


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a byte-level CNN fitted on the training split."""
    docs = read_table(spark, sf_dir, "documents")
    scored = classify_quality(docs, fit_byte_cnn(docs, training_labels(spark, sf_dir)))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute quality metrics and flag the documents that pass the rules and the n-gram model."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit_ngram_model(docs, training_labels(spark, sf_dir))
    return apply_quality_rules(docs, model).drop("text")


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matching item ids."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


DECONTAMINATION_SQL = rf"""
WITH items AS (
    SELECT item_id::VARCHAR AS item,
        regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), windows AS (
    SELECT DISTINCT item, least(len(words), 13) AS width, unnest([
        array_to_string(words[i + 1:i + 13], ' ') FOR i IN range(greatest(len(words) - 12, 1))
    ]) AS phrase
    FROM items WHERE len(words) > 0
), phrases AS (
    SELECT row_no, unnest(range(len(words) - width + 1)) AS start, unnest([
        array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)
    ]) AS phrase
    FROM docs JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
), covered AS (
    SELECT row_no, item, unnest(range(start, start + width)) AS place
    FROM phrases JOIN windows USING (phrase)
), counted AS (
    SELECT row_no, doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
        count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256
    FROM docs LEFT JOIN covered USING (row_no) GROUP BY ALL
)
SELECT * EXCLUDE (row_no), n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM counted
"""

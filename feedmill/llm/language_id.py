"""Identify languages by words first, backing off to character n-grams for unknown words.

This is the HeLI method (Jauhiainen et al., 2016). A word in any language's vocabulary is scored by
its log frequency in each language. An out-of-vocabulary word is scored by the mean over its known
character 4-grams; if it has none, over its 3-grams, and so on. The language with the highest total
score is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm import arrays
from feedmill.llm.corpus import broadcast_if_small, with_fields
from feedmill.llm.texts import Columns, Texts, split_batches, map_texts, sanitize_text
from feedmill.storage.scratch import materialize

UNDETERMINED = "und"

# Feature kinds in backoff order: the whole word, then n-grams of decreasing length.
_WORD = 0
_FEATURE_KINDS = (_WORD, 4, 3, 2, 1)
# A feature missing from a language is treated as this many times rarer than the frequency cutoff.
_ABSENCE_PENALTY = 10
_COUNT_CHUNK_BYTES = 4 << 20


class _Features(NamedTuple):
    """Index of the known features of one kind, sorted by hash.

    A feature's gain is its log frequency minus the log frequency assigned to a missing feature.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's start offset and entry count (one entry per language that has it)."""
        indices = np.searchsorted(self.hashes, hashes)
        is_known = indices < len(self.hashes)
        is_known[is_known] = self.hashes[indices[is_known]] == hashes[is_known]
        return (
            self.offsets[indices],
            self.offsets[indices + is_known] - self.offsets[indices],
        )


class LanguageModel(NamedTuple):
    """A fitted model: the sorted language labels and a feature index for each feature kind."""

    languages: list[str]
    features: dict[int, _Features]

    def word_gains(self, words: pa.Array) -> np.ndarray:
        """Return a (language, word) score matrix. Words with no known features score 0."""
        gains = np.zeros((len(self.languages), len(words)), np.float32)
        unscored = np.arange(len(words))
        for kind in _FEATURE_KINDS:
            index = self.features[kind]
            hashes, offsets = _extract_features(words.take(unscored), kind)
            starts, counts = index.find(hashes)
            n_matches = arrays.sum_by_row(counts > 0, offsets)
            entries = arrays.concat_ranges(starts, counts)
            word_idx = np.repeat(arrays.row_indices(offsets), counts)
            flat_idx = index.languages[entries] * len(words) + unscored[word_idx]
            np.add.at(
                gains.ravel(),
                flat_idx,
                index.gains[entries] / n_matches[word_idx].astype(np.float32),
            )
            unscored = unscored[n_matches == 0]
        return gains


def fit_language_model(
    docs: DataFrame, language: str = "lang", max_features: int = 4_000_000
) -> LanguageModel:
    """Fit a model on the word and n-gram counts of documents with a non-null ``language``.

    Words are lowercased runs of Unicode letters and marks. Rows are not deduplicated. The model is
    sent to every task, so its size is capped at ``max_features``, split evenly across languages and
    feature kinds. A table with capacity ``n`` keeps features with a frequency of at least
    ``1 / n``. Rarer words fall back to n-grams.
    """
    labelled_df = docs.select(
        F.col(language).cast("string").alias("lang"),
        sanitize_text("text").alias("text"),
    ).dropna()
    word_counts = labelled_df.mapInArrow(
        _count_words, "lang string, word string, n bigint"
    )
    word_counts = word_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    feature_counts = word_counts.mapInArrow(
        _count_features, "lang string, kind int, hash bigint, n bigint"
    )
    feature_counts = materialize(
        feature_counts.groupBy("lang", "kind", "hash").agg(F.sum("n").alias("n")),
        "langs",
    )

    totals = broadcast_if_small(
        feature_counts.groupBy("lang", "kind").agg(F.sum("n").alias("total")), "langs"
    )
    languages = sorted(row.lang for row in totals.select("lang").distinct().collect())
    min_frequency = max(len(languages), 1) * len(_FEATURE_KINDS) / max_features
    frequency = F.col("n") / F.col("total")
    features = feature_counts.join(totals, ["lang", "kind"]).filter(
        frequency >= min_frequency
    )
    gain = F.ln(frequency * _ABSENCE_PENALTY / min_frequency).cast("float")
    features = features.select("kind", "hash", "lang", gain.alias("gain")).toArrow()
    indexes = {
        kind: _build_feature_index(features.filter(pc.field("kind") == kind), languages)
        for kind in _FEATURE_KINDS
    }
    return LanguageModel(languages, indexes)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its normalised likelihood ``score``.

    Existing columns with these names are replaced. Predictions depend only on the row's text, which
    is never truncated, so null and duplicate ids have no effect. Null texts and texts without
    letters get ``und`` with score 0, as do all texts if the model has no languages. Ties go to the
    first language in sort order. Empty input gives empty output. No shuffle is required.
    """

    def predict_batch(strings: pa.Array) -> Columns:
        words, offsets = _extract_words(strings)
        word_ids = words.indices.to_numpy()
        scores = [
            arrays.sum_by_row(gains[word_ids], offsets)
            for gains in model.word_gains(words.dictionary)
        ]
        scores = np.array(scores or [np.zeros(len(strings))])
        texts = Texts.of(strings)
        is_scorable = (arrays.sum_by_row(texts.is_letter(), texts.offsets) > 0) & bool(
            model.languages
        )
        predictions = np.where(is_scorable, scores.argmax(axis=0), len(model.languages))
        return {
            "lang_pred": pa.array([*model.languages, UNDETERMINED]).take(predictions),
            "score": is_scorable / np.exp(scores - scores.max(axis=0)).sum(axis=0),
        }

    return with_fields(docs, map_texts(predict_batch, "lang_pred string, score double"))


def _extract_words(strings: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    texts = Texts.of(pc.utf8_lower(strings))
    words = texts.runs(texts.is_letter("LM"))
    return texts.strings(words).dictionary_encode(), words.offsets


def _extract_features(words: pa.Array, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Return feature hashes and their per-word offsets.

    For n > 1, words are padded with spaces so that n-grams capture word boundaries.
    """
    if kind == _WORD:
        data, bounds = arrays.unpack_bytes(words)
        hashes = arrays.hash_spans(data, bounds[:-1], bounds[1:])
        offsets = np.arange(len(bounds))
    else:
        padding = " " if kind > 1 else ""
        padded = Texts.of(
            pc.binary_join_element_wise(padding, words.cast(pa.string()), padding, "")
        )
        chars = padded.characters()
        ngram_starts, offsets = chars.windows(kind)
        starts = chars.starts[ngram_starts]
        ends = chars.ends[ngram_starts + kind - 1]
        hashes = arrays.hash_spans(padded.data, starts, ends)
    return hashes.view(np.int64), offsets


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            for chunk in split_batches([lang_batch], size=_COUNT_CHUNK_BYTES):
                words, _ = _extract_words(chunk["text"])
                counts = np.bincount(words.indices.to_numpy())
                langs = pa.repeat(lang, len(counts))
                yield pa.record_batch(
                    {"lang": langs, "word": words.dictionary, "n": counts}
                )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "word"):
        for kind in _FEATURE_KINDS:
            hashes, offsets = _extract_features(chunk["word"], kind)
            occurrences = pa.table(chunk.select(["lang", "n"])).take(
                arrays.row_indices(offsets)
            )
            occurrences = occurrences.append_column("hash", pa.array(hashes))
            sums = occurrences.group_by(["lang", "hash"], use_threads=False).aggregate(
                [("n", "sum")]
            )
            kinds = pa.array(np.full(sums.num_rows, kind, np.int32))
            counts = {
                "lang": sums["lang"],
                "kind": kinds,
                "hash": sums["hash"],
                "n": sums["n_sum"],
            }
            yield from pa.table(counts).to_batches()


def _build_feature_index(features: pa.Table, languages: list[str]) -> _Features:
    features = features.sort_by("hash")
    hashes = features["hash"].to_numpy()
    offsets = arrays.run_offsets(hashes)
    language_ids = pc.index_in(
        features["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    return _Features(
        hashes[offsets[:-1]], offsets, language_ids, features["gain"].to_numpy()
    )

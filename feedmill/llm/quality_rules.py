"""Filter documents with heuristic rules and a calibrated linear model over hashed n-grams.

The rules reject clearly unusable documents: too few words, or too many repeated words. The rest
are scored by a logistic regression on the relative frequencies of word unigrams, word bigrams and
character n-grams, hashed into a fixed-size feature space. Scores are converted to probabilities by
Platt scaling on held-out labelled rows, so that a threshold has the same meaning for every fitted
model.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmill.llm import arrays
from feedmill.llm.corpus import with_fields
from feedmill.llm.texts import (
    Columns,
    Spans,
    Texts,
    code_points,
    split_batches,
    map_texts,
)
from feedmill.llm.training import Sample, labelled_sample

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WINDOW = 8

_TABLE_BITS = 18
_CHARACTER_ORDERS = (1, 2, 3)
# An odd number close to 2**32 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = np.uint32(2654435761)

_EPOCHS, _LEARNING_RATE = 6, 3.0
_CALIBRATION_SHARE = 5

_RESULT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, probability double, kept boolean"
)


class Thresholds(NamedTuple):
    """Quality thresholds a document must meet to be kept."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


class NgramModel(NamedTuple):
    """Hashed n-gram weights, with the Platt slope and intercept that map margins to log odds."""

    weights: np.ndarray
    slope: float
    intercept: float

    def probabilities(
        self, texts: Texts, words: Spans, word_hashes: np.ndarray
    ) -> np.ndarray:
        """Return the probability of label 1 for each text, given its words and their hashes."""
        margins = sum(
            arrays.sum_by_row(self.weights[indices], offsets)
            / np.maximum(np.diff(offsets), 1)
            for indices, offsets in _hash_ngrams(texts, words, word_hashes)
        )
        return arrays.sigmoid(self.slope * margins + self.intercept)


def fit_ngram_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 5000,
    max_bytes: int = 32 << 20,
) -> NgramModel:
    """Train the model on a random sample of the documents labelled 0 or 1 in ``labels``.

    ``max_rows`` and ``max_bytes`` cap the sample; see ``labelled_sample`` for edge cases. A fifth
    of the sample is held out for calibration. Without labelled rows, every probability is 0.5.
    """
    return _train(labelled_sample(docs, labels, label_col, max_rows, max_bytes))


def apply_quality_rules(
    docs: DataFrame, model: NgramModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add quality metrics and filter flags, replacing existing columns of the same names.

    - ``n_words`` and ``word_chars``: words split on ASCII whitespace, and their code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text.
    - ``base_failed``: the text has too few words, or too many repeated words.
    - ``probability``, from the model, and ``kept``: passes the rules and ``min_probability``.

    Results depend only on the row's full, untruncated text, so null and duplicate ids have no
    effect. Null text is treated as empty, and empty text has zero counts and fails. Thresholds
    are inclusive. Empty input gives empty output. No shuffle is required.
    """

    def compute_metrics(strings: pa.Array) -> Columns:
        texts = Texts.of(strings)
        words = texts.words()
        word_hashes = texts.hashes(words)
        repeat_counts = _count_repeated_words(words, word_hashes)
        failed = words.counts < thresholds.min_words
        failed |= 100 * repeat_counts > thresholds.max_repeat_percent * words.counts
        probabilities = model.probabilities(texts, words, word_hashes)
        continuations = arrays.sum_by_row(
            texts.data & np.uint8(0xC0) == 0x80, texts.offsets
        )
        return {
            "n_words": words.counts,
            "word_chars": arrays.sum_by_row(words.ends - words.starts, words.offsets)
            - continuations,
            "n_symbols": arrays.sum_by_row(_SYMBOLS[texts.data], texts.offsets),
            "n_dup_lines": _count_duplicate_lines(texts, words),
            "n_repeat_words": repeat_counts,
            "base_failed": failed,
            "probability": probabilities,
            "kept": ~failed & (probabilities >= thresholds.min_probability),
        }

    return with_fields(docs, map_texts(compute_metrics, _RESULT_SCHEMA))


def _count_duplicate_lines(texts: Texts, words: Spans) -> np.ndarray:
    lines = texts.runs(texts.data != ord("\n"))
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    row_ids = arrays.row_indices(lines.offsets)[has_words]
    _, first_indices = np.unique(
        texts.hashes(lines)[has_words] + arrays.mix64(row_ids), return_index=True
    )
    return np.bincount(np.delete(row_ids, first_indices), minlength=len(words.counts))


def _count_repeated_words(words: Spans, word_hashes: np.ndarray) -> np.ndarray:
    starts, offsets = words.windows(_REPEAT_WINDOW)
    window_hashes = arrays.hash_windows(word_hashes, _REPEAT_WINDOW)[starts]
    repeat_starts = starts[
        arrays.is_repeated(window_hashes + arrays.mix64(arrays.row_indices(offsets)))
    ]
    repeat_mask = np.zeros(len(word_hashes), bool)
    for i in range(_REPEAT_WINDOW):
        repeat_mask[repeat_starts + i] = True
    return arrays.sum_by_row(repeat_mask, words.offsets)


def _hash_ngrams(
    texts: Texts, words: Spans, word_hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the feature indices of all occurrences and per-text offsets.

    An n-gram starts at every word or character and is zero-padded past the end of its text.
    """
    yield (word_hashes >> 64 - _TABLE_BITS).astype(np.int32), words.offsets
    # Hashing the difference maps all doubled words to one feature, so repetition can be learned.
    bigram_hashes = arrays.mix64(word_hashes - _next_values(word_hashes, words.offsets))
    yield (bigram_hashes >> 64 - _TABLE_BITS).astype(np.int32), words.offsets

    offsets = arrays.lengths_to_offsets(
        arrays.sum_by_row(texts.data & np.uint8(0xC0) != 0x80, texts.offsets)
    )
    characters = code_points(texts.data)
    ngram_hashes = np.zeros(len(characters), np.uint32)
    for order in range(1, max(_CHARACTER_ORDERS) + 1):
        ngram_hashes = (ngram_hashes + characters + np.uint32(1)) * _MULTIPLIER
        if order in _CHARACTER_ORDERS:
            yield (ngram_hashes >> 32 - _TABLE_BITS).view(np.int32), offsets
        characters = _next_values(characters, offsets)


def _next_values(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each element's successor within its text, or zero for the last element."""
    shifted = np.roll(values, -1)
    shifted[offsets[1:][np.diff(offsets) > 0] - 1] = 0
    return shifted


def _feature_rows(strings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse vector per text, as feature indices and their relative frequencies."""
    for chunk in split_batches([pa.record_batch({"text": strings})]):
        texts = Texts.of(chunk["text"])
        words = texts.words()
        ngrams_by_type = list(_hash_ngrams(texts, words, texts.hashes(words)))
        for row in range(chunk.num_rows):
            row_ngrams = [
                ids[offsets[row] : offsets[row + 1]] for ids, offsets in ngrams_by_type
            ]
            freqs = np.concatenate(
                [np.full(len(ids), 1 / max(len(ids), 1)) for ids in row_ngrams]
            )
            indices, inverse = np.unique(
                np.concatenate(row_ngrams), return_inverse=True
            )
            yield indices, np.bincount(inverse, freqs).astype(np.float32)


def _train(sample: Sample) -> NgramModel:
    """Fit the weights with AdaGrad, one document at a time, then calibrate the model."""
    rows = list(_feature_rows(sample.texts))
    n_holdout = len(rows) // _CALIBRATION_SHARE
    weights = np.zeros(1 << _TABLE_BITS)
    grad_sq_sums = np.full(1 << _TABLE_BITS, 1e-4)
    bias = sample.prior_logit
    for _ in range(_EPOCHS):
        for (indices, freqs), label in zip(rows[n_holdout:], sample.labels[n_holdout:]):
            grad = (
                arrays.sigmoid((weights[indices] * freqs).sum() + bias) - label
            ) * freqs
            grad_sq_sums[indices] += grad**2
            weights[indices] -= _LEARNING_RATE * grad / np.sqrt(grad_sq_sums[indices])
    margins = np.array(
        [(weights[indices] * freqs).sum() for indices, freqs in rows[:n_holdout]]
    )
    return NgramModel(
        weights.astype(np.float32),
        *_fit_platt_scaling(margins, sample.labels[:n_holdout], bias),
    )


def _fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, bias: float
) -> tuple[float, float]:
    """Fit slope and intercept to Platt's smoothed targets, regularised towards ``(1, bias)``."""
    n_pos = labels.sum()
    n_neg = len(labels) - n_pos
    targets = np.where(labels > 0, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, bias])
    # Use an upper bound on the Hessian of the loss so that steps never overshoot.
    step_matrix = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    coefs, step = prior.copy(), np.ones(2)
    while np.abs(step).max() > 1e-7:
        step = step_matrix @ (
            inputs.T @ (arrays.sigmoid(inputs @ coefs) - targets) + coefs - prior
        )
        coefs -= step
    return float(coefs[0]), float(coefs[1])

"""Score document quality with a small byte-level convolutional network.

Each document is split into overlapping chunks that cover the full text. Each chunk passes through
a byte embedding, a 1D convolution, global max pooling and a hidden layer, and the mean of the chunk
logits gives one probability. The filters span only a few bytes and can't detect repeated words, so
each byte also has a repetition flag (``echo``), set if the byte n-gram ending there also occurred
shortly before.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmill.llm import arrays
from feedmill.llm.corpus import with_fields
from feedmill.llm.texts import Columns, Texts, map_texts
from feedmill.llm.training import Sample, labelled_sample

_CHUNK, _STRIDE = 128, 116
_EMBEDDING = 8
_FILTER_WIDTH = 4
_FILTERS = 24
_HIDDEN = 16
_ECHO_BYTES, _ECHO_REACH = 8, 32
_PADDING = 256
_SYMBOLS = _PADDING + 1

_CHUNKS_PER_BATCH = 64
_DOCS_PER_STEP = 32
_CHUNKS_PER_DOC = 6
_LEARNING_RATE = 0.02


class ByteCnn(NamedTuple):
    """The network's weights. Gradients use the same structure."""

    embedding: np.ndarray
    echo: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, strings: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        chunks = _Chunks.of(Texts.of(strings))
        logits = np.zeros(len(chunks.starts))
        for start in range(0, len(logits), _CHUNKS_PER_BATCH):
            batch_slice = slice(start, start + _CHUNKS_PER_BATCH)
            conv_output = self._patches(chunks.symbols(batch_slice)) @ self.filters
            logits[batch_slice] = self._describe(conv_output.max(axis=0)) @ self.output
        total_lengths = np.maximum(arrays.sum_by_row(chunks.lengths, chunks.offsets), 1)
        mean_logits = (
            arrays.sum_by_row(logits * chunks.lengths, chunks.offsets) / total_lengths
        )
        return arrays.sigmoid(mean_logits + self.output_bias)

    def gradient(self, symbols: np.ndarray, labels: np.ndarray) -> ByteCnn:
        """Compute the gradient of the mean log loss. All documents must have the same chunk count."""
        patches = self._patches(symbols)
        conv_output = patches @ self.filters
        max_indices = conv_output.argmax(axis=0)[None]
        pooled = np.take_along_axis(conv_output, max_indices, axis=0)[0]
        hidden_output = self._describe(pooled)
        logits = (hidden_output @ self.output).reshape(len(labels), -1)
        errors = (
            arrays.sigmoid(logits.mean(axis=1) + self.output_bias) - labels
        ) / len(labels)

        grad_logits = np.repeat(errors / logits.shape[1], logits.shape[1])
        grad_hidden = np.outer(grad_logits, self.output) * (1 - hidden_output**2)
        grad_conv = np.zeros_like(conv_output)
        np.put_along_axis(
            grad_conv, max_indices, (grad_hidden @ self.hidden.T)[None], axis=0
        )
        grad_patches = (grad_conv @ self.filters.T).reshape(-1, _EMBEDDING)
        symbol_ids = _convolution_windows(symbols).ravel()
        grad_symbols = np.stack(
            [np.bincount(symbol_ids, grad, 2 * _SYMBOLS) for grad in grad_patches.T],
            axis=1,
        )
        return ByteCnn(
            embedding=grad_symbols[:_SYMBOLS] + grad_symbols[_SYMBOLS:],
            echo=grad_symbols[_SYMBOLS:].sum(axis=0),
            filters=np.tensordot(patches, grad_conv, axes=([0, 1], [0, 1])),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=hidden_output.T @ grad_logits,
            output_bias=errors.sum(keepdims=True),
        )

    def _patches(self, symbols: np.ndarray) -> np.ndarray:
        """Return the concatenated embeddings of each convolution window, by position and chunk."""
        embedding_table = np.concatenate([self.embedding, self.embedding + self.echo])
        windows = _convolution_windows(symbols)
        return embedding_table.take(windows, axis=0).reshape(*windows.shape[:2], -1)

    def _describe(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)


def fit_byte_cnn(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 4000,
    max_bytes: int = 32 << 20,
    steps: int = 250,
) -> ByteCnn:
    """Train the network on a random sample of the documents labelled 0 or 1 in ``labels``.

    ``max_rows`` and ``max_bytes`` limit the sample size; see ``labelled_sample`` for edge cases.
    Each of the ``steps`` samples a mini-batch of documents and random chunks from each. Without any
    labelled text, the network gives every document the same score: 0.5 if there are no labels
    either.
    """
    return _train(labelled_sample(docs, labels, label, max_rows, max_bytes), steps)


def classify_quality(
    docs: DataFrame, network: ByteCnn, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Existing columns with these names are replaced. Scores depend only on the row's text, which is
    never truncated, so null and duplicate ids have no effect. Null and empty texts are scored from
    the output bias alone. Empty input gives empty output. No shuffle is required.
    """

    def predict_batch(strings: pa.Array) -> Columns:
        scores = network.probabilities(strings)
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return with_fields(docs, map_texts(predict_batch, "score double, predicted int"))


class _Chunks(NamedTuple):
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> _Chunks:
        """Split each text into overlapping chunks, aligning the last chunk with the text's end."""
        sizes = np.diff(texts.offsets)
        last_starts = np.maximum(sizes - _CHUNK, 0)
        counts = np.where(sizes > 0, 1 + (last_starts + _STRIDE - 1) // _STRIDE, 0)
        offsets = arrays.lengths_to_offsets(counts)
        text_idx = arrays.row_indices(offsets)
        local_starts = np.minimum(
            _STRIDE * arrays.concat_ranges(np.zeros_like(counts), counts),
            last_starts[text_idx],
        )
        lengths = np.minimum(sizes, _CHUNK)[text_idx]
        return cls(texts.data, texts.offsets[text_idx] + local_starts, lengths, offsets)

    def symbols(self, indices: slice | np.ndarray) -> np.ndarray:
        """Return the padded bytes of the selected chunks as a (position, chunk) matrix.

        Bytes with the repetition flag set are offset by ``_SYMBOLS``.
        """
        position = np.arange(_CHUNK)[:, None]
        is_valid = position < self.lengths[indices]
        chunk_bytes = self.data.take(self.starts[indices] + position, mode="clip")

        ngram_count = _CHUNK - _ECHO_BYTES + 1
        ngrams = np.zeros((ngram_count, chunk_bytes.shape[1]), np.uint64)
        for offset in range(_ECHO_BYTES):
            ngrams <<= 8
            ngrams |= chunk_bytes[offset : offset + ngram_count]
        is_repeat = np.zeros(chunk_bytes.shape, bool)
        for distance in range(1, _ECHO_REACH + 1):
            is_repeat[_ECHO_BYTES - 1 + distance :] |= (
                ngrams[distance:] == ngrams[:-distance]
            )
        return np.where(
            is_valid, chunk_bytes + is_repeat * np.int16(_SYMBOLS), _PADDING
        )


def _convolution_windows(symbols: np.ndarray) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(symbols, _FILTER_WIDTH, axis=0)


def _init_network(rng: np.random.Generator, prior_logit: float) -> ByteCnn:
    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    return ByteCnn(
        embedding=init_weights(0.2, _SYMBOLS, _EMBEDDING),
        echo=init_weights(0.2, _EMBEDDING),
        filters=init_weights(0.2, _FILTER_WIDTH * _EMBEDDING, _FILTERS),
        hidden=init_weights(0.2, _FILTERS, _HIDDEN),
        hidden_bias=init_weights(0, _HIDDEN),
        output=init_weights(0, _HIDDEN),
        output_bias=np.full(1, prior_logit, np.float32),
    )


def _train(sample: Sample, steps: int) -> ByteCnn:
    """Train with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    network = _init_network(rng, sample.prior_logit)
    chunks = _Chunks.of(Texts.of(sample.texts))
    non_empty_docs = np.flatnonzero(np.diff(chunks.offsets))
    if not len(non_empty_docs):
        return network

    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step in range(1, steps + 1):
        doc_idx = rng.choice(non_empty_docs, _DOCS_PER_STEP)
        chunk_doc_idx = np.repeat(doc_idx, _CHUNKS_PER_DOC)
        chunk_idx = rng.integers(
            chunks.offsets[chunk_doc_idx], chunks.offsets[chunk_doc_idx + 1]
        )
        grads = network.gradient(chunks.symbols(chunk_idx), sample.labels[doc_idx])
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network

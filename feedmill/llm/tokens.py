"""Tokenize documents using a ``tokenizers`` library tokenizer file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedmill.llm import arrays
from feedmill.llm.corpus import key_columns
from feedmill.llm.texts import Texts, split_batches, sanitize_text
from feedmill.session import session_settings
from feedmill.storage.scratch import materialize

_CHUNK_BYTES = 4 << 20
_CALL_BYTES = 16 << 10
_CACHE_BYTES = 24 << 20
# Keep Arrow batches small to leave worker memory for the word cache.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_CHUNK_BYTES)}


class Vocabulary(NamedTuple):
    """A tokenizer's JSON definition, vocabulary size and end-of-document token id."""

    definition: str
    size: int
    end_id: int
    splits_at_blanks: bool

    @property
    def dtype(self) -> np.dtype:
        """The token id dtype: little-endian uint16 if every id fits, otherwise uint32."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")


def load_vocabulary(
    filename: str, end_id: int, directory: str | None = None
) -> Vocabulary:
    """Load a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The definition is serialized with the tasks, so executors don't need the file.
    """
    definition = Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
        "utf-8"
    )
    size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    return Vocabulary(
        definition, size, end_id, _can_split_on_words(json.loads(definition))
    )


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document without truncation and materialize the result in scratch storage.

    The end-of-document id is appended; no other special tokens are added. Returns the corpus key,
    ``doc_id``, ``n_tokens`` and ``token_ids`` (the raw bytes of a ``vocabulary.dtype`` array).
    Null and empty texts produce only the end-of-document id.
    """
    doc_id = F.col("doc_id").cast("bigint")
    text = sanitize_text("text").alias("text")
    texts = docs.select(*key_columns(), doc_id, text)
    schema = (
        "doc bigint, version bigint, doc_id bigint, n_tokens bigint, token_ids binary"
    )
    # Python workers reuse their copy of a broadcast across tasks, which preserves the word cache.
    per_worker = docs.sparkSession.sparkContext.broadcast({})
    tokens = texts.mapInArrow(
        partial(_tokenize_partition, vocabulary, per_worker), schema
    )
    with session_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        return materialize(tokens, "tokens", compression="zstd")


def _tokenize_partition(
    vocabulary: Vocabulary, per_worker: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, size=_CHUNK_BYTES):
        if not per_worker.value:
            per_worker.value["encoder"] = _Encoder(vocabulary)
        ids, offsets = per_worker.value["encoder"].encode(batch["text"])
        ids = np.insert(ids, offsets[1:], vocabulary.end_id)
        offsets = offsets + np.arange(len(offsets))
        encoded = batch.drop_columns("text").append_column(
            "n_tokens", pa.array(np.diff(offsets))
        )
        yield encoded.append_column("token_ids", arrays.pack_bytes(ids, offsets))


def _can_split_on_words(definition: dict) -> bool:
    """Return whether splitting a text at ``_word_bounds`` leaves its token ids unchanged.

    This holds for plain byte-level BPE, whose regex prevents merges across those boundaries.
    """
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition.get("normalizer")
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in definition["added_tokens"]
        )
    )


def _word_bounds(texts: Texts) -> np.ndarray:
    """Return the byte offsets of word boundaries, including the start and end of each text.

    Splits before a space or newline that follows a letter or visible ASCII character, and before
    a period or comma that follows a-z.
    """
    before, after = texts.data[:-1], texts.data[1:]
    is_visible = texts.is_letter()[:-1] | (
        before - np.uint8(ord("!")) <= ord("~") - ord("!")
    )
    mask = np.zeros(len(texts.data) + 1, bool)
    mask[1:-1] = is_visible & ((after == ord(" ")) | (after == ord("\n")))
    mask[1:-1] |= (before - np.uint8(ord("a")) < 26) & (
        (after == ord(".")) | (after == ord(","))
    )
    mask[texts.offsets] = True
    return np.flatnonzero(mask)


class _Encoder:
    """Per-worker tokenizer that caches token ids by word when splitting on words is safe."""

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        token_to_id = self._tokenizer.get_vocab(with_added_tokens=False)
        self._token_bytes = np.zeros(vocabulary.size, np.int64)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._forget()

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit them."""
        if not self._vocabulary.splits_at_blanks:
            encoded = [self._ids(text) for text in strings.to_pylist()]
            return np.concatenate(encoded), arrays.lengths_to_offsets(
                np.array(list(map(len, encoded)))
            )

        texts = Texts.of(strings)
        bounds = _word_bounds(texts)
        words = (
            arrays.pack_bytes(texts.data, bounds).view(pa.string()).dictionary_encode()
        )

        cache_indices = self._look_up(words.dictionary)[words.indices.to_numpy()]
        ids, offsets = arrays.unpack_bytes(self._known_ids.take(cache_indices))
        offsets = offsets[np.searchsorted(bounds, texts.offsets)]
        return (
            ids.view(self._vocabulary.dtype),
            offsets // self._vocabulary.dtype.itemsize,
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct ``words``, encoding and caching any misses."""
        if self._known.nbytes > _CACHE_BYTES:
            self._forget()
        matches = pc.index_in(self._known, words)
        indices = np.full(len(words), -1, np.int32)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._known) + np.arange(len(misses))
        if len(misses):
            self._learn(words.take(misses))
        return indices

    def _learn(self, words: pa.Array) -> None:
        sizes = pc.binary_length(words).to_numpy()
        chunks = (
            words[span].to_numpy(False)
            for span in arrays.slice_by_size(sizes, _CALL_BYTES)
        )
        ids = np.concatenate([self._ids(chunk.tolist()) for chunk in chunks])
        byte_offsets = arrays.lengths_to_offsets(self._token_bytes[ids])
        ids_by_word = arrays.pack_bytes(
            ids, np.searchsorted(byte_offsets, arrays.lengths_to_offsets(sizes))
        )
        self._known_ids = pa.concat_arrays([self._known_ids, ids_by_word])
        self._known = pa.concat_arrays([self._known, words])
        pa.default_memory_pool().release_unused()

    def _ids(self, text: str | list[str]) -> np.ndarray:
        """Encode a text, or a pre-tokenized list of words independently of each other."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, self._vocabulary.dtype)

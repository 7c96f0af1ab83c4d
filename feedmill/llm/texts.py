"""Represent a batch of texts as one byte array for vectorised splitting and hashing."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from feedmill.llm import arrays

# Intermediate arrays need tens of bytes per byte of text, so texts are processed in chunks.
CHUNK_BYTES = 1 << 20

Columns = Mapping[str, np.ndarray | pa.Array]


class Spans(NamedTuple):
    """Byte ranges, such as words, with ``offsets`` giving the index of each text's first span."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Number of spans in each text."""
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and offsets of each text's sliding ``width``-span windows."""
        counts = np.maximum(self.counts - width + 1, 0)
        return arrays.concat_ranges(
            self.offsets[:-1], counts
        ), arrays.lengths_to_offsets(counts)


class Texts(NamedTuple):
    """Concatenated UTF-8 bytes of a batch of texts, with the start offset of each text."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Texts:
        return cls(*arrays.unpack_bytes(strings))

    def ascii_lower(self) -> Texts:
        """Return the texts with A-Z lowercased and all other characters unchanged."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data | is_upper.view(np.uint8) << 5, self.offsets)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes within each text where ``mask`` is true."""
        continues_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def words(self) -> Spans:
        """Return word spans, split on ASCII whitespace (0x20 and 0x09 to 0x0D)."""
        return self.runs((self.data != 0x20) & (self.data - np.uint8(0x09) > 4))

    def is_letter(self, categories: str = "L") -> np.ndarray:
        """Return a byte mask of Unicode letters; pass "LM" to include combining marks."""
        mask = (self.data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
        non_ascii = np.flatnonzero(self.data >= 0x80)
        points, inverse = np.unique(
            code_points(self.data[non_ascii]), return_inverse=True
        )
        in_category = [
            unicodedata.category(chr(point))[0] in categories for point in points
        ]
        char_indices = np.cumsum(self.data[non_ascii] >= 0xC0) - 1
        mask[non_ascii] = np.array(in_category, bool)[inverse][char_indices]
        return mask

    def characters(self) -> Spans:
        """Return one span per code point."""
        starts = np.flatnonzero(self.data & np.uint8(0xC0) != 0x80)
        ends = np.append(starts, len(self.data))[1:]
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, spans: Spans) -> np.ndarray:
        return arrays.hash_spans(self.data, spans.starts, spans.ends)

    def strings(self, spans: Spans) -> pa.Array:
        """Return the spans as an Arrow string array. Spans must not overlap."""
        boundaries = np.append(
            np.column_stack([spans.starts, spans.ends]), len(self.data)
        )
        with_gaps = arrays.pack_bytes(self.data, boundaries).view(pa.string())
        return with_gaps.take(np.arange(0, len(with_gaps), 2))


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into an array of code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def sanitize_text(text: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``size`` bytes, measured on a string or binary column."""
    for batch in batches:
        for row_slice in arrays.slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), size
        ):
            yield batch[row_slice]
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def map_texts(
    func: Callable[[pa.Array], Columns], schema: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` to chunks of texts in an Arrow UDF and return a struct column of results."""
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_batch(strings: pa.Array) -> pa.Array:
        chunks = split_batches([pa.record_batch({"text": strings})])
        results = [
            pa.record_batch(func(chunk["text"]), pa.schema(fields)) for chunk in chunks
        ]
        return pa.concat_batches(results).to_struct_array()

    return F.arrow_udf(process_batch, return_type)(sanitize_text(text))

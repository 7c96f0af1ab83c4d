"""Hashing and ragged-array arithmetic in numpy, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The odd constants of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64-bit hashes, one to one."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _MIX_A
    mixed ^= mixed >> 27
    mixed *= _MIX_B
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all bytes of each ``data[start:end]``, read eight at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64)

    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    owner = np.repeat(long, further)
    step = concat_ranges(np.ones_like(further), further)
    at = starts[owner] + 8 * step
    rest = mix64(eights[at] & _LOW_BYTE_MASKS[np.minimum(ends[owner] - at, 8)]) ^ mix64(
        step
    )
    hashes[long] += sum_by_row(mix64(rest), lengths_to_offsets(further))
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every ``width`` consecutive hashes, by the place of the first."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for step in range(1, width):
        combined *= _GOLDEN_RATIO_64
        combined += hashes[step : step + count]
    return mix64(combined)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths start when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of every value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` of every row, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of every row's values, which is 0 for an empty row."""
    dtype = {"b": np.int64, "f": np.float64}.get(values.dtype.kind, values.dtype)
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    filled = np.flatnonzero(np.diff(offsets))
    totals[filled] = np.add.reduceat(values, offsets[filled], axis=0, dtype=dtype)
    return totals


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs within which no key changes."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once, their first occurrence included."""
    order = np.argsort(values)
    counts = np.diff(run_offsets(values[order]))
    repeated = np.empty(len(values), bool)
    repeated[order] = np.repeat(counts > 1, counts)
    return repeated


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut rows into slices of about ``budget`` in total size. A row is never split."""
    bounds = run_offsets(lengths_to_offsets(sizes)[:-1] // budget)
    return map(slice, bounds[:-1].tolist(), bounds[1:].tolist())


def unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary array, end to end, and the offsets of its rows."""
    _, offsets, data = (wide := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary array whose rows hold the memory of ``values[start:end]``."""
    buffers = [offsets.astype(np.int64) * values.itemsize, np.ascontiguousarray(values)]
    buffers = [None, *map(pa.py_buffer, buffers)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a list array, end to end, and the offsets of its rows. Null is empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """A list array whose rows are ``values[start:end]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Turn log odds into probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)

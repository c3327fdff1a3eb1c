"""NumPy helpers for ragged arrays: many short sequences stored in one flat array.

Sequence `i` is `values[offsets[i]:offsets[i + 1]]`, as in an Arrow list array.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Values per chunk, small enough for intermediate arrays to stay in the CPU cache.
CACHED_VALUES = 1 << 15
# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Hash integers to 64 bits with SplitMix64. Each salt selects a different bijection."""
    salts = np.atleast_1d(salt).astype(np.uint64) + np.uint64(1)
    hashes = values.astype(np.uint64, copy=False) + salts * _INCREMENT
    shifted = np.empty_like(hashes)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= np.right_shift(hashes, shift, out=shifted)
        hashes *= multiplier
    hashes ^= np.right_shift(hashes, 31, out=shifted)
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def sequence_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_sequence(offsets: np.ndarray) -> np.ndarray:
    """Return each value's position within its sequence."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def pieces(
    values: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of whole sequences, each at most one sequence plus `CACHED_VALUES` values."""
    for start, stop in pairwise(run_offsets(offsets[1:] // CACHED_VALUES)):
        yield values[offsets[start] : offsets[stop]], offsets[
            start : stop + 1
        ] - offsets[start]


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence along the last axis. Empty sequences sum to 0."""
    non_empty = np.diff(offsets) > 0
    totals = np.zeros((*values.shape[:-1], len(non_empty)), values.dtype)
    totals[..., non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], -1, values.dtype
    )
    return totals


def unique_per_sequence(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each sequence of 32-bit values, returning the values and new offsets."""
    packed = np.sort(sequence_indices(offsets) << 32 | values.astype(np.int64))
    packed = packed[run_offsets(packed)[:-1]]
    return packed.astype(np.uint32), np.searchsorted(
        packed, np.arange(len(offsets)) << 32
    )


def dictionary_encode_sets(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode 32-bit sequences as sets, returning the dictionary, indices and offsets."""
    packed = values.astype("<u8") << 32
    packed |= sequence_indices(offsets).view(np.uint64)
    packed.sort()
    packed = packed.take(run_offsets(packed)[:-1])
    runs = run_offsets(packed.view("<u4")[1::2])
    dictionary = packed[runs[:-1]] >> 32
    packed <<= 32
    packed |= sequence_indices(runs).view(np.uint64)
    packed.sort()
    offsets = np.searchsorted(packed, np.arange(len(offsets), dtype=np.uint64) << 32)
    packed &= 0xFFFFFFFF
    return dictionary, packed.view(np.int64), offsets


def digests(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one signed, order-sensitive hash per sequence."""
    totals = [
        sums(mix(chunk, positions_in_sequence(chunk_offsets)), chunk_offsets)
        for chunk, chunk_offsets in pieces(hashes, offsets)
    ]
    return np.concatenate([np.empty(0, np.uint64), *totals]).view(np.int64)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of `width` values."""
    count = max(0, len(hashes) - width + 1)
    ngrams = hashes[:count].copy()
    for step in range(1, width):
        ngrams *= _INCREMENT
        ngrams += hashes[step : step + count]
    return mix(ngrams)


def ngram_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of the n-grams that fit within one sequence, and their offsets."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    ngram_offsets = lengths_to_offsets(counts)
    return (
        np.repeat(offsets[:-1], counts) + positions_in_sequence(ngram_offsets),
        ngram_offsets,
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def rows_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def from_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array into values and offsets, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def rows_to_bytes(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack each row into a binary value, which Spark stores and compares far faster than a list."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )
    return rows.cast(pa.binary())


def to_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Convert each sequence to a binary value without copying the data."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_bytes(rows: pa.BinaryArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into numeric values and offsets. The array must not contain nulls."""
    rows = rows.cast(pa.large_binary())
    _, byte_offsets, data = rows.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[rows.offset :][: len(rows) + 1]
    values = np.frombuffer(data[byte_offsets[0] : byte_offsets[-1]], dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize

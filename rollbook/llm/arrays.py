"""NumPy helpers for ragged arrays: many short segments stored as one flat array plus ``offsets``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    mixed = values + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def extend_hashes(prefix_hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Update each sequence hash with one more item."""
    return mix64(prefix_hashes * _GOLDEN_GAMMA + items)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments. Booleans are summed as integers."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting. Several times faster than hash-based ``np.unique`` on mostly distinct integers."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique values, the index of one occurrence of each, and the integer code of every element."""
    uniques, codes = np.unique(values, return_inverse=True)
    indices = np.empty(len(uniques), np.int64)
    indices[codes] = np.arange(len(values))
    return uniques, indices, codes


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def compress_array(values: np.ndarray, dtype: DTypeLike) -> bytes:
    """Byte-shuffle and compress numbers or records, so the high bytes of small or sorted values compress well."""
    planes = (
        np.ascontiguousarray(values, dtype)
        .view(np.uint8)
        .reshape(-1, np.dtype(dtype).itemsize)
        .T
    )
    return zstandard.compress(planes.ravel(), 1)


def decompress_array(compressed: bytes, dtype: DTypeLike) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return planes.T.ravel().view(dtype)

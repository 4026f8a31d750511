"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a fast bijective hash to unsigned 64-bit integers."""
    mixed = values * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    return mixed


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of non-negative integer keys and each key's dense rank."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        return np.unique(keys, return_inverse=True)
    # Sorting keys with their index packed into the low bits is several times faster than argsort.
    packed = np.sort(
        keys.view(np.uint64) << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    sorted_keys = (packed >> index_bits).view(np.int64)
    is_new_key = np.diff(sorted_keys, prepend=-1) > 0
    ranks = np.empty(len(keys), np.int64)
    ranks[(packed & (1 << index_bits) - 1).view(np.int64)] = np.cumsum(is_new_key) - 1
    return sorted_keys[is_new_key], ranks


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert item lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def last_positions(end_offsets: np.ndarray, count: int) -> np.ndarray:
    """Return the `count` positions preceding each end offset."""
    return (end_offsets[:, None] - np.arange(1, count + 1)).ravel()


def batch_slices(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Yield slices of about `batch_bytes` bytes to bound task memory. Texts are never split."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    batch_starts = np.flatnonzero(np.diff(offsets // batch_bytes, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*batch_starts, len(texts)]))


def build_list_array(
    parent_indices: np.ndarray, num_lists: int, **fields
) -> pa.ListArray:
    """Build `num_lists` lists of structs. Ascending `parent_indices` map structs to their lists."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32)
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, structs)

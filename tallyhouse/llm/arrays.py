"""NumPy helpers for the ragged and sorted arrays used to process a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Number of 64-bit values per chunk, small enough to stay in the CPU cache between operations.
_CACHE_CHUNK_SIZE = 1 << 13


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit integers."""
    mixed = np.empty(len(values), np.uint64)
    for start in range(0, len(values), _CACHE_CHUNK_SIZE):
        in_chunk = values[start : start + _CACHE_CHUNK_SIZE]
        out_chunk = mixed[start : start + _CACHE_CHUNK_SIZE]
        np.bitwise_xor(in_chunk, in_chunk >> np.uint64(30), out=out_chunk)
        out_chunk *= np.uint64(0xBF58476D1CE4E5B9)
        out_chunk ^= out_chunk >> np.uint64(27)
        out_chunk *= np.uint64(0x94D049BB133111EB)
        out_chunk ^= out_chunk >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative integers in ascending order and return them with their original indices.

    `sort` is several times faster than `argsort`, so the indices are packed into the low bits of the
    keys. A second sort handles the rare case where truncating the keys leaves them out of order.
    """
    index_bits = len(keys).bit_length()
    dropped_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = (keys >> dropped_bits).astype(np.uint64, copy=False)
    packed <<= np.uint64(index_bits)
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= np.uint64((1 << index_bits) - 1)
    order = packed.view(np.int64)
    sorted_keys = keys[order]
    if (sorted_keys[1:] >= sorted_keys[:-1]).all():
        return sorted_keys, order
    tiebreak_order = np.argsort(sorted_keys, kind="stable")
    return sorted_keys[tiebreak_order], order[tiebreak_order]


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique values of non-negative `keys`, one index for each, and the inverse indices."""
    sorted_keys, order = sort_with_indices(keys)
    is_run_start = run_start_mask(sorted_keys)
    run_starts = np.flatnonzero(is_run_start)
    inverse = np.empty(len(keys), np.int32)
    is_run_start[:1] = False
    inverse[order] = np.cumsum(is_run_start, dtype=np.int32)
    return sorted_keys[run_starts], order[run_starts], inverse.astype(np.int64)


def find_in_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in a sorted array, or -1 if it is absent."""
    if not len(sorted_values):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == keys, indices, -1)


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum `values` by group ID, preserving their dtype."""
    totals = np.zeros(n_groups, values.dtype)
    np.add.at(totals, group_ids, values)
    return totals


def iter_bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most `max_size`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_byte_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of `to_byte_buffers`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_long_segments(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Add offsets that split long segments every `chunk_bytes` bytes, rounded down to a UTF-8 character boundary."""
    long_segments = np.flatnonzero(np.diff(offsets) > chunk_bytes)
    n_splits = (offsets[long_segments + 1] - offsets[long_segments] - 1) // chunk_bytes
    split_offsets = (
        np.repeat(offsets[long_segments], n_splits)
        + concat_ranges(1, n_splits) * chunk_bytes
    )
    for _ in range(3):
        split_offsets -= data[split_offsets] >> 6 == 0b10
    return np.insert(offsets, np.repeat(long_segments + 1, n_splits), split_offsets)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset of `data` as a little-endian integer, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )

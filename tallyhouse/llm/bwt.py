"""Find duplicate fixed-length substrings using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) values of adjacent suffixes are computed in increasing order by
breadth-first backward extension of intervals (Beller, Gog, Ohlebusch and Schnattinger, "Computing the
longest common prefix array based on the Burrows-Wheeler transform", 2013). The search stops at the target
length: adjacent suffixes that are still unresolved share a prefix of at least that length.

The text is treated as cyclic, so it needs no sentinel.
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.arrays import run_start_mask, sliding_uint64, concat_ranges


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of `text`, sorted by at least the first `depth` bytes of each suffix.

    The first pass sorts by eight bytes. Each later pass packs as many previous ranks as fit into one sort key.
    """
    size = len(text)
    keys = sliding_uint64(np.resize(text, size + 8))[:size].byteswap()
    prefix_length = 8
    suffix_array = np.argsort(keys)
    ranks = np.empty(size, np.int64)
    rank_bits = size.bit_length()
    while prefix_length < depth:
        ranks[suffix_array] = np.cumsum(run_start_mask(keys[suffix_array])) - 1
        shifts = range(0, depth, prefix_length)[: 63 // rank_bits]
        keys = np.zeros(size, np.int64)
        for shift in shifts:
            keys = keys << rank_bits | np.roll(ranks, -shift)
        suffix_array = np.argsort(keys)
        prefix_length = prefix_length * len(shifts)
    return suffix_array


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length in bytes between each BWT row and the previous row, capped at `max_lcp`."""
    size = len(bwt)
    # The LF mapping takes each row to the row obtained by prepending its BWT symbol.
    inverse_lf = np.argsort(bwt, kind="stable")
    lf_mapping, prev_occurrence, next_occurrence = (
        np.empty(size, np.int32) for _ in range(3)
    )
    lf_mapping[inverse_lf] = np.arange(size)
    is_new_symbol = run_start_mask(bwt[inverse_lf])
    prev_occurrence[inverse_lf] = np.where(is_new_symbol, -1, np.roll(inverse_lf, 1))
    next_occurrence[inverse_lf] = np.where(
        np.roll(is_new_symbol, -1), size, np.roll(inverse_lf, -1)
    )

    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(max_lcp):
        # Extend each interval by every distinct symbol in it, using the symbol's first and last occurrence.
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        first_rows = rows[prev_occurrence[rows] < np.repeat(starts, widths)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(ends, widths)]
        # The new intervals are disjoint, so their starts and ends line up when sorted independently.
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        is_unresolved = lcp[ends] == max_lcp
        starts = starts[is_unresolved]
        ends = ends[is_unresolved]
        lcp[ends] = length
    return lcp[:size]


def min_per_substring(text: np.ndarray, length: int, values: np.ndarray) -> np.ndarray:
    """For each position, return the minimum value over all positions that start the same `length`-byte substring."""
    suffix_array = build_suffix_array(text, length)
    group_starts = np.flatnonzero(
        build_lcp_array(text[suffix_array - 1], length) < length
    )
    min_values = np.empty_like(values)
    min_values[suffix_array] = np.repeat(
        np.minimum.reduceat(values[suffix_array], group_starts),
        np.diff(group_starts, append=len(text)),
    )
    return min_values

"""Hashed word shingle sets and their pairwise intersection sizes for a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    sort_with_indices,
)
from tallyhouse.llm.words import WHITESPACE, hash_ngrams, split_words

_MAX_MATRIX_CELLS = 1 << 22


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated into one array, and the size of each set."""
    words = split_words(texts, WHITESPACE)
    # Zero-pad each text so that one shorter than `shingle_size` still produces a single shingle.
    padded_offsets = lengths_to_offsets(words.counts + shingle_size)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_size + 1, 1), 0
    )
    shingles = hash_ngrams(padded, shingle_size)[
        concat_ranges(padded_offsets[:-1], counts)
    ]
    bounds = lengths_to_offsets(counts)
    for start, stop in zip(bounds.tolist(), bounds[1:].tolist()):
        shingles[start:stop].sort()
    is_first = run_start_mask(shingles)
    is_first[bounds[:-1][counts > 0]] = True
    return shingles[is_first], np.diff(lengths_to_offsets(is_first)[bounds])


def count_intersections(
    features: np.ndarray, sizes: np.ndarray, group_ids: np.ndarray, n_probes: int
) -> np.ndarray:
    """Return intersection sizes of the first `n_probes` sets with all sets. Same-group pairs may be undercounted."""
    # Only features that occur in multiple groups are counted. Each becomes a column of a binary indicator matrix.
    features, order = sort_with_indices(features)
    set_ids = lengths_to_segment_ids(sizes)[order]
    is_first = run_start_mask(features)
    feature_ids = np.cumsum(is_first) - 1
    is_cross_group = np.zeros(len(order), bool)
    is_cross_group[feature_ids[run_start_mask(group_ids[set_ids]) & ~is_first]] = True
    set_ids = set_ids[is_cross_group[feature_ids]]
    column_ids = np.cumsum(is_first[is_cross_group[feature_ids]]) - 1

    intersection_sizes = np.zeros((n_probes, len(sizes)))
    chunk_width = _MAX_MATRIX_CELLS // len(sizes)
    bounds = np.append(
        np.flatnonzero(run_start_mask(column_ids // chunk_width)), len(column_ids)
    )
    for start, stop in zip(bounds, bounds[1:]):
        matrix = np.zeros(
            (len(sizes), column_ids[stop - 1] % chunk_width + 1), np.float32
        )
        matrix[set_ids[start:stop], column_ids[start:stop] % chunk_width] = 1
        intersection_sizes += matrix[:n_probes] @ matrix.T
    return intersection_sizes

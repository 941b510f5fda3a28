"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006).

Similar sets have similar sizes, so they share a size *band* within which their Hamming distance is
bounded. Each band partitions the feature domain into parts, and each part into three cells. A set gets
one signature per part and omitted cell: the hash of its features in the other two cells. The number of
parts exceeds half the maximum distance, so similar sets differ by at most one feature in some part and
share a signature for that part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    sum_by_group,
)

_CELLS = 3
# Any value above 0.5 gives exact results. The extra parts let each set skip its most frequent signatures.
_PARTS_PER_DIFFERENCE = 0.7


@dataclass(frozen=True)
class Signatures:
    """Signatures for a batch of sets. A *visit* is a (set, band) pair, one for each band the set is assigned to."""

    hashes: np.ndarray
    visit: np.ndarray
    set_of_visit: np.ndarray
    # Signatures required per visit: any subset of this size shares at least one with every similar set.
    needed_of_visit: np.ndarray


def compute_band_limits(percent: int, max_size: int) -> np.ndarray:
    """Return the maximum set size of each band. Similar sets fall in the same or adjacent bands."""
    limits = [0]
    while limits[-1] < max_size:
        limits.append(max(limits[-1] + 1, limits[-1] * 100 // percent))
    return np.array(limits)


def compute_signatures(
    features: np.ndarray, sizes: np.ndarray, percent: int
) -> Signatures:
    """Compute signatures for concatenated sets of hashed features.

    Each set gets signatures in its own band, and in the next lower band if it could have matches there.
    """
    limits = compute_band_limits(percent, sizes.max(initial=0))
    max_distances = limits * (100 - percent) // percent
    n_parts = (max_distances * _PARTS_PER_DIFFERENCE).astype(np.int64) + 1
    # The first difference in a part changes all but one of its signatures; a second can change the last one.
    max_mismatches = (_CELLS - 1) * np.minimum(max_distances, n_parts) + np.maximum(
        max_distances - n_parts, 0
    )

    own_band = np.searchsorted(limits, sizes)
    lower_band = np.maximum(own_band - 1, 0)
    hashes, counts = [], []
    for band in (own_band, lower_band):
        in_band = (sizes > 0) & (sizes * percent <= limits[band] * 100)
        n_cells = n_parts[band] * _CELLS * in_band
        band_features = features[np.repeat(in_band, sizes)]
        cell_ids = (band_features >> np.uint64(32)).view(np.int64) * np.repeat(
            n_cells, sizes * in_band
        ) >> 32
        cell_ids += np.repeat(lengths_to_offsets(n_cells)[:-1], sizes * in_band)
        cell_sums = sum_by_group(cell_ids, band_features, n_cells.sum())
        part_sums = np.repeat(sum(cell_sums[i::_CELLS] for i in range(_CELLS)), _CELLS)
        hashes.append(
            mix64(
                part_sums
                - cell_sums
                + concat_ranges(band << 32, n_cells).view(np.uint64)
            )
        )
        counts.append(n_cells)
    set_ids = np.tile(np.arange(len(sizes)), 2)
    return Signatures(
        np.concatenate(hashes),
        lengths_to_segment_ids(np.concatenate(counts)),
        set_ids,
        max_mismatches[np.append(own_band, lower_band)] + 1,
    )

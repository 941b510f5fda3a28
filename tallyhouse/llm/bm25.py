"""A BM25 inverted index with threshold search using block-max WAND (Ding and Suel, 2011).

Each entry's weights are normalised by the score its own text would get as a query. A score is therefore
the IDF-weighted fraction of the entry that a query contains, so a single threshold works for all entries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import (
    run_start_mask,
    distinct,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    sum_by_group,
)

K1, B = 1.2, 0.75

# Number of queries processed in one vectorised traversal.
_QUERY_BATCH_SIZE = 2048
_ROUNDING_TOLERANCE = 1e-9


class CollectionStats(NamedTuple):
    """Collection-wide entry count, word count, sorted terms and their document frequencies (`holders`)."""

    n_entries: int
    n_words: int
    terms: np.ndarray
    holders: np.ndarray


class InvertedIndex:
    """Per-term posting lists, each split into blocks and terminated by a sentinel with entry ID `n_entries`."""

    def __init__(
        self,
        word_hashes: np.ndarray,
        lengths: np.ndarray,
        block_size: int = 8,
        whole: CollectionStats | None = None,
    ):
        """Build the index from the concatenated word hashes of entries with the given `lengths`.

        When indexing one shard of a collection, pass `whole` to compute weights from the global statistics.
        """
        self.n_entries = len(lengths)
        self.terms, _, term_ids = distinct(word_hashes)
        sentinels = np.arange(len(self.terms)) << 32 | self.n_entries
        self.postings, term_freq = np.unique(
            np.append(term_ids << 32 | lengths_to_segment_ids(lengths), sentinels),
            return_counts=True,
        )
        term_ids = self.postings >> 32
        self.entries = self.postings & 0xFFFFFFFF
        is_sentinel = self.entries == self.n_entries
        list_sizes = np.bincount(term_ids)
        self.list_starts = lengths_to_offsets(list_sizes)[:-1]

        whole = whole or CollectionStats(
            self.n_entries, len(word_hashes), self.terms, list_sizes - 1
        )
        idf = np.log(
            (whole.n_entries + 1)
            / (whole.holders[np.searchsorted(whole.terms, self.terms)] + 0.5)
        )
        relative_length = (
            np.append(lengths, 0)[self.entries]
            * whole.n_entries
            / max(whole.n_words, 1)
        )
        weights = (
            idf[term_ids]
            * term_freq
            * (K1 + 1)
            / (term_freq + K1 * (1 - B + B * relative_length))
        )
        self.weights = (
            weights
            / sum_by_group(self.entries, weights, self.n_entries + 1)[self.entries]
            * ~is_sentinel
        )
        self.list_max = (
            np.maximum.reduceat(self.weights, self.list_starts)[term_ids] * ~is_sentinel
        )

        is_block_start = is_sentinel | (concat_ranges(0, list_sizes) % block_size == 0)
        self.block_max = np.maximum.reduceat(
            self.weights, np.flatnonzero(is_block_start)
        )
        self.block_ends = self.postings[np.roll(is_block_start, -1)]

    def score(self, term_ids: np.ndarray, entry_ids: np.ndarray) -> np.ndarray:
        """Score the given entries against one query, with no threshold. `term_ids` index into `self.terms`."""
        lookup_keys = np.unique(term_ids).astype(np.int64)[:, None] << 32 | entry_ids
        positions = np.searchsorted(self.postings, lookup_keys)
        return (
            self.weights[positions] * (self.postings[positions] == lookup_keys)
        ).sum(axis=0)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the query IDs, entry IDs and scores of all hits scoring at least `threshold`.

        Queries are given as parallel arrays of query IDs and indices into `self.terms`.
        """
        pairs = np.sort(query_ids << 32 | term_ids)
        pairs = pairs[run_start_mask(pairs)]
        query_starts = np.flatnonzero(run_start_mask(pairs >> 32))
        query_sizes = np.diff(query_starts, append=len(pairs))
        size_order = np.argsort(query_sizes, kind="stable")
        hits = [(query_ids[:0], query_ids[:0], self.weights[:0])]
        for start in range(0, len(query_sizes), _QUERY_BATCH_SIZE):
            batch = size_order[start : start + _QUERY_BATCH_SIZE]
            # One cursor per query term. Each row also has at least one padding cursor, which points to a sentinel.
            positions = np.full(
                (len(batch), query_sizes[batch].max() + 1), len(self.postings) - 1
            )
            batch_term_ids = (
                pairs[concat_ranges(query_starts[batch], query_sizes[batch])]
                & 0xFFFFFFFF
            )
            positions[np.arange(positions.shape[1]) < query_sizes[batch, None]] = (
                self.list_starts[batch_term_ids]
            )
            hits += self._traverse(
                pairs[query_starts[batch]] >> 32,
                self.entries[positions] << 32 | positions,
                threshold - _ROUNDING_TOLERANCE,
            )
        return tuple(map(np.concatenate, zip(*hits)))

    def _traverse(
        self, query_ids: np.ndarray, cursors: np.ndarray, threshold: float
    ) -> list[tuple[np.ndarray, ...]]:
        """Run block-max WAND on a batch of queries. Each cursor packs an entry ID and a posting index into one integer."""
        hits = []
        while True:
            # The pivot is the first entry at which the cumulative per-list upper bounds reach the threshold.
            cursors.sort(axis=1)
            reaches_threshold = (
                np.cumsum(self.list_max[cursors & 0xFFFFFFFF], axis=1) >= threshold
            )
            active = np.flatnonzero(reaches_threshold[:, -1])
            if not len(active):
                return hits
            query_ids, cursors, rows = (
                query_ids[active],
                cursors[active],
                np.arange(len(active)),
            )
            pivots = cursors[rows, reaches_threshold.argmax(axis=1)[active]] >> 32
            is_leading = cursors < (pivots + 1 << 32)[:, None]
            n_leading = is_leading.argmin(axis=1)
            cursor_rows = lengths_to_segment_ids(n_leading)
            row_starts = lengths_to_offsets(n_leading)[:-1]
            term_keys = self.postings[cursors[is_leading] & 0xFFFFFFFF] & ~0xFFFFFFFF

            # Block maxima give a tighter upper bound. Score the pivot only if that also reaches the threshold.
            lookup_keys = term_keys | pivots[cursor_rows]
            blocks = np.searchsorted(self.block_ends, lookup_keys)
            is_candidate = (
                np.add.reduceat(self.block_max[blocks], row_starts) >= threshold
            )
            to_score = np.flatnonzero(is_candidate[cursor_rows])
            positions = np.searchsorted(self.postings, lookup_keys[to_score])
            scores = sum_by_group(
                cursor_rows[to_score],
                self.weights[positions]
                * (self.postings[positions] == lookup_keys[to_score]),
                len(rows),
            )
            hits.append(
                tuple(
                    column[scores >= threshold]
                    for column in (query_ids, pivots, scores)
                )
            )

            # If the pivot was pruned, no entry can qualify until a block ends or the next cursor is reached.
            block_end = np.minimum.reduceat(
                self.block_ends[blocks] & 0xFFFFFFFF, row_starts
            )
            next_entries = np.where(
                is_candidate,
                pivots + 1,
                np.minimum(block_end + 1, cursors[rows, n_leading] >> 32),
            )
            positions = np.searchsorted(
                self.postings, term_keys | next_entries[cursor_rows]
            )
            cursors[is_leading] = self.entries[positions] << 32 | positions

"""Substring deduplication across documents, using suffix arrays over shards of the corpus.

A *window* is a substring of `min_bytes` bytes. Identical windows must be routed to the same index, while
most of a corpus is unique and should not be indexed at all. *Anchors* (minimizers) achieve both: a window's
anchor is its substring with the minimum hash, so identical windows have identical anchors.

1. Count the documents per anchor in each block. Assign each shared anchor a *partition*, identified by
   the text segment where it occurs in its first block. The anchors along a duplicated passage therefore
   map to the same few partitions.
2. Shuffle each run of windows with the same partition as a single region. Index the regions of many
   partitions together to find the minimum document ID for each window (see `bwt`).
3. Salt skewed anchors so that their documents are split across several indexes, each deduplicated
   independently. Repeat these steps on the unresolved spans, using the whole window as the anchor.

Hashes are used only for partitioning. Duplicates are detected by comparing bytes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, struct

from tallyhouse.llm import arrays, bwt, exchange
from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    iter_bounded_slices,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from tallyhouse.llm.corpus import join_on_row_key, map_batches, row_key, stored, texts
from tallyhouse.llm.exchange import Inbox, KeySpace
from tallyhouse.operators.joins import union_all

# Number of windows in the segment that identifies a partition, and the maximum per region.
_SEGMENT_SIZE = 1024
# Sized so that the arrays for an index and for the anchor scan fit in a core's cache.
_INDEX_BYTES = 1 << 17
_SCAN_BYTES = 1 << 15

_REGION_SCHEMA = "shard bigint, home bigint, doc_id bigint, row_key bigint, start bigint, text binary"
_SPAN_SCHEMA = "doc_id bigint, row_key bigint, start bigint, end bigint, text binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


@dataclass(frozen=True)
class _PassConfig:
    window: int
    anchor: int
    crowd: int
    n_blocks: int

    @property
    def space(self) -> KeySpace:
        return KeySpace.for_blocks(self.n_blocks)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    crowd: int = 512,
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that also occurs in a document with a smaller `doc_id`.

    Returns one row per input row: `doc_id`, the UTF-8 text length `n_bytes`, the maximal `removed` spans
    and the remaining bytes in `kept`, which may end mid-character. Matches are evaluated against the
    original input and never span document boundaries. Rows with the same ID are not deduplicated against
    each other. Rows with a null ID and texts shorter than `min_bytes` are unchanged and do not affect
    other rows. `crowd` is the skew threshold: the maximum number of documents per anchor in one index.
    """
    if not 1 <= min_bytes <= _SEGMENT_SIZE or crowd < 4:
        raise ValueError(
            f"min_bytes must be from 1 to {_SEGMENT_SIZE}, and crowd at least 4"
        )
    texts_df = texts(docs)
    block_bytes = block_bytes or exchange.get_block_bytes(docs.sparkSession)
    pieces_df = texts_df.filter("doc_id IS NOT NULL").select(
        "doc_id",
        row_key().alias("row_key"),
        lit(0).cast("bigint").alias("start"),
        col("text").cast("binary"),
    )
    pass_results = [
        _find_duplicate_spans(
            pieces_df, min_bytes, max(min_bytes // 2 - 1, 1), crowd, block_bytes
        )
    ]
    while not (
        unresolved_df := pass_results[-1].filter("text IS NOT NULL").drop("end")
    ).isEmpty():
        pass_results.append(
            _find_duplicate_spans(
                unresolved_df, min_bytes, min_bytes, crowd, block_bytes // 4 + 1
            )
        )
    duplicates_df = union_all(pass_results).filter("text IS NULL")
    spans_df = duplicates_df.groupBy("doc_id", "row_key").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    return map_batches(
        join_on_row_key(texts_df, spans_df, "left").select("doc_id", "text", "spans"),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _find_duplicate_spans(
    pieces_df: DataFrame,
    window_size: int,
    anchor_size: int,
    crowd: int,
    block_bytes: int,
) -> DataFrame:
    """Return duplicate spans (null `text`) and spans left unresolved by salting (non-null `text`)."""
    pieces_df, n_blocks = exchange.collapse_duplicates(pieces_df, block_bytes)
    plan = _PassConfig(window_size, anchor_size, crowd, n_blocks)
    blocks = exchange.partition_into_blocks(
        pieces_df.drop("copies"), n_blocks, ["doc_id"]
    )
    anchor_counts_df = exchange.map_blocks(blocks, partial(_send_anchor_counts, plan))
    assignments_df = exchange.map_shards(
        anchor_counts_df, partial(_assign_anchor_partitions, plan)
    )
    regions_df = exchange.cogroup_with_replies(
        blocks, assignments_df, partial(_extract_regions, plan), _REGION_SCHEMA
    )
    return stored(
        regions_df.groupBy("shard").applyInArrow(
            lambda shard: _find_duplicates_in_regions(plan, shard), _SPAN_SCHEMA
        )
    )


class _AnchorRuns:
    """A block's windows, grouped into consecutive runs with the same text piece and anchor."""

    def __init__(self, block: pa.Table, plan: _PassConfig):
        self.pieces = block.sort_by(
            [(name, "ascending") for name in ("doc_id", "row_key", "start")]
        )
        self.data, self.offsets = arrays.to_byte_buffers(self.pieces["text"])
        change_positions, hashes = _find_anchor_changes(
            self.data, plan.window, plan.anchor
        )
        starts = np.sort(np.concatenate([change_positions, self.offsets[:-1]]))
        piece_ids = (
            np.minimum(np.searchsorted(self.offsets, starts, "right"), len(block)) - 1
        )
        stops = np.minimum(
            np.append(starts[1:], len(self.data)),
            self.offsets[piece_ids + 1] - plan.window + 1,
        )
        self.starts, self.stops, self.piece = (
            column[starts < stops] for column in (starts, stops, piece_ids)
        )
        anchors = hashes[np.searchsorted(change_positions, self.starts, "right") - 1]
        self.keys, _, self.anchor = arrays.distinct(plan.space.keys(mix64(anchors)))


def _find_anchor_changes(
    data: np.ndarray, window_size: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where the anchor differs from the previous window's, and the new anchor hashes."""
    lanes = arrays.sliding_uint64(data)
    n_windows = len(data) - window_size + 1
    steps = sorted({*range(8, anchor_size - 8, 8), max(anchor_size - 8, 0)})
    positions = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for start in range(0, n_windows, _SCAN_BYTES):
        count = min(_SCAN_BYTES, n_windows - start) + window_size - anchor_size
        lane = lanes[start : start + count + steps[-1]] << np.uint64(
            8 * max(8 - anchor_size, 0)
        )
        hashes = lane[:count].copy()
        for step in steps:
            hashes *= GOLDEN_GAMMA
            hashes ^= hashes >> np.uint64(32)
            hashes += lane[step : step + count]
        hashes *= GOLDEN_GAMMA
        covered = 1
        while step := min(covered, window_size - anchor_size + 1 - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        change_indices = np.flatnonzero(run_start_mask(hashes))
        positions.append(change_indices + start)
        anchors.append(hashes[change_indices])
    return np.concatenate(positions), np.concatenate(anchors)


def _send_anchor_counts(plan: _PassConfig, block: pa.Table) -> pa.Table:
    """Emit the distinct document count and first segment for each anchor in a block."""
    runs = _AnchorRuns(block, plan)
    doc_ranks = np.cumsum(run_start_mask(runs.pieces["doc_id"].to_numpy()))[runs.piece]
    pairs = np.sort(runs.anchor << 32 | doc_ranks)
    first_positions = np.full(len(runs.keys), len(runs.data))
    np.minimum.at(first_positions, runs.anchor, runs.starts)
    return plan.space.send(
        block,
        runs.keys,
        np.bincount(pairs[run_start_mask(pairs)] >> 32),
        first_positions // _SEGMENT_SIZE,
    )


def _assign_anchor_partitions(plan: _PassConfig, inbox: Inbox) -> pa.Table:
    """Assign each anchor a partition and a salt bucket count; both are 0 if it occurs in only one document."""
    n_documents = inbox.total(inbox.values[0])
    segments = inbox.values[1]
    partitions = (segments * plan.n_blocks + inbox.senders())[inbox.first_entries()]
    # Round up to a power of two so that anchors along a passage agree despite small differences in their counts.
    n_salts = 1 << np.frexp((n_documents - 1) // plan.crowd)[1].astype(np.int64)
    return inbox.reply(
        *(
            np.where(n_documents > 1, values, 0)[inbox.ranks]
            for values in (partitions, n_salts)
        )
    )


def _extract_regions(plan: _PassConfig, block: pa.Table, replies: pa.Table) -> pa.Table:
    """Extract the regions of a block whose windows have shared anchors, keyed by shard and partition."""
    runs = _AnchorRuns(block, plan)
    partitions, n_salts = (
        values[runs.anchor] for values in exchange.read_replies(replies, 2)
    )
    is_first = run_start_mask(runs.piece, partitions, n_salts)
    first_runs, last_runs = (
        np.flatnonzero(mask & (n_salts > 0))
        for mask in (is_first, np.roll(is_first, -1))
    )
    n_regions = (
        runs.stops[last_runs] - runs.starts[first_runs] - 1
    ) // _SEGMENT_SIZE + 1
    run_ids = np.repeat(first_runs, n_regions)
    starts = runs.starts[run_ids] + concat_ranges(0, n_regions) * _SEGMENT_SIZE
    sizes = (
        np.minimum(np.repeat(runs.stops[last_runs], n_regions) - starts, _SEGMENT_SIZE)
        + plan.window
        - 1
    )

    pieces = runs.pieces.select(["doc_id", "row_key", "start"]).take(
        runs.piece[run_ids]
    )
    salts = (
        mix64(pieces["doc_id"].to_numpy().view(np.uint64)).view(np.int64)
        % n_salts[run_ids]
    )
    partitions = (
        mix64(
            partitions[run_ids].view(np.uint64) * GOLDEN_GAMMA
            + (n_salts[run_ids] + salts).view(np.uint64)
        ).view(np.int64)
        >> 1
    )
    return pa.table(
        {
            "shard": partitions % plan.n_blocks,
            # The low bit flags a salted anchor, whose documents are split across several indexes.
            "home": partitions << 1 | (n_salts[run_ids] > 1),
            "doc_id": pieces["doc_id"],
            "row_key": pieces["row_key"],
            "start": pieces["start"].to_numpy()
            + starts
            - runs.offsets[runs.piece[run_ids]],
            "text": _extract_substrings(runs.data, starts, sizes),
        }
    )


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.ChunkedArray:
    slices = iter_bounded_slices(sizes, _INDEX_BYTES)
    chunks = [
        arrays.from_byte_buffers(
            data[concat_ranges(starts[chunk], sizes[chunk])],
            lengths_to_offsets(sizes[chunk]),
        )
        for chunk in slices
    ]
    return pa.chunked_array(chunks, pa.binary())


def _find_duplicates_in_regions(plan: _PassConfig, regions: pa.Table) -> pa.Table:
    """Find duplicate spans in a shard, in batches of whole partitions. Each index stores identical regions once."""
    regions = regions.sort_by("home").combine_chunks()
    bounds = np.append(
        np.flatnonzero(run_start_mask(regions["home"].to_numpy())), len(regions)
    )
    partition_bytes = np.add.reduceat(
        pc.binary_length(regions["text"]).to_numpy(), bounds[:-1], dtype=np.int64
    )
    span_tables = []
    for partition_slice in iter_bounded_slices(partition_bytes, _INDEX_BYTES):
        rows = regions[bounds[partition_slice.start] : bounds[partition_slice.stop]]
        encoded = rows["text"].combine_chunks().dictionary_encode()
        (text, offsets), region_ids = (
            arrays.to_byte_buffers(encoded.dictionary),
            encoded.indices.to_numpy(),
        )
        n_windows = np.diff(offsets) - plan.window + 1
        region_min_ids, window_doc_ids = (
            np.full(size, np.iinfo(np.int64).max)
            for size in (len(n_windows), len(text))
        )
        np.minimum.at(region_min_ids, region_ids, rows["doc_id"].to_numpy())
        window_doc_ids[concat_ranges(offsets[:-1], n_windows)] = np.repeat(
            region_min_ids, n_windows
        )
        min_doc_ids = bwt.min_per_substring(text, plan.window, window_doc_ids)
        for chunk in iter_bounded_slices(n_windows[region_ids], _INDEX_BYTES):
            window_ranges = offsets[region_ids[chunk]], n_windows[region_ids[chunk]]
            span_tables.append(
                _build_spans(
                    rows[chunk], *window_ranges, min_doc_ids, text, plan.window
                )
            )
    return pa.concat_tables(span_tables).combine_chunks()


def _build_spans(
    regions: pa.Table,
    starts: np.ndarray,
    n_windows: np.ndarray,
    min_doc_ids: np.ndarray,
    text: np.ndarray,
    window_size: int,
) -> pa.Table:
    """Return spans that also occur under a smaller ID, plus the unresolved spans of salted regions with their text."""
    positions = concat_ranges(starts, n_windows)
    row_ids = lengths_to_segment_ids(n_windows)
    is_duplicate = min_doc_ids[positions] < regions["doc_id"].to_numpy()[row_ids]
    run_starts = np.flatnonzero(run_start_mask(row_ids, is_duplicate))
    sizes = np.diff(run_starts, append=len(positions)) + window_size - 1
    should_emit = is_duplicate[run_starts] | (
        regions["home"].to_numpy()[row_ids[run_starts]] & 1 == 1
    )
    run_starts = run_starts[should_emit]
    sizes = sizes[should_emit]
    rows = regions.select(["doc_id", "row_key", "start"]).take(row_ids[run_starts])
    span_starts = (
        rows["start"].to_numpy() + positions[run_starts] - starts[row_ids[run_starts]]
    )
    unresolved_text = pc.if_else(
        is_duplicate[run_starts],
        None,
        _extract_substrings(
            text, positions[run_starts], np.where(is_duplicate[run_starts], 0, sizes)
        ),
    )
    key_columns = {name: rows[name] for name in ("doc_id", "row_key")}
    return pa.table(
        key_columns
        | {"start": span_starts, "end": span_starts + sizes, "text": unresolved_text}
    )


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge adjacent or overlapping spans and remove them from each text."""
    data, offsets = arrays.to_byte_buffers(batch["text"])
    row_ids = lengths_to_segment_ids(
        pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
    )
    starts, ends = (
        bound.to_numpy() + offsets[row_ids]
        for bound in batch["spans"].flatten().flatten()
    )
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_first = run_start_mask(row_ids) | (starts > np.roll(ends, 1))
    row_ids, starts, ends = (
        row_ids[is_first],
        starts[is_first],
        ends[np.roll(is_first, -1)],
    )

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    retained_offsets = offsets - lengths_to_offsets(
        arrays.sum_by_group(row_ids, ends - starts, len(batch))
    )
    spans = pa.StructArray.from_arrays(
        [starts - offsets[row_ids], ends - offsets[row_ids]], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(row_ids, minlength=len(batch))), spans
            ),
            "kept": arrays.from_byte_buffers(retained_bytes, retained_offsets),
        }
    )

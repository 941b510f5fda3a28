"""Token counting for a unigram tokenizer, using a trie to share computation across common prefixes.

Each text is prefixed with a space and split into *pre-tokens*: a run of spaces plus everything up to the
next space. Each task builds a trie of the distinct pre-tokens in a batch. A prefix's Viterbi forward score
(the cost of its best segmentation) depends only on that prefix, so it is computed once per trie node.
A pre-token's terminal node holds its token count, which is reused for every occurrence. No shuffle is needed.
Very long pre-tokens gain little from prefix sharing, so the same search runs on each one separately, in full.
"""

from __future__ import annotations

import math
import os
from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    from_byte_buffers,
    distinct,
    find_in_sorted,
    lengths_to_offsets,
    to_byte_buffers,
)
from tallyhouse.llm.corpus import map_batches, texts
from tallyhouse.llm.words import SPACE_BYTE

DEFAULT_MODEL = "piece_bpe_32k.model"

# Longer pre-tokens are segmented outside the trie to bound its depth.
_MAX_TRIE_BYTES = 256
# A forward score packs the cost (in millionths of a nat) in the high bits and the token count, as a tiebreaker, in the low bits.
_COST_UNITS = 1_000_000
_COUNT_BITS = 9
# Log-probability penalty for an out-of-vocabulary byte, in nats relative to the rarest piece.
_FALLBACK_PENALTY = 10.0

_COUNTS_SCHEMA = "doc_id bigint, n_bytes bigint, n_pre_tokens bigint, n_tokens bigint, log_probability double"


@dataclass(frozen=True)
class Vocabulary:
    """Trie of byte-reversed pieces. Edge `i` is encoded as `node * 256 + byte` and leads to node `i + 1`."""

    edges: np.ndarray
    # Forward score increment for the piece ending at each edge, or 0 if no piece ends there.
    costs: np.ndarray

    @classmethod
    def from_scores(cls, log_probabilities: Mapping[bytes, float]) -> Vocabulary:
        """Build a vocabulary from piece log probabilities, adding a fallback for each missing single byte."""
        fallback_score = min(log_probabilities.values(), default=0) - _FALLBACK_PENALTY
        scores = {bytes([byte]): fallback_score for byte in range(256)} | dict(
            log_probabilities
        )
        suffixes = {piece[start:] for piece in scores for start in range(len(piece))}
        sorted_suffixes = sorted(
            suffixes, key=lambda suffix: (len(suffix), suffix[::-1])
        )
        nodes = {suffix: node for node, suffix in enumerate([b"", *sorted_suffixes])}
        costs = {
            piece: round(-score * _COST_UNITS) << _COUNT_BITS | 1
            for piece, score in scores.items()
        }
        edges = [nodes[suffix[1:]] * 256 + suffix[0] for suffix in sorted_suffixes]
        return cls(
            np.array(edges),
            np.array([costs.get(suffix, 0) for suffix in sorted_suffixes]),
        )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the vocabulary of a SentencePiece model (see `load_piece_scores`)."""
    return Vocabulary.from_scores(load_piece_scores(path))


def load_piece_scores(path: str | None = None) -> dict[bytes, float]:
    """Load piece log probabilities from a SentencePiece model, by default `DEFAULT_MODEL` in `$TOKENIZER_DIR`.

    Unigram models store log probabilities directly. BPE models store only ranks, which are converted using Zipf's law.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_piece_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id)
        .replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
        .encode(): model.get_score(piece_id)
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_piece_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, start=1)
    }


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_pre_tokens`, `n_tokens` and `log_probability` for each row of `docs`.

    Uses the most likely segmentation, breaking ties by fewest tokens. Tokens never cross pre-token
    boundaries, and pre-tokens may be of any length. All metrics are zero for null or empty text.
    """
    return map_batches(
        texts(docs),
        partial(_count_batch, vocabulary),
        _COUNTS_SCHEMA,
        batch_bytes=8 << 20,
    )


def compute_forward_scores(
    vocabulary: Vocabulary, pre_tokens: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward score of each node in the pre-token trie, and the terminal node of each pre-token."""
    data, offsets = to_byte_buffers(pre_tokens)
    starts, lengths = offsets[:-1], np.diff(offsets)
    scores = np.zeros(len(data) + 1, np.int64)
    n_nodes = 1
    terminals = np.zeros(len(starts), np.int64)
    parent_nodes = np.zeros(len(data), np.int32)
    active = np.arange(len(starts))
    for depth in range(lengths.max(initial=0)):
        active = active[lengths[active] > depth]
        positions = starts[active] + depth
        parent_nodes[positions] = terminals[active]
        _, unique_indices, children = distinct(
            terminals[active] * 256 + data[positions]
        )
        terminals[active] = n_nodes + children

        # Scan backward from each new node while the scanned bytes are a suffix of some piece.
        best_scores = scores[n_nodes : n_nodes + len(unique_indices)]
        nodes = np.arange(len(unique_indices))
        cursors = positions[unique_indices]
        edge_ids = data[cursors].astype(np.int64)
        best_scores[:] = scores[parent_nodes[cursors]] + vocabulary.costs[edge_ids]
        for _ in range(depth):
            edge_ids = find_in_sorted(
                vocabulary.edges, (edge_ids + 1) * 256 + data[cursors - 1]
            )
            matches = np.flatnonzero(edge_ids >= 0)
            if not len(matches):
                break
            nodes = nodes[matches]
            cursors = cursors[matches] - 1
            edge_ids = edge_ids[matches]
            costs = vocabulary.costs[edge_ids]
            current_best = best_scores[nodes]
            best_scores[nodes] = np.where(
                costs == 0,
                current_best,
                np.minimum(current_best, scores[parent_nodes[cursors]] + costs),
            )
        n_nodes += len(unique_indices)
    return scores[:n_nodes], terminals


def _segment_each_pre_token(
    vocabulary: Vocabulary, pre_tokens: pa.Array
) -> Iterator[tuple[int, int]]:
    """Yield the cost and token count of each pre-token's best segmentation, with no length limit."""
    # These scores are arbitrary-precision Python integers, so the token count cannot overflow.
    costs = [
        cost >> _COUNT_BITS << 64 | 1 if cost else 0
        for cost in vocabulary.costs.tolist()
    ]
    transitions, depths = {}, [0]
    for edge, cost in zip(vocabulary.edges.tolist(), costs):
        transitions[edge] = len(depths) * 256, cost
        depths.append(depths[edge // 256] + 1)
    max_piece_bytes = max(depths)
    for pre_token in pre_tokens:
        # Recent bytes in reverse order, each paired with the forward score preceding it.
        lookback, score = deque(maxlen=max_piece_bytes), 0
        for byte in pre_token.as_py():
            lookback.appendleft((byte, score))
            node, score = 0, math.inf
            for prev_byte, prefix_score in lookback:
                if (transition := transitions.get(node + prev_byte)) is None:
                    break
                node, cost = transition
                if cost and prefix_score + cost < score:
                    score = prefix_score + cost
        yield divmod(score, 1 << 64)


def _find_best_segmentations(
    vocabulary: Vocabulary, pre_tokens: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cost and token count of each pre-token's best segmentation."""
    is_long = pc.binary_length(pre_tokens).to_numpy() > _MAX_TRIE_BYTES
    scores, terminals = compute_forward_scores(
        vocabulary, pc.if_else(is_long, b"", pre_tokens)
    )
    costs, counts = np.divmod(scores[terminals], 1 << _COUNT_BITS)
    if is_long.any():
        costs[is_long], counts[is_long] = zip(
            *_segment_each_pre_token(vocabulary, pre_tokens.filter(is_long))
        )
    return costs, counts


def _count_batch(vocabulary: Vocabulary, batch: pa.RecordBatch) -> pa.RecordBatch:
    text_bytes = batch["text"].cast(pa.binary())
    n_bytes = pc.binary_length(text_bytes).to_numpy().astype(np.int64)
    data, bounds = to_byte_buffers(
        pc.binary_join_element_wise(pc.if_else(n_bytes > 0, b" ", b""), text_bytes, b"")
    )
    is_space = data == SPACE_BYTE
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_start[bounds] = True
    offsets = np.flatnonzero(is_start)

    encoded = from_byte_buffers(data, offsets).dictionary_encode()
    costs, counts = _find_best_segmentations(vocabulary, encoded.dictionary)
    pre_token_ids = encoded.indices.to_numpy()
    doc_offsets = np.searchsorted(offsets, bounds)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": n_bytes,
            "n_pre_tokens": np.diff(doc_offsets),
            "n_tokens": np.diff(lengths_to_offsets(counts[pre_token_ids])[doc_offsets]),
            "log_probability": -np.diff(
                lengths_to_offsets(costs[pre_token_ids])[doc_offsets]
            )
            / _COST_UNITS,
        }
    )

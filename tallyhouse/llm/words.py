"""Vectorized word tokenization and hashing for batches of texts, using flat arrays."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffers,
)

WHITESPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
SPACE_BYTE = ord(" ")

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word `i` is `data[starts[i]:ends[i]]`, and text `t` has the words from `offsets[t]` to `offsets[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        blocks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) >> 3
        word_ids = np.repeat(long_words, n_tail_blocks)
        byte_offsets = concat_ranges(1, n_tail_blocks) << 3
        tails = (
            blocks[self.starts[word_ids] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - byte_offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(mix64(tails) + byte_offsets.view(np.uint64)),
            lengths_to_offsets(n_tail_blocks)[:-1],
        )
        return mix64(hashes)


def split_words(texts: pa.Array | pa.ChunkedArray, separators: bytes) -> Words:
    """Lowercase ASCII letters, replace separator bytes with spaces and split on runs of spaces."""
    translation_table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )
    raw, text_offsets = to_byte_buffers(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
    boundaries = np.flatnonzero(np.diff(data != SPACE_BYTE, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        data, starts, ends, np.searchsorted(starts, text_offsets), text_offsets[:-1]
    )


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash of each sliding window of `n` consecutive words."""
    ngram_count = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = word_hashes[:ngram_count].copy()
    for offset in range(1, n):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += word_hashes[offset : offset + ngram_count]
    return mix64(ngram_hashes)

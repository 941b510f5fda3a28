"""Sentence and word tokenization that normalizes simple obfuscations.

Lowercases text, maps look-alike digits (leetspeak) to letters, strips punctuation within words, and
rejoins words that are spelled out letter by letter.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    from_byte_buffers,
    run_start_mask,
    split_long_segments,
    lengths_to_offsets,
    sort_with_indices,
    to_byte_buffers,
)

# Longer runs of letters, e.g. in scripts written without spaces, are split into multiple words.
_MAX_WORD_BYTES = 32
_MIN_SPELLED_LETTERS = 4
# Sentinel byte that never occurs in valid UTF-8.
_END_OF_TEXT = b"\xff"
_NORMALIZATION_TABLE = bytes.maketrans(
    b"013457@$" + b"!?" + b"\t\r\v\f", b"oieastas" + b".." + b"    "
)
_PUNCTUATION = string.punctuation.encode()


@dataclass(frozen=True)
class Sentences:
    """Tokenized texts. `words` holds indices into `vocabulary`; text `t` is `words[offsets[t]:offsets[t + 1]]`."""

    vocabulary: pa.Array
    words: np.ndarray
    sentence_of_word: np.ndarray
    offsets: np.ndarray

    def neighbours(self) -> WordPairs:
        """Return the bigrams formed by concatenating adjacent words within each sentence."""
        positions = np.flatnonzero(np.diff(self.sentence_of_word) == 0).astype(np.int32)
        keys, order = sort_with_indices(
            self.words[positions] * np.int64(len(self.vocabulary))
            + self.words[positions + 1]
        )
        is_first = run_start_mask(keys)
        pair_ids = np.empty(len(keys), np.int32)
        pair_ids[order] = np.cumsum(is_first, dtype=np.int32) - 1
        unique_positions = positions[order[is_first]]
        pair_words = (
            self.vocabulary.take(self.words[unique_positions + offset])
            for offset in (0, 1)
        )
        return WordPairs(
            pc.binary_join_element_wise(*pair_words, b""), pair_ids, positions
        )


@dataclass(frozen=True)
class WordPairs:
    """Word bigrams. `vocabulary[pairs[i]]` is the word at `places[i]` joined to the next with no separator."""

    vocabulary: pa.Array
    pairs: np.ndarray
    places: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Tokenize texts, ending a sentence at a newline or at `.`, `?` or `!` followed by whitespace."""
    terminated = pc.binary_join_element_wise(
        pc.utf8_lower(texts).cast(pa.binary()), b"", _END_OF_TEXT
    )
    normalized = (
        to_byte_buffers(terminated)[0]
        .tobytes()
        .translate(_NORMALIZATION_TABLE)
        .replace(b". ", b"\n")
        .translate(None, _PUNCTUATION)
    )
    data = np.frombuffer(normalized, np.uint8)
    is_text_end = data == _END_OF_TEXT[0]
    is_sentence_end = is_text_end | (data == ord("\n"))
    is_letter = ~is_sentence_end & (data != ord(" "))

    # The boundaries and offsets below index into `letters`, which excludes separators.
    separators = np.flatnonzero(~is_letter)
    letters = data[is_letter]
    boundaries = separators - np.arange(len(separators))
    sentence_ends = boundaries[is_sentence_end[separators]]
    text_ends = boundaries[is_text_end[separators]]
    is_single_letter = np.diff(boundaries, prepend=0) == 1
    joinable = np.flatnonzero(
        is_single_letter[:-1] & is_single_letter[1:] & ~is_text_end[separators[:-1]]
    )
    run_ids = np.cumsum(run_start_mask(joinable - np.arange(len(joinable)))) - 1
    boundaries = np.append(
        0,
        np.delete(
            boundaries,
            joinable[np.bincount(run_ids)[run_ids] + 1 >= _MIN_SPELLED_LETTERS],
        ),
    )
    offsets = split_long_segments(
        letters, boundaries[run_start_mask(boundaries)], _MAX_WORD_BYTES
    )

    encoded = from_byte_buffers(letters, offsets).dictionary_encode()
    is_sentence_start = np.zeros(len(offsets), bool)
    is_sentence_start[np.searchsorted(offsets, sentence_ends)] = True
    sentence_ids = lengths_to_offsets(is_sentence_start[1:])[:-1].astype(np.int32)
    text_offsets = np.append(0, np.searchsorted(offsets, text_ends))
    return Sentences(
        encoded.dictionary, encoded.indices.to_numpy(), sentence_ids, text_offsets
    )

"""Detect benchmark contamination in training documents with BM25 retrieval and n-gram overlap verification.

Items are indexed as fragments, and documents are split into passages that overlap by one fragment length,
so a copied fragment is always fully contained in some passage. Each passage is used as a query. BM25
ignores word order, so n-gram overlap measures how much of the question and answer a document contains.
Words are case-insensitive sequences of letters and digits.

A partial or scattered quote can leak an item at any BM25 score, but it must share an n-gram with the item.
All n-grams are therefore indexed too, and every item that shares one with a document is verified.

The index is sent to the tasks, so the documents are not shuffled. A benchmark too large for one index is
sharded, with one pass over the documents per shard. Stop words, IDF and mean fragment length are computed
over the whole benchmark, so matches and scores do not depend on the sharding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm import bm25
from tallyhouse.llm.arrays import (
    run_start_mask,
    distinct,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    sort_with_indices,
)
from tallyhouse.llm.corpus import (
    ROW_BYTES,
    join_on_row_key,
    map_batches,
    row_key,
    stored,
    texts,
)
from tallyhouse.llm.words import NOT_ALPHANUMERIC, Words, hash_ngrams, split_words
from tallyhouse.operators.joins import union_all

FRAGMENT_WORDS = 32
# Index the question and answer separately if both have at least this many words, so either can match on its own.
_MIN_STANDALONE_WORDS = 13
# A term is a stop word if it exceeds both this fraction of the fragments and this fragment count.
_STOP_SHARE, _STOP_FRAGMENTS = 0.01, 5
# A fragment keeps its stop words if removing them would leave fewer distinct terms than this.
_MIN_TERMS = 5
# Latin-1 symbols, general punctuation and CJK punctuation.
_UNICODE_SEPARATOR_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_QUESTION_PATTERN = re.compile(
    r"(?s:.*)(?:\?|(?=\b(?:answer|solution)\s*:))", re.IGNORECASE
)

_ITEMS_SCHEMA = (
    "item_id bigint, key bigint, question_words bigint, fragments array<array<bigint>>"
)
_MATCH_ARROW_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "passage_start": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "leaked": pa.bool_(),
    }
)
_MATCHES_SCHEMA = (
    "item_id bigint, passage_start bigint, score double, question_overlap double, answer_overlap double, "
    "leaked boolean, doc_id bigint, row_key bigint"
)


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for retrieving an item and for classifying it as leaked."""

    # Minimum fraction of a fragment's BM25 weight for a passage to match an item, even one that has not leaked.
    threshold: float = 0.6
    # N-gram size. An item's word overlaps if it is part of an n-gram that also occurs in the document.
    run_words: int = 5
    # Minimum question or answer overlap, and minimum number of overlapping words (capped at the item's length).
    min_overlap: float = 0.5
    min_words: int = 10


def find_matches(
    docs: DataFrame,
    items: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per (document, item) pair where the item is leaked or retrieved by BM25.

    The columns are `item_id`, the best passage's `passage_start` (in words) and `score`, `question_overlap`,
    `answer_overlap`, `leaked`, `doc_id` and `row_key`. Below the BM25 threshold, the best passage is chosen
    from those that share an n-gram with the item. Duplicate documents and items count once, and texts
    without words match nothing.

    `items` must have an `item_id` and either `question` and `answer` columns or a `text` column. For `text`,
    the answer is whatever follows the last question mark or "Answer:", falling back to the last third. Each
    index shard covers about `index_bytes` of items, which bounds the data collected and sent to tasks at once.
    """
    if not 0 < criteria.threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if {"question", "answer"} <= set(items.columns):
        text = concat_ws(" ", "question", "answer")
        question = concat_ws(" ", "question")
    else:
        text = concat_ws(" ", "text")
        question = lit(None).cast("string")
    items = items.select(
        col("item_id").cast("bigint"), text.alias("text"), question.alias("question")
    ).distinct()
    n_shards = (
        items.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    ) // index_bytes + 1
    items = _with_terms(
        stored(
            map_batches(
                items.withColumn("key", xxhash64("item_id", "text")),
                _split_items_into_fragments,
                _ITEMS_SCHEMA,
            )
        )
    )
    fragments = items.select(explode("terms").alias("terms"))
    totals = fragments.agg(count("*"), zeroifnull(F.sum(size("terms")))).first()
    doc_freqs = stored(_count_document_frequencies(fragments))

    keyed_docs = texts(docs).select(
        "doc_id", row_key().alias("row_key"), make_valid_utf8("text").alias("text")
    )
    shard_matches = []
    for shard_id in range(n_shards):
        shard = items.filter(pmod("key", lit(n_shards)) == shard_id)
        shard_doc_freqs = doc_freqs.join(
            shard.select(explode(flatten("terms")).alias("term")), "term", "left_semi"
        ).toArrow()
        terms, order = sort_with_indices(
            shard_doc_freqs["term"].to_numpy().view(np.uint64)
        )
        global_stats = bm25.CollectionStats(
            *totals, terms, shard_doc_freqs["count"].to_numpy()[order]
        )
        benchmark = _BenchmarkIndex(
            shard.toArrow().sort_by("key"), global_stats, criteria.run_words
        )
        shard_matches.append(
            stored(
                map_batches(
                    keyed_docs,
                    partial(_match_batch, benchmark, criteria),
                    _MATCHES_SCHEMA,
                ).distinct()
            )
        )
    return union_all(shard_matches)


def flag_documents(
    docs: DataFrame, items: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and an array of `leaks` sorted by item for each row of `docs`."""
    leak_struct = struct(
        "item_id", "passage_start", "score", "question_overlap", "answer_overlap"
    )
    leaked_matches = find_matches(docs, items, criteria).filter("leaked")
    leaks = leaked_matches.groupBy("doc_id", "row_key").agg(
        sort_array(collect_list(leak_struct)).alias("leaks")
    )
    doc_keys = texts(docs).select("doc_id", row_key().alias("row_key"))
    joined = doc_keys.join(
        leaks,
        doc_keys.doc_id.eqNullSafe(leaks.doc_id) & (doc_keys.row_key == leaks.row_key),
        "left",
    )
    return joined.select(
        doc_keys.doc_id,
        isnotnull("leaks").alias("contaminated"),
        coalesce("leaks", array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return the rows of `docs` that leak no benchmark item, preserving all columns and duplicate rows."""
    leaked_matches = find_matches(docs, items, criteria).filter("leaked")
    return join_on_row_key(
        docs, stored(leaked_matches.select("doc_id", "row_key").distinct()), "left_anti"
    )


def _tokenize(contents: pa.Array) -> Words:
    return split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(contents), _UNICODE_SEPARATOR_PATTERN, " "
        ),
        NOT_ALPHANUMERIC,
    )


def _extract_question(item: dict) -> str:
    if item["question"] is not None:
        return item["question"]
    match = _QUESTION_PATTERN.match(item["text"])
    return match[0] if match else ""


def _split_items_into_fragments(items: pa.RecordBatch) -> pa.RecordBatch:
    """Split each item into `fragments` of word hashes and count the words in its question."""
    words = _tokenize(items["text"])
    extracted_counts = _tokenize(
        pa.array(list(map(_extract_question, items.to_pylist())), pa.string())
    ).counts
    has_question = items["question"].is_valid().to_numpy(zero_copy_only=False)
    has_boundary = has_question | (extracted_counts > 0) & (
        extracted_counts < words.counts
    )
    question_words = np.where(
        has_boundary, extracted_counts, words.counts - words.counts // 3
    )

    index_separately = (
        np.minimum(question_words, words.counts - question_words)
        >= _MIN_STANDALONE_WORDS
    )
    first_part_lengths = np.where(index_separately, question_words, words.counts)
    part_lengths = np.column_stack(
        [first_part_lengths, words.counts - first_part_lengths]
    ).ravel()
    n_fragments = -(-part_lengths // FRAGMENT_WORDS)
    part_ids = np.repeat(np.arange(len(part_lengths)), n_fragments)
    fragment_lengths = (
        part_lengths[part_ids] + concat_ranges(0, n_fragments)
    ) // n_fragments[part_ids]
    fragments = pa.ListArray.from_arrays(
        lengths_to_offsets(fragment_lengths), words.hashes().view(np.int64)
    )
    return pa.record_batch(
        {
            "item_id": items["item_id"],
            "key": items["key"],
            "question_words": question_words,
            "fragments": pa.ListArray.from_arrays(
                lengths_to_offsets(n_fragments)[::2], fragments
            ),
        }
    )


def _count_document_frequencies(fragments: DataFrame) -> DataFrame:
    """Return each `term` with the `count` of fragments that contain it."""
    return (
        fragments.select(explode(array_distinct("terms")).alias("term"))
        .groupBy("term")
        .count()
    )


def _with_terms(items: DataFrame) -> DataFrame:
    """Add a `terms` column containing each fragment's words with stop words removed.

    Stop words add little signal, but every passage would have to traverse their long posting lists.
    There are fewer than `FRAGMENT_WORDS / _STOP_SHARE` of them, regardless of benchmark size.
    """
    fragments = items.select(explode("fragments").alias("terms"))
    frequent_terms = _count_document_frequencies(fragments).filter(
        col("count") > max(_STOP_SHARE * fragments.count(), _STOP_FRAGMENTS)
    )
    stop_words = [row.term for row in frequent_terms.collect()]

    def remove_stop_words(fragment: Column) -> Column:
        filtered = F.filter(fragment, lambda word: ~word.isin(stop_words))
        return when(size(array_distinct(filtered)) < _MIN_TERMS, fragment).otherwise(
            filtered
        )

    return items.withColumn("terms", transform("fragments", remove_stop_words))


def _flatten_fragments(items: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of the items' fragments and the length of each fragment."""
    fragments = items.combine_chunks().flatten()
    return fragments.flatten().to_numpy().view(
        np.uint64
    ), fragments.value_lengths().to_numpy().astype(np.int64)


class _NgramIndex:
    """Index of all word n-grams in a set of items. An item shorter than `ngram_size` forms a single n-gram."""

    def __init__(self, word_hashes: np.ndarray, offsets: np.ndarray, ngram_size: int):
        word_counts = np.diff(offsets)
        lengths = np.minimum(word_counts, ngram_size)
        ngram_counts = (word_counts - lengths + 1) * (word_counts > 0)
        starts = concat_ranges(offsets[:-1], ngram_counts)
        lengths = np.repeat(lengths, ngram_counts)
        self.different_lengths = np.unique(lengths).tolist()
        ngram_hashes = np.zeros(len(starts), np.uint64)
        for length in self.different_lengths:
            ngram_hashes[lengths == length] = hash_ngrams(word_hashes, length)[
                starts[lengths == length]
            ]
        self.hashes, unique_indices, ngram_ids = distinct(ngram_hashes)
        self.lengths = lengths[unique_indices]
        self.starts = starts[np.argsort(ngram_ids)]
        self.offsets = lengths_to_offsets(np.bincount(ngram_ids))
        self.starting_at = np.full(len(word_hashes), -1, np.int32)
        self.starting_at[starts] = ngram_ids

    def find(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and IDs of indexed n-grams found in the given texts, sorted by position."""
        matches = [np.zeros((2, 0), np.int64)]
        for length in self.different_lengths:
            ngram_ids = (
                pc.index_in(hash_ngrams(word_hashes, length), pa.array(self.hashes))
                .fill_null(-1)
                .to_numpy()
            )
            positions = np.flatnonzero(ngram_ids >= 0)
            positions = positions[
                positions + length
                <= offsets[np.searchsorted(offsets, positions, "right")]
            ]
            matches.append(np.stack([positions, ngram_ids[positions]]))
        positions, ngram_ids = np.hstack(matches)
        order = np.argsort(positions)
        return positions[order], ngram_ids[order]

    def covered(self, ngram_ids: np.ndarray) -> np.ndarray:
        """Return the positions of the item words covered by any of the given n-grams."""
        ngram_ids = np.unique(ngram_ids)
        counts = self.offsets[ngram_ids + 1] - self.offsets[ngram_ids]
        return np.unique(
            concat_ranges(
                self.starts[concat_ranges(self.offsets[ngram_ids], counts)],
                np.repeat(self.lengths[ngram_ids], counts),
            )
        )


class _BenchmarkIndex:
    """The BM25 fragment index and n-gram index for one shard of benchmark items."""

    def __init__(self, items: pa.Table, whole: bm25.CollectionStats, ngram_size: int):
        word_hashes, fragment_lengths = _flatten_fragments(items["fragments"])
        n_fragments = pc.list_value_length(items["fragments"]).to_numpy()
        self.ids = items["item_id"].to_pylist()
        self.question_words = items["question_words"].to_numpy()
        self.offsets = lengths_to_offsets(fragment_lengths)[
            lengths_to_offsets(n_fragments)
        ]
        self.item_of_fragment = lengths_to_segment_ids(n_fragments)
        self.index = bm25.InvertedIndex(
            *_flatten_fragments(items["terms"]), whole=whole
        )
        self.runs = _NgramIndex(word_hashes, self.offsets, ngram_size)

    def verify(
        self, retrieved: np.ndarray, ngram_ids: np.ndarray, criteria: MatchCriteria
    ) -> Iterator[tuple[int, dict]]:
        """Yield the question and answer overlap of each retrieved or leaked item, given a document's n-grams."""
        covered = self.runs.covered(ngram_ids)
        covered_items = np.searchsorted(self.offsets, covered, "right") - 1
        items = np.union1d(covered_items, retrieved)
        in_question = (
            covered < self.offsets[covered_items] + self.question_words[covered_items]
        )
        question_hits, answer_hits = (
            np.bincount(
                np.searchsorted(items, covered_items[mask]), minlength=len(items)
            )
            for mask in (in_question, ~in_question)
        )
        n_words = self.offsets[items + 1] - self.offsets[items]
        n_question_words = self.question_words[items]
        question_overlap = question_hits / np.maximum(n_question_words, 1)
        answer_overlap = answer_hits / np.maximum(n_words - n_question_words, 1)
        meets_min_words = question_hits + answer_hits >= np.minimum(
            criteria.min_words, n_words
        )
        leaked = meets_min_words & (
            np.maximum(question_overlap, answer_overlap) >= criteria.min_overlap
        )
        for i in np.flatnonzero(leaked | np.isin(items, retrieved)):
            overlaps = {
                "question_overlap": question_overlap[i],
                "answer_overlap": answer_overlap[i],
            }
            yield items[i], {
                "item_id": self.ids[items[i]],
                "leaked": bool(leaked[i]),
            } | overlaps

    def best_quote(
        self,
        item: int,
        term_ids: np.ndarray,
        positions: np.ndarray,
        ngram_ids: np.ndarray,
    ) -> tuple[int, float]:
        """Return the start and score of the best passage quoting `item`, given a document's `ngram_ids` at `positions`."""
        positions = positions[
            np.isin(
                ngram_ids,
                self.runs.starting_at[self.offsets[item] : self.offsets[item + 1]],
            )
        ]
        starts = np.unique(positions - positions % FRAGMENT_WORDS)
        fragment_ids = np.arange(
            *np.searchsorted(self.item_of_fragment, [item, item + 1])
        )
        passages = (term_ids[start : start + 2 * FRAGMENT_WORDS] for start in starts)
        scores = np.round(
            [
                self.index.score(passage[passage >= 0], fragment_ids).max()
                for passage in passages
            ],
            9,
        )
        return starts[scores.argmax()], scores.max()


def _match_batch(
    benchmark: _BenchmarkIndex, criteria: MatchCriteria, batch: pa.RecordBatch
) -> pa.RecordBatch:
    words = _tokenize(batch["text"])
    word_hashes = words.hashes()
    term_ids = (
        pc.index_in(word_hashes, pa.array(benchmark.index.terms))
        .fill_null(-1)
        .to_numpy()
    )
    positions = np.flatnonzero(term_ids >= 0)
    # A passage's ID is the offset of its first word. Each word belongs to the current passage and the previous one.
    doc_starts = np.repeat(words.offsets[:-1], words.counts)[positions]
    current_starts = positions - (positions - doc_starts) % FRAGMENT_WORDS
    passage_starts = np.append(
        current_starts, np.maximum(current_starts - FRAGMENT_WORDS, doc_starts)
    )
    passage_starts, fragment_ids, scores = benchmark.index.search(
        passage_starts, np.tile(term_ids[positions], 2), criteria.threshold
    )

    rows = np.searchsorted(words.offsets, passage_starts, "right") - 1
    items = benchmark.item_of_fragment[fragment_ids]
    scores = scores.round(9)
    best = np.lexsort((passage_starts, -scores, items, rows))
    best = best[run_start_mask(rows[best], items[best])]
    passage_starts = passage_starts[best]
    scores = scores[best]
    items = items[best]
    rows = rows[best]

    ngram_positions, ngram_ids = benchmark.runs.find(word_hashes, words.offsets)
    ngram_offsets = np.searchsorted(ngram_positions, words.offsets)
    matches = []
    matched_rows = []
    for row in np.union1d(rows, np.flatnonzero(np.diff(ngram_offsets))):
        doc_start, doc_end = words.offsets[row : row + 2]
        hit_slice = slice(*np.searchsorted(rows, [row, row + 1]))
        ngram_slice = slice(*ngram_offsets[row : row + 2])
        retrieved = dict(
            zip(
                items[hit_slice],
                zip(passage_starts[hit_slice] - doc_start, scores[hit_slice]),
            )
        )
        doc_features = (
            term_ids[doc_start:doc_end],
            ngram_positions[ngram_slice] - doc_start,
            ngram_ids[ngram_slice],
        )
        for item, match in benchmark.verify(
            items[hit_slice], ngram_ids[ngram_slice], criteria
        ):
            start, score = retrieved.get(item) or benchmark.best_quote(
                item, *doc_features
            )
            matches.append(match | {"passage_start": start, "score": score})
            matched_rows.append(row)
    match_columns = dict(
        zip(
            _MATCH_ARROW_SCHEMA.names,
            pa.RecordBatch.from_pylist(matches, _MATCH_ARROW_SCHEMA).columns,
        )
    )
    key_columns = {
        name: batch[name].take(pa.array(matched_rows, pa.int64()))
        for name in ("doc_id", "row_key")
    }
    return pa.record_batch(match_columns | key_columns)

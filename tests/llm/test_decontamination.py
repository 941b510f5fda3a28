import math
import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import bm25, decontamination, queries
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    delivered,
    documents,
    apply_random_edits,
    generate_text,
    words,
)
from tests.support import assert_same_rows

# The benchmark items are synthetic.
QUESTION = generate_text(30, "question")
ANSWER = generate_text(16, "answer")
LONG = generate_text(400, "long item")
BENCHMARK_ITEMS = [
    (1, f"{QUESTION}? {ANSWER}"),
    (2, LONG),
    (3, "Which zorb is glim? Blay"),
    (4, None),
    (5, "?"),
    (2, LONG),
]


def brute_force_bm25(entries, tokenized_queries, threshold):
    doc_freq = Counter(term for entry in entries for term in set(entry))
    avg_length = np.mean(list(map(len, entries)))
    for entry_id, entry in enumerate(entries):
        length_norm = bm25.K1 * (1 - bm25.B + bm25.B * len(entry) / avg_length)
        idf = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            for term in entry
        }
        weights = {
            term: idf[term] * tf * (bm25.K1 + 1) / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        for query_id, terms in enumerate(tokenized_queries):
            score = sum(weights.get(term, 0) for term in set(terms)) / sum(
                weights.values()
            )
            if score >= threshold - 1e-9:
                yield query_id, entry_id, score


@pytest.mark.parametrize(
    ("threshold", "block_size"), [(0.1, 8), (0.4, 1), (0.6, 3), (1.0, 64)]
)
def test_block_max_wand_matches_brute_force(threshold, block_size):
    rng = np.random.default_rng(block_size)
    entries = [rng.zipf(1.3, rng.integers(1, 25)).tolist() for _ in range(150)]
    query_terms = [
        rng.zipf(1.3, rng.integers(1, 60)).tolist() for _ in range(150)
    ] + entries[:20]
    index = bm25.InvertedIndex(
        np.concatenate(entries).astype(np.uint64),
        np.array(list(map(len, entries))),
        block_size,
    )
    term_ids = {term: i for i, term in enumerate(index.terms.tolist())}
    pairs = np.array(
        [
            (i, term_ids[term])
            for i, terms in enumerate(query_terms)
            for term in terms
            if term in term_ids
        ]
    )
    matches = zip(*(column.tolist() for column in index.search(*pairs.T, threshold)))
    assert_same_rows(
        list(matches), list(brute_force_bm25(entries, query_terms, threshold))
    )


@pytest.mark.parametrize("index_bytes", [1500, 1 << 20])
def test_detects_leaks_at_any_offset(spark, index_bytes):
    rows = [
        (i, f"{generate_text(i, 0)} {QUESTION} {ANSWER} {generate_text(40, 1)}")
        for i in range(70)
    ]
    rows += [
        (100, f"{generate_text(30_000, 2)} “{QUESTION.upper()}”\n— {ANSWER}!"),
        (101, f"{QUESTION} {generate_text(30, 3)}"),
        (102, f"{generate_text(30, 4)} {ANSWER}"),
        (103, " ".join(sorted(f"{QUESTION} {ANSWER}".split()))),
        (104, "which zorb is glim: blay"),
        (None, LONG),
        *EDGE_CASE_ROWS,
    ]
    items = spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string")
    matches = decontamination.find_matches(
        documents(spark, rows), items, index_bytes=index_bytes
    )
    expected = [(doc_id, 1, 1.0, 1.0, True) for doc_id in (*range(70), 100)]
    expected += [
        (101, 1, 1.0, 0.0, True),
        (102, 1, 0.0, 1.0, True),
        (103, 1, 0.0, 0.0, False),
    ]
    expected += [(104, 3, 1.0, 1.0, True), (None, 2, 1.0, 1.0, True)]
    assert_same_rows(
        matches.select(
            "doc_id", "item_id", "question_overlap", "answer_overlap", "leaked"
        ),
        expected,
    )


def brute_force_contamination(rows, items, criteria):
    for doc_id, text in rows:
        for item_id, question, answer in items:
            tokens, question_length = f"{question} {answer}".split(), len(
                question.split()
            )
            length, covered = min(criteria.run_words, len(tokens)), np.zeros(
                len(tokens), bool
            )
            for start in range(len(tokens) - length + 1):
                covered[start : start + length] |= (
                    f" {' '.join(tokens[start : start + length])} " in f" {text} "
                )
            overlaps = [
                float(part.sum() / max(len(part), 1))
                for part in np.split(covered, [question_length])
            ]
            if (
                covered.sum() >= min(criteria.min_words, len(tokens))
                and max(overlaps) >= criteria.min_overlap
            ):
                yield doc_id, item_id, *overlaps


@pytest.mark.parametrize(
    "criteria",
    [decontamination.MatchCriteria(), decontamination.MatchCriteria(1.0, 3, 0.3, 6)],
)
def test_partial_and_fragmented_leaks_match_brute_force(spark, criteria):
    items, excerpts = [], []
    for size in (1, 4, *range(15, 61)):
        item, split_at = words(size, f"item {size}"), size - size // 3
        items.append((size, " ".join(item[:split_at]), " ".join(item[split_at:])))
        fragmented = [
            word
            for start in range(0, size, 5)
            for word in item[start : start + 5] + words(70, start)
        ]
        excerpts += [
            item[:split_at],
            item[split_at:],
            item[size // 4 : -size // 4],
            item[-10:],
            item[-9:],
            fragmented,
        ]
    rows = [
        (i, " ".join(words(i % 50, i) + excerpt)) for i, excerpt in enumerate(excerpts)
    ]
    benchmark = spark.createDataFrame(
        items, "item_id bigint, question string, answer string"
    )
    leaks = decontamination.find_matches(
        documents(spark, rows), benchmark, criteria
    ).filter("leaked")
    expected = list(brute_force_contamination(rows, items, criteria))
    assert_same_rows(
        leaks.select("doc_id", "item_id", "question_overlap", "answer_overlap"),
        expected,
    )


def test_detects_stop_word_leaks_without_matching_across_documents(spark):
    stop_words = words(10, "common answer")
    items = [(i, f"{generate_text(12, i)}? {' '.join(stop_words)}") for i in range(8)]
    rows = [
        (1, " ".join(["x"] * 70 + stop_words)),
        (2, " ".join(stop_words[:9])),
        (3, stop_words[9]),
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    matches = decontamination.find_matches(
        documents(spark, rows).coalesce(1), benchmark
    )
    expected = [(1, item_id, 64, 0.0, True) for item_id in range(8)]
    assert_same_rows(
        matches.select("doc_id", "item_id", "passage_start", "score", "leaked"),
        expected,
    )


def test_scores_are_independent_of_index_count(spark):
    items = [
        (i, f"{generate_text(4, i % 2)} {generate_text(12 + 2 * i, f'item {i}')}")
        for i in range(14)
    ]
    docs = documents(
        spark, [(i, apply_random_edits(text, 1 + i // 2, i)) for i, text in items]
    )
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    expected = decontamination.find_matches(docs, benchmark).collect()
    assert any(0.6 < match.score < 1 for match in expected)
    assert_same_rows(
        decontamination.find_matches(docs, benchmark, index_bytes=1200),
        list(map(tuple, expected)),
    )


def test_drops_only_contaminated_rows_when_ids_are_shared(spark):
    rows = [(1, QUESTION, "yes"), (None, None, ANSWER)]
    items = spark.createDataFrame(
        rows, "item_id bigint, question string, answer string"
    )
    clean = [*EDGE_CASE_ROWS, (1, "yes")]
    contaminated = [
        (9006, apply_random_edits(QUESTION, 2, 0)),
        (None, ANSWER),
        (None, ANSWER),
    ]
    docs = documents(spark, clean + contaminated)
    result = decontamination.drop_contaminated(docs, items)
    assert_same_rows(result.select("doc_id", "text"), clean)
    assert_columns_preserved(result, docs)
    flags = decontamination.flag_documents(docs, items).select("doc_id", "contaminated")
    assert_same_rows(
        flags, [(row[0], row in contaminated) for row in clean + contaminated]
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], BENCHMARK_ITEMS), ([(1, LONG)], []), ([(1, None)], BENCHMARK_ITEMS)],
)
def test_flags_nothing_for_empty_or_null_input(spark, rows, items):
    items = spark.createDataFrame(items, "item_id bigint, text string")
    assert_same_rows(
        decontamination.flag_documents(documents(spark, rows), items),
        [(1, False, [])] * len(rows),
    )


def test_query_flags_only_documents_containing_benchmark_items(spark, folder):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", (text or "").lower()), ""])

    items = [
        normalize(text)
        for _, text in delivered(folder, "benchmark", ("item_id", "text"))
    ]
    expected = [
        (doc_id, any(map(normalize(text).__contains__, items)))
        for doc_id, text in delivered(folder)
    ]
    assert_same_rows(
        queries.benchmark_leaks(spark, folder).select("doc_id", "contaminated"),
        expected,
    )

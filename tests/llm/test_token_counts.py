import re
from functools import cache

import pyarrow as pa
import pytest

from tallyhouse.llm import queries, token_counts
from tallyhouse.llm.token_counts import Vocabulary
from tests.llm.samples import EDGE_CASE_ROWS, delivered, documents
from tests.support import assert_same_rows, get_physical_plan


def pre_tokenize(text):
    return re.findall(rb" +[^ ]*", f" {text}".encode()) if text else []


@pytest.fixture(scope="module")
def brute_force():
    """Return a reference function that computes token statistics with a naive Viterbi search per pre-token."""
    scores = token_counts.load_piece_scores()
    scores = (
        dict.fromkeys((bytes([byte]) for byte in range(256)), min(scores.values()) - 10)
        | scores
    )
    costs = {piece: round(-score * 1e6) for piece, score in scores.items()}
    max_piece_length = max(map(len, scores))

    @cache
    def find_best_path(word):
        paths = [(0, 0)]
        for stop in range(1, len(word) + 1):
            starts = [
                start
                for start in range(max(stop - max_piece_length, 0), stop)
                if word[start:stop] in costs
            ]
            paths.append(
                min(
                    (paths[start][0] + costs[word[start:stop]], paths[start][1] + 1)
                    for start in starts
                )
            )
        return paths[-1]

    def compute_token_stats(text):
        paths = list(map(find_best_path, pre_tokenize(text)))
        total_cost = sum(path[0] for path in paths)
        n_tokens = sum(path[1] for path in paths)
        return len((text or "").encode()), len(paths), n_tokens, -total_cost / 1e6

    return compute_token_stats


def test_picks_most_likely_segmentation_and_breaks_ties_by_fewest_tokens(spark):
    vocabulary = Vocabulary.from_scores(
        {b" abc": -9, b" a": -1, b"bc": -1, b" ab": -2, b"b": -1}
    )
    result = token_counts.count_tokens(
        documents(spark, [(1, "abc"), (2, "ab"), (3, "aé a")]), vocabulary
    )
    assert_same_rows(
        result, [(1, 3, 1, 2, -2.0), (2, 2, 1, 1, -2.0), (3, 5, 2, 4, -40.0)]
    )


def test_long_pre_tokens_are_segmented_without_chunking(spark, brute_force):
    rows = list(
        enumerate(
            ("information" * 1000)[:size] for size in (254, 255, 256, 257, 264, 11_000)
        )
    )
    rows += [(10, f"a {'日本語' * 300} b {'x=f(y);' * 300}")]
    result = token_counts.count_tokens(
        documents(spark, rows), token_counts.load_vocabulary()
    )
    assert_same_rows(result, [(doc_id, *brute_force(text)) for doc_id, text in rows])


def test_shared_prefix_is_scored_once():
    scores, terminals = token_counts.compute_forward_scores(
        Vocabulary.from_scores({}), pa.array([b"tea", b"team", b"ten"])
    )
    assert (
        len(scores) == len(["", "t", "te", "tea", "ten", "team"])
        and len(set(terminals)) == 3
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [*EDGE_CASE_ROWS, (1, "  two  blanks \n"), (2, " " * 600)]],
)
def test_edge_cases_match_brute_force(spark, brute_force, rows):
    result = token_counts.count_tokens(
        documents(spark, rows), token_counts.load_vocabulary()
    )
    assert_same_rows(result, [(doc_id, *brute_force(text)) for doc_id, text in rows])


def test_query_matches_brute_force_without_shuffle(spark, folder, brute_force):
    result = queries.unigram_token_counts(spark, folder)
    assert_same_rows(
        result, [(doc_id, *brute_force(text)) for doc_id, text in delivered(folder)]
    )
    assert "Exchange" not in get_physical_plan(result)

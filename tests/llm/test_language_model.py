import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from tallyhouse.llm import hash_arrays, language_model, queries
from tests.llm.samples import (
    SKEWED_ROWS,
    EDGE_CASE_ROWS,
    delivered,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows


class ReferenceLanguageModel:
    """Dictionary-based reference implementation of the modified Kneser-Ney n-gram model."""

    def __init__(self, texts, order):
        self.order, self.frequency = order, Counter(
            ngram[-1] for text in texts for ngram in self.grams(text, 1)
        )
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text, order))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {}
        self.total = Counter()
        self.freed = defaultdict(float)
        for n, counts in self.counts.items():
            counts_of_counts = Counter(counts.values())
            self.discounts[n] = [
                0,
                *language_model.estimate_discounts(
                    *(counts_of_counts[k] for k in (1, 2, 3, 4))
                ),
            ]
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[n][min(count, 3)]
        self.n_tokens = self.frequency.total()

    @staticmethod
    def grams(text, order):
        tokens = (
            ["start"] * (order - 1) + (text or "").encode().lower().split() + ["end"]
        )
        return [
            tuple(tokens[start : start + order])
            for start in range(len(tokens) - order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.frequency) + 1)
        context = ngram[:-1]
        count = self.counts[len(ngram)][ngram]
        p_lower = self.probability(ngram[1:])
        if not self.total[context]:
            return p_lower
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.freed[context] * p_lower
        ) / self.total[context]

    def score(self, text):
        ngrams = self.grams(text, self.order)
        counts = [self.frequency[ngram[-1]] for ngram in ngrams]
        unigram_log_prob = sum(
            math.log10((count + 1) / (self.n_tokens + len(self.frequency) + 1))
            for count in counts
        )
        log_prob = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(map(bool, counts)),
            unigram_log_prob,
            log_prob,
            10 ** (-log_prob / len(ngrams)),
        )


def test_estimates_discounts_from_counts_of_counts():
    assert language_model.estimate_discounts(100, 50, 20, 10) == pytest.approx(
        [0.5, 1.4, 2.0]
    )
    assert language_model.estimate_discounts(
        100, 0, 20, 10
    ) == language_model.estimate_discounts(9, 1, 50, 1)


def test_reference_probabilities_sum_to_one_for_any_context():
    model = ReferenceLanguageModel(["a b c a b d", "b c", "", "a b c"], 3)
    for context in [("start", "start"), (b"a", b"b"), (b"z", b"b"), (b"z", b"z")]:
        assert sum(
            model.probability((*context, token)) for token in [*model.frequency, b"new"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_reference_after_save_and_load(spark, tmp_path, order):
    train_rows = [
        (i, apply_random_edits(generate_text(80, i % 7), i % 5, i)) for i in range(60)
    ] + EDGE_CASE_ROWS
    language_model.train(
        documents(spark, train_rows), order, str(tmp_path), block_bytes=50_000
    )
    eval_rows = [
        *train_rows,
        (70, generate_text(50, "unseen")),
        (71, generate_text(80, 3).upper()),
    ]
    result = language_model.score(
        documents(spark, eval_rows),
        language_model.load(spark, str(tmp_path)),
        2,
        90_000,
    )
    reference = ReferenceLanguageModel([text for _, text in train_rows], order)
    assert_same_rows(
        result, [(doc_id, *reference.score(text)) for doc_id, text in eval_rows]
    )
    with pytest.raises(FileExistsError):
        language_model.train(documents(spark, []), order, str(tmp_path))


def test_counts_and_scores_all_duplicates_of_hot_rows(spark):
    docs = documents(spark, SKEWED_ROWS)
    reference = ReferenceLanguageModel([text for _, text in SKEWED_ROWS], 2)
    result = language_model.score(
        docs, language_model.train(docs, 2, block_bytes=20_000), 1, 20_000
    )
    assert_same_rows(
        result, [(doc_id, *reference.score(text)) for doc_id, text in SKEWED_ROWS]
    )


def test_handles_empty_training_corpus(spark):
    model = language_model.train(documents(spark, []))
    assert_same_rows(
        language_model.score(documents(spark, [(1, "a b")]), model),
        [(1, 3, 0, 0.0, 0.0, 1.0)],
    )
    assert language_model.score(documents(spark, []), model).isEmpty()


def test_remote_shard_is_memory_mapped_from_local_copy(tmp_path, monkeypatch):
    remote_fs = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    monkeypatch.setattr(hash_arrays, "_resolve", lambda uri: (remote_fs, uri))
    keys = np.array([0, 1, 5, 2**40, 2**46 - 1], np.uint64)
    hash_arrays.write_shard("model/shard", keys, 46, [np.array([7, 8, 7, 2**50, 1])])
    lookup_keys = np.array([0, 2, 5, 6, 2**40, 2**41, 2**46 - 1], np.uint64)
    assert hash_arrays.lookup_counts("model/shard", lookup_keys, 46)[0].tolist() == [
        7,
        0,
        7,
        0,
        2**50,
        0,
        1,
    ]


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, folder
):
    rows = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 7 == 2, text)
        for doc_id, text in delivered(folder)
    ]
    reference = ReferenceLanguageModel(
        [text for _, held_out, text in rows if not held_out], 3
    )
    scores = [
        (doc_id, held_out, reference.score(text)) for doc_id, held_out, text in rows
    ]
    expected = [
        (doc_id, held_out, *score[:2], reference.n_tokens, *score[2:])
        for doc_id, held_out, score in scores
    ]
    assert_same_rows(queries.language_model_scores(spark, folder), expected)
    assert sum(score[3] - score[2] for _, held_out, score in scores if held_out) > 0

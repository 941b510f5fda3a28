"""Toxicity classifier based on a multiple-instance support vector machine (Andrews et al., 2002).

A sentence is scored by its most toxic word, so every word of a clean sentence is a negative, and a toxic
sentence has at least one positive (its *witness*). Training alternates between fitting the SVM on witnesses
and hard negatives, and reselecting both. Logistic calibration then maps a text's top margins to a probability.

Adjacent words in a sentence are also concatenated into one token, which counts if its margin is positive and
exceeds that of both words. This catches insults split by a space or made of two harmless words.

Labels may apply to single sentences or to longer texts. Within a toxic text, a sentence is treated as toxic
if it contains a *suspect* word: one that, along with similar words, rarely occurs in clean texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import run_start_mask, lengths_to_segment_ids, concat_ranges
from tallyhouse.llm.logistic import fit_logistic, sigmoid
from tallyhouse.llm.sentences import WordPairs, Sentences, split_sentences
from tallyhouse.llm.string_kernel import (
    N_FEATURES,
    KernelMachine,
    SubsequenceKernel,
    fit_kernel_machine,
)

_TRAINING_ROUNDS = 4
_SVM_COST = 3.0
# Toxic rate thresholds: a word is suspect at or above the first (smoothed rate) and clean below the second (raw rate).
_SUSPECT_SHARE, _CLEAN_SHARE = 0.9, 0.75
# Maximum number of witnesses, and of hard negatives added per training round.
_MAX_WORDS = 1500
# Minimum count for a witness to be augmented with obfuscated variants, and the cap on variants (most frequent first).
_WELL_ATTESTED, _MAX_DISGUISES = 5, 500
# Prior for when labels are scarce: coefficients for the top three margins, the log length and the intercept.
_CALIBRATION_PRIOR = np.array([3.0, 2.0, 1.0, 0.0, 0.0])
_TYPICAL_WORD_COUNT = 250


@dataclass(frozen=True)
class ToxicityModel:
    machine: KernelMachine
    curve: list[float]

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's toxicity probability and its top word or word pair (null unless its margin is positive)."""
        sentences = split_sentences(texts)
        word_pairs = sentences.neighbours()
        vocabulary = pa.concat_arrays([sentences.vocabulary, word_pairs.vocabulary])
        features, top_token_ids = _pool_margins(
            sentences, word_pairs, _compute_margins(self.machine, sentences, word_pairs)
        )
        scores = sigmoid(features @ self.curve) * (np.diff(sentences.offsets) > 0)
        return scores, vocabulary.take(
            pa.array(top_token_ids, mask=features[:, 0] <= 0)
        ).cast(pa.string())


def fit_model(
    texts: pa.Array,
    is_toxic: np.ndarray,
    weights: np.ndarray,
    kernel: SubsequenceKernel,
    n_landmarks: int,
) -> ToxicityModel:
    """Fit the model on a weighted sample. Fall back to predicting the base rate if no word is discriminative."""
    sentences = split_sentences(texts)
    word_pairs = sentences.neighbours()
    text_ids = lengths_to_segment_ids(np.diff(sentences.offsets)).astype(np.int32)
    toxic_doc_freq, doc_freq = _count_document_frequencies(
        text_ids, sentences.words, is_toxic
    )
    is_clean = toxic_doc_freq < _CLEAN_SHARE * doc_freq
    pair_toxic_doc_freq, pair_doc_freq = _count_document_frequencies(
        text_ids[word_pairs.places], word_pairs.pairs, is_toxic
    )
    is_clean_pair = pair_toxic_doc_freq < _CLEAN_SHARE * pair_doc_freq
    # Most pairs are rare, so smooth their toxic rates towards the overall rate for pairs.
    pair_prior = pair_toxic_doc_freq.sum() / max(pair_doc_freq.sum(), 1)
    is_suspect_pair = pair_toxic_doc_freq + 2 * pair_prior >= _SUSPECT_SHARE * (
        pair_doc_freq + 2
    )
    if (is_clean.all() and not is_suspect_pair.any()) or not is_clean.any():
        log_odds = float(np.log((weights @ is_toxic + 1) / (weights @ ~is_toxic + 2)))
        return ToxicityModel(
            KernelMachine(kernel, [], [], -1.0), [0.0, 0.0, 0.0, 0.0, log_odds]
        )

    toxic_rates = _estimate_toxic_rates(
        sentences.vocabulary, toxic_doc_freq, doc_freq, kernel.length
    )
    # A suspect pair is a witness only if neither of its words is suspect on its own.
    phrases = np.flatnonzero(is_suspect_pair[word_pairs.pairs])
    phrases = phrases[
        _max_over_pair(sentences, word_pairs.places[phrases], toxic_rates)
        < _SUSPECT_SHARE
    ]
    has_phrase = np.isin(np.arange(len(texts)), text_ids[word_pairs.places[phrases]])
    phrases = word_pairs.pairs[phrases] + len(sentences.vocabulary)
    positions = np.flatnonzero(is_toxic[text_ids] & ~is_clean[sentences.words])
    word_ids = sentences.words[positions]
    sentence_ids = sentences.sentence_of_word[positions]
    is_suspect = toxic_rates[word_ids] >= _SUSPECT_SHARE
    is_top_candidate = (
        _is_group_max(text_ids[positions], toxic_rates[word_ids])
        & ~has_phrase[text_ids[positions]]
    )
    in_toxic_sentence = np.isin(
        sentence_ids, sentence_ids[is_suspect | is_top_candidate]
    )

    clean_ids = np.flatnonzero(is_clean)
    margins = toxic_rates
    negatives = np.union1d(
        _top_k(clean_ids, doc_freq, _MAX_WORDS // 2),
        clean_ids[:: 2 * len(clean_ids) // _MAX_WORDS + 1],
    )
    vocabulary = pa.concat_arrays([sentences.vocabulary, word_pairs.vocabulary])
    is_clean = np.append(is_clean, is_clean_pair)
    doc_freq = np.append(doc_freq, pair_doc_freq)
    for _ in range(_TRAINING_ROUNDS):
        negatives = np.append(
            negatives,
            _top_k(clean_ids[~np.isin(clean_ids, negatives)], margins, _MAX_WORDS),
        )
        is_witness = in_toxic_sentence & (
            is_suspect | _is_group_max(sentence_ids, margins[word_ids])
        )
        witness_counts = np.bincount(np.append(word_ids[is_witness], phrases))
        witnesses = _top_k(np.flatnonzero(witness_counts), witness_counts, _MAX_WORDS)
        landmarks = np.append(
            witnesses[: n_landmarks // 2], _top_k(negatives, margins, n_landmarks)
        )[:n_landmarks]
        obfuscated = _obfuscate_words(
            vocabulary.take(witnesses[witness_counts[witnesses] >= _WELL_ATTESTED])
        )
        examples = pa.concat_arrays(
            [vocabulary.take(negatives), vocabulary.take(witnesses), obfuscated]
        )
        costs = _SVM_COST * np.sqrt(
            np.concatenate(
                [
                    doc_freq[negatives],
                    witness_counts[witnesses],
                    np.full(len(obfuscated), 0.25),
                ]
            )
        )
        is_positive = np.arange(len(examples)) >= len(negatives)
        svm = fit_kernel_machine(
            kernel, vocabulary.take(landmarks), examples, is_positive, costs
        )
        margins = _compute_margins(svm, sentences, word_pairs)
        clean_ids = np.flatnonzero(is_clean & np.isfinite(margins))

    coefficients = fit_logistic(
        _pool_margins(sentences, word_pairs, margins)[0],
        is_toxic,
        weights / weights.mean(),
        _CALIBRATION_PRIOR,
    )
    return ToxicityModel(svm, coefficients.tolist())


def _count_document_frequencies(
    text_ids: np.ndarray, token_ids: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's document frequency in toxic texts and in all texts."""
    keys = text_ids.astype(np.int64) << 32 | token_ids
    keys.sort()
    keys = keys[run_start_mask(keys)]
    doc_freq = np.bincount(keys & 0xFFFFFFFF).astype(np.int32)
    return (
        np.bincount(
            keys[is_toxic[keys >> 32]] & 0xFFFFFFFF, minlength=len(doc_freq)
        ).astype(np.int32),
        doc_freq,
    )


def _compute_margins(
    svm: KernelMachine, sentences: Sentences, word_pairs: WordPairs
) -> np.ndarray:
    """Return the margins of the word vocabulary followed by those of the pair vocabulary."""
    return np.append(
        svm.margins(sentences.vocabulary), svm.positive_margins(word_pairs.vocabulary)
    )


def _max_over_pair(
    sentences: Sentences, positions: np.ndarray, values: np.ndarray
) -> np.ndarray:
    return np.maximum(
        values[sentences.words[positions]], values[sentences.words[positions + 1]]
    )


def _estimate_toxic_rates(
    vocabulary: pa.Array, toxic_doc_freq: np.ndarray, doc_freq: np.ndarray, length: int
) -> np.ndarray:
    """Estimate each word's toxic rate, smoothing rare words towards the highest rate among their substrings."""
    substring_kernel = SubsequenceKernel(length, max_gaps=0)
    toxic_counts = np.full(
        N_FEATURES, 4 * toxic_doc_freq.sum() / doc_freq.sum(), np.float32
    )
    total_counts = np.full(N_FEATURES, 4, np.float32)
    priors = np.zeros(len(vocabulary), np.float32)
    for chunk, word_ids, feature_ids, _ in substring_kernel.features(vocabulary):
        np.add.at(
            toxic_counts,
            feature_ids,
            toxic_doc_freq[chunk][word_ids].astype(np.float32),
        )
        np.add.at(
            total_counts, feature_ids, doc_freq[chunk][word_ids].astype(np.float32)
        )
    for chunk, word_ids, feature_ids, _ in substring_kernel.features(vocabulary):
        np.maximum.at(
            priors[chunk],
            word_ids,
            toxic_counts[feature_ids] / total_counts[feature_ids],
        )
    return (toxic_doc_freq + 2 * priors) / (doc_freq + 2)


def _top_k(token_ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return token_ids[np.argsort(-scores[token_ids], kind="stable")[:k]]


def _is_group_max(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    is_group_start = run_start_mask(groups)
    return (
        values
        == np.maximum.reduceat(values, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )


def _obfuscate_words(witnesses: pa.Array) -> pa.Array:
    """Generate variants with an underscore at each interior position, so obfuscated spellings still score as toxic."""
    words = witnesses.cast(pa.string()).to_pylist()
    obfuscated = [
        f"{word[:i]}_{word[i:]}" for word in words for i in range(1, len(word))
    ]
    return pa.array(obfuscated[:_MAX_DISGUISES], pa.binary())


def _pool_margins(
    sentences: Sentences, word_pairs: WordPairs, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's calibration features and top token id.

    Length is a feature because longer texts are more likely to contain a high margin by chance.
    """
    n_words = np.diff(sentences.offsets)
    positions = np.flatnonzero((margins > -1)[sentences.words])
    positive_pairs = np.flatnonzero(
        (margins[len(sentences.vocabulary) :] > 0)[word_pairs.pairs]
    )
    pair_ids = word_pairs.pairs[positive_pairs] + len(sentences.vocabulary)
    pair_starts = word_pairs.places[positive_pairs]
    exceeds_words = margins[pair_ids] > _max_over_pair(sentences, pair_starts, margins)
    text_ids = (
        np.searchsorted(
            sentences.offsets, np.append(positions, pair_starts[exceeds_words]), "right"
        )
        - 1
    )
    token_ids = np.append(sentences.words[positions], pair_ids[exceeds_words])
    order = np.lexsort((-margins[token_ids], text_ids))
    text_ids, token_ids, rank = (
        text_ids[order],
        token_ids[order],
        concat_ranges(0, np.bincount(text_ids)),
    )
    top_margins = np.full((len(n_words), 3), -1.0)
    top_token_ids = np.zeros(len(n_words), np.int64)
    top_margins[text_ids[rank < 3], rank[rank < 3]] = np.minimum(
        margins[token_ids[rank < 3]], 1
    )
    top_token_ids[text_ids[rank == 0]] = token_ids[rank == 0]
    log_length = np.log((n_words + _TYPICAL_WORD_COUNT / 4) / _TYPICAL_WORD_COUNT)
    return (
        np.column_stack([top_margins, log_length, np.ones(len(n_words))]),
        top_token_ids,
    )

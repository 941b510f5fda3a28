"""Weakly supervised PII detection with built-in Spark functions (Dawid and Skene, 1979; Ratner et al., 2016).

No hand-labeled spans are needed. Three labelers vote on each candidate (see `pii_candidates`), and Spark
counts each combination of PII type, votes and traits across the corpus. The resulting table has at most
20,412 rows regardless of corpus size. Expectation-maximization uses it to estimate each labeler's
reliability and the probability that each combination is PII. Those probabilities train a logistic
span classifier, which is applied as a column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    concat,
    exp,
    greatest,
    inline,
    lit,
    struct,
    substr,
    substring,
    transform,
    when,
)

from tallyhouse.llm.corpus import stored, texts, text_or_empty
from tallyhouse.llm.logistic import fit_logistic, sigmoid
from tallyhouse.llm.pii_candidates import PII_TYPES, LABELERS, TRAITS, candidates

# The prior assumes 80% labeler accuracy, with a pseudocount of ten votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 10
# Clip the class priors so that labeler votes can outweigh them, however rare or common a PII type is.
_PRIOR_BOUNDS = 0.25, 0.75
_MAX_STEPS = 500


@dataclass(frozen=True)
class SpanModel:
    """Logistic span classifier. Lists are indexed by PII type, except `trait_weights` (by trait, then value)."""

    reliabilities: list[list[float]]
    biases: list[float]
    vote_weights: list[list[float]]
    trait_weights: list[list[float]]

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a candidate is PII."""
        type_id = candidate["kind"]
        weights_by_labeler = enumerate(zip(*self.vote_weights))
        log_odds = lit(self.biases)[type_id]
        log_odds += sum(
            lit(list(weights))[type_id] * candidate["votes"][i]
            for i, weights in weights_by_labeler
        )
        log_odds += sum(
            lit(weights)[candidate["traits"][i]]
            for i, weights in enumerate(self.trait_weights)
        )
        return 1 / (1 + exp(-log_odds))


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return `doc_id` and the PII `spans` for each row of `docs`, with spans ordered by type and start offset.

    Each span has a `kind`, `start` and exclusive `end` in code points, and a `probability`. It is
    `certain` if it is a well-formed email, IP address, card number or international phone number. These
    spans are always included; others need a probability of at least 0.5. Null text has no spans. If
    `model` is omitted, one is fitted on all rows of `docs`, including duplicates.
    """
    candidates_df = find_candidates(docs)
    if model is None:
        candidates_df = stored(candidates_df)
        model = fit(candidates_df)
    return candidates_df.select(
        "doc_id", _filter_accepted_spans(col("candidates"), model).alias("spans")
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[email]`.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """

    def redact_span(acc: Column, span: Column) -> Column:
        gap = substring("text", acc["end"] + 1, span["start"] - acc["end"])
        redacted = concat(acc["text"], gap, lit("["), span["kind"], lit("]"))
        text = when(span["start"] >= acc["end"], redacted).otherwise(acc["text"])
        return struct(
            text.alias("text"), greatest(acc["end"], span["end"]).alias("end")
        )

    def append_remaining_text(acc: Column) -> Column:
        return concat(acc["text"], substr(col("text"), acc["end"] + 1))

    spans = array_sort(
        _filter_accepted_spans(candidates(text_or_empty()), model),
        lambda a, b: a["start"] - b["start"],
    )
    initial_acc = struct(lit("").alias("text"), lit(0).alias("end"))
    return docs.withColumn(
        "text", aggregate(spans, initial_acc, redact_span, append_remaining_text)
    )


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the PII `candidates` for each row."""
    return texts(docs).select("doc_id", candidates(col("text")).alias("candidates"))


def fit(candidates_df: DataFrame) -> SpanModel:
    """Estimate the labelers' reliabilities and train the span classifier on the result of `find_candidates`."""
    grouped_rows = (
        candidates_df.select(inline("candidates"))
        .groupBy("kind", "votes", "traits")
        .count()
        .collect()
    )
    rows = np.array(
        sorted(
            [row.kind, *row.votes, *row.traits, row["count"]] for row in grouped_rows
        ),
        np.int64,
    )
    rows = rows.reshape(-1, len(LABELERS) + len(TRAITS) + 2)
    type_ids, (votes, traits), counts = (
        rows[:, 0],
        np.hsplit(rows[:, 1:-1], [len(LABELERS)]),
        rows[:, -1],
    )
    type_one_hot = np.eye(len(PII_TYPES))[type_ids]
    class_priors, reliabilities, posteriors = estimate_reliabilities(
        type_one_hot, votes, counts
    )

    vote_features = [
        type_one_hot[:, [type_id]] * votes for type_id in range(len(PII_TYPES))
    ]
    trait_features = [
        np.eye(n_values)[values] for n_values, values in zip(TRAITS.values(), traits.T)
    ]
    prior = np.concatenate(
        [
            _log_odds(class_priors),
            _log_odds(reliabilities).ravel(),
            np.zeros(sum(TRAITS.values())),
        ]
    )
    weights = fit_logistic(
        np.hstack([type_one_hot, *vote_features, *trait_features]),
        posteriors,
        counts,
        prior,
    )
    sizes = [len(PII_TYPES), reliabilities.size, *TRAITS.values()]
    biases, vote_weights, *trait_weights = np.split(weights, np.cumsum(sizes)[:-1])
    return SpanModel(
        reliabilities.tolist(),
        biases.tolist(),
        vote_weights.reshape(reliabilities.shape).tolist(),
        [values.tolist() for values in trait_weights],
    )


def estimate_reliabilities(
    type_one_hot: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate the class prior and labeler reliabilities per PII type, and the posterior per row, using EM.

    `type_one_hot` is the one-hot encoding of each row's PII type. Labeler errors are assumed independent.
    """
    class_priors = np.full(type_one_hot.shape[1], 0.5)
    reliabilities = np.full((type_one_hot.shape[1], votes.shape[1]), _PRIOR_RELIABILITY)
    counts_by_type = type_one_hot.T * counts
    for _ in range(_MAX_STEPS):
        posteriors = sigmoid(
            type_one_hot @ _log_odds(class_priors)
            + (type_one_hot @ _log_odds(reliabilities) * votes).sum(axis=1)
        )
        p_correct = (votes > 0) * posteriors[:, None] + (votes < 0) * (
            1 - posteriors[:, None]
        )
        estimates = (counts_by_type @ p_correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            counts_by_type @ abs(votes) + _PRIOR_VOTES
        )
        previous_params = np.append(class_priors, reliabilities)
        class_priors = (
            (counts_by_type @ posteriors + 1) / (counts_by_type.sum(axis=1) + 2)
        ).clip(*_PRIOR_BOUNDS)
        reliabilities = estimates.clip(0.5, 0.99)
        if np.allclose(
            previous_params, np.append(class_priors, reliabilities), rtol=0, atol=1e-7
        ):
            break
    return class_priors, reliabilities, posteriors


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _filter_accepted_spans(candidate_spans: Column, model: SpanModel) -> Column:
    def score_candidate(candidate: Column) -> Column:
        is_conclusive = lit([pii_type.is_conclusive for pii_type in PII_TYPES])[
            candidate["kind"]
        ]
        return struct(
            lit([pii_type.name for pii_type in PII_TYPES])[candidate["kind"]].alias(
                "kind"
            ),
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            model.probability(candidate).alias("probability"),
            (is_conclusive & (candidate["votes"][LABELERS.index("regex")] == 1)).alias(
                "certain"
            ),
        )

    return F.filter(
        transform(candidate_spans, score_candidate),
        lambda span: span["certain"] | (span["probability"] >= 0.5),
    )

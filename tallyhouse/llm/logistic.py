"""Weighted logistic regression for small in-memory datasets."""

from __future__ import annotations

import numpy as np

_MAX_STEPS = 100


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    penalty: float = 1.0,
) -> np.ndarray:
    """Fit logistic regression weights with Newton's method and L2 regularization toward `prior`.

    `targets` may be probabilities. Weights with little supporting data stay close to `prior`.
    """

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + penalty * ((weights - prior) ** 2).sum() / 2
        )

    weights = prior.astype(float)
    for _ in range(_MAX_STEPS):
        predictions = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predictions - targets)) + penalty * (
            weights - prior
        )
        hessian = (
            features.T * (counts * predictions * (1 - predictions))
        ) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights = min(
            (weights - step / 2**n_halvings for n_halvings in range(20)), key=loss
        )
        if np.abs(step).max() < 1e-8:
            break
    return weights

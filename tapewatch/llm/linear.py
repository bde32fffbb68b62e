"""Small linear classifiers, fitted with numpy on a bounded sample of labelled rows."""

from __future__ import annotations

import numpy as np


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def fit_softmax(features: np.ndarray, labels: np.ndarray, classes: int, penalty: float = 1e-4,
                steps: int = 300, rate: float = 0.1, counts_as: np.ndarray | None = None) -> np.ndarray:
    """Weights (features + 1, classes) of a softmax regression, the last row for the intercept; Adam, full batches.

    counts_as: how many rows each row stands for, by default one.
    """
    x = np.hstack([features, np.ones((len(features), 1))])
    wanted = np.eye(classes)[labels]
    part = np.full(len(x), 1 / len(x)) if counts_as is None else counts_as / counts_as.sum()
    weights = np.zeros((x.shape[1], classes))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        slope = x.T @ ((softmax(x @ weights) - wanted) * part[:, None]) + penalty * weights
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope ** 2
        weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return weights


def predict(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Class probabilities of each row."""
    return softmax(features @ weights[:-1] + weights[-1])

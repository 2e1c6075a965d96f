"""Logistic regression on a small feature matrix by Newton steps."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights with the bias last; the bias isn't penalised."""
    x = np.hstack([features, np.ones((len(features), 1))])
    keep = np.full(x.shape[1], penalty)
    keep[-1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ weights)
        slope = x.T @ (p - labels) + keep * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(keep + 1e-9)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
    return weights

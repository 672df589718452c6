"""Logistic regression on a matrix that fits in memory, for bounded training samples."""

from __future__ import annotations

import numpy as np


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float, steps: int = 25) -> np.ndarray:
    """Weights, the intercept last, by Newton's method with a penalty on all but the intercept.

    Without examples of both classes the weights are zero and the intercept is the smoothed
    log-odds of the class there is.
    """
    weights = np.zeros(x.shape[1] + 1)
    weights[-1] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    if not 0 < y.sum() < len(y):
        return weights
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.full(len(weights), ridge)
    penalty[-1] = 1e-9
    for _ in range(steps):
        p = sigmoid(x @ weights)
        gradient = x.T @ (p - y) + penalty * weights
        curvature = (x * np.maximum(p * (1 - p), 1e-9)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curvature, gradient)
        weights -= step * min(1, 4 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < 1e-4:
            break
    return weights


def log_odds(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]

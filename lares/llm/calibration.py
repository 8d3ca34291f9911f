"""Turning a classifier's raw values into probabilities."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights (the last is the constant) of a logistic regression, by Newton's method.

    The targets are drawn in a little from 0 and 1, so that classes that can be told apart
    without error still get finite weights. With no rows all weights are 0.
    """
    x = np.column_stack([x, np.ones(len(y))])
    w = np.zeros(x.shape[1])
    if not len(y):
        return w
    y = (y * len(y) + 0.5) / (len(y) + 1)
    for _ in range(steps):
        p = logistic(x @ w)
        gradient = x.T @ (p - y) + ridge * w
        curvature = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curvature, gradient)
        w -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w


def logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))

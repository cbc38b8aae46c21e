"""Small logistic models fitted on a bounded sample on the driver and applied in tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Logistic:
    """Probability of label 1 from standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the last is the intercept

    def __call__(self, features: np.ndarray) -> np.ndarray:
        z = (features - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 50) -> Logistic:
    """Newton's method with a squared penalty on all weights but the intercept.

    Without rows, or with one label only, the model gives that label's smoothed share.
    """
    features = np.asarray(features, float)
    width = features.shape[1]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = np.zeros(width + 1)
    start[-1] = np.log(share / (1 - share))
    if len(labels) == 0 or labels.min() == labels.max():
        return Logistic(np.zeros(width), np.ones(width), start)
    mean, scale = features.mean(axis=0), features.std(axis=0)
    scale = np.where(scale > 1e-12, scale, 1)
    x = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    ridge = np.diag([penalty] * width + [1e-9])
    w = start
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p) + 1e-9)[:, None]) + ridge, x.T @ (labels - p) - ridge @ w)
        w = w + step * min(1, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return Logistic(mean, scale, w)

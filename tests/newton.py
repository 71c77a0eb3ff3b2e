"""Independent solver of the penalised logistic objective used by the PD models:
minimise 0.5*|w|^2 + sum of log-loss, intercept unpenalised, by Newton steps."""

from __future__ import annotations

import numpy as np


def fit(x: np.ndarray, y: np.ndarray, weights: np.ndarray | None = None,
        iters: int = 100) -> tuple[float, np.ndarray]:
    n, k = x.shape
    w8 = np.ones(n) if weights is None else weights
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    z = np.hstack([np.ones((n, 1)), x / scale])
    penalty = np.diag(np.concatenate([[0.0], 1.0 / scale ** 2]))
    beta = np.zeros(k + 1)
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-(z @ beta)))
        grad = z.T @ (w8 * (p - y)) + penalty @ beta
        hess = (z * (w8 * p * (1 - p))[:, None]).T @ z + penalty
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-14:
            break
    return beta[0], beta[1:] / scale


def predict(intercept: float, coef: np.ndarray, x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-(intercept + x @ coef)))

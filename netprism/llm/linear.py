"""Logistic regression on a bounded training sample held as sparse rows in NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(z: np.ndarray | float) -> np.ndarray | float:
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(z, float)))


def minimise(fun: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, steps: int = 80,
             memory: int = 8, tolerance: float = 1e-5) -> np.ndarray:
    """Limited-memory BFGS with a halving line search; ``fun`` gives the value and the gradient."""
    value, grad = fun(x)
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        direction, weights = grad.copy(), []
        for s, y in reversed(pairs):
            weights.append(s @ direction / (s @ y))
            direction -= weights[-1] * y
        if pairs:
            s, y = pairs[-1]
            direction *= (s @ y) / (y @ y)
        for (s, y), a in zip(pairs, reversed(weights), strict=True):
            direction += s * (a - y @ direction / (s @ y))
        slope, step = grad @ direction, 1.0
        while True:
            trial = x - step * direction
            new_value, new_grad = fun(trial)
            if new_value <= value - 1e-4 * step * slope or step < 1e-8:
                break
            step /= 2
        if new_value >= value:
            break
        s, y = trial - x, new_grad - grad
        if s @ y > 1e-12:
            pairs = [*pairs[1 - memory:], (s, y)]
        done = value - new_value < tolerance * max(1.0, abs(value))
        x, value, grad = trial, new_value, new_grad
        if done:
            break
    return x


def fit_logistic(row: np.ndarray, col: np.ndarray, val: np.ndarray, label: np.ndarray, columns: int,
                 l2: float = 1.0, weight: np.ndarray | None = None) -> tuple[np.ndarray, float]:
    """Weights and intercept for entries ``(row, col, val)``; the intercept is not penalised.

    Labels may be soft (0 to 1). With one class only, or no rows, the weights are 0 and the intercept is
    the smoothed log odds.
    """
    n = len(label)
    weight = np.ones(n) if weight is None else weight
    total, ones = weight.sum(), (weight * label).sum()
    prior = float(np.log((ones + 0.5) / (total - ones + 0.5)))
    if ones <= 0 or ones >= total:
        return np.zeros(columns), prior

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        w, b = x[:-1], x[-1]
        z = np.bincount(row, val * w[col], n) + b
        gap = weight * (sigmoid(z) - label)
        value = (weight * (np.logaddexp(0, z) - label * z)).sum() + 0.5 * l2 * w @ w
        return value, np.append(np.bincount(col, val * gap[row], columns) + l2 * w, gap.sum())

    x = minimise(loss, np.append(np.zeros(columns), prior))
    return x[:-1], float(x[-1])


def fit_platt(score: np.ndarray, label: np.ndarray, weight: np.ndarray | None = None, l2: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept that turn a raw score into calibrated log odds; ``l2`` is the penalty on the slope."""
    n = len(score)
    w, b = fit_logistic(np.arange(n), np.zeros(n, np.int64), np.asarray(score, float), np.asarray(label, float), 1,
                        l2=l2, weight=weight)
    return float(w[0]), b

"""Small linear classifiers fitted on bounded samples of feature vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def _descend(gradient: Callable[[np.ndarray], np.ndarray], size: int, steps: int, rate: float) -> np.ndarray:
    """Adam with a falling step size; returns the mean of the last quarter of the weights visited."""
    w, m, v, mean = np.zeros((4, size), np.float32)
    tail = max(1, steps // 4)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (1 - 0.9 * t / steps) * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
        if t > steps - tail:
            mean += w / tail
    return mean


def _penalty(w: np.ndarray, ridge: float) -> np.ndarray:
    out = ridge * w
    out[-1] = 0  # the intercept
    return out


def with_intercept(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1), x.dtype)])


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_svm(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4, steps: int = 300, rate: float = 0.05) -> np.ndarray:
    """A linear support vector machine (squared hinge loss) for labels -1 and 1, both classes weighing the same."""
    x = with_intercept(x)
    y = y.astype(x.dtype)
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(x.dtype)

    def gradient(w: np.ndarray) -> np.ndarray:
        short = np.maximum(0, 1 - y * (x @ w))
        return -2 * (x.T @ (weight * y * short)) + _penalty(w, ridge)

    return _descend(gradient, x.shape[1], steps, rate)


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, ridge: float = 1e-5, steps: int = 600, rate: float = 0.2, slack: float = 0.02
) -> np.ndarray:
    """Minimise the non-negative unbiased risk with the logistic loss.

    The risk of calling texts negative is that of the unlabelled rows less the
    positives' share ``prior`` of it.  When this estimate falls below zero by
    more than ``slack``, the sampling error allowed for, the model has begun to
    learn single unlabelled rows by heart, and the step goes back up that part instead.
    """
    p, u = with_intercept(positive), with_intercept(unlabelled)

    def gradient(w: np.ndarray) -> np.ndarray:
        at_p, at_u = sigmoid(p @ w), sigmoid(u @ w)
        loss_p, loss_u = -np.log(1 - at_p + 1e-12).mean(), -np.log(1 - at_u + 1e-12).mean()
        negative = (u.T @ at_u) / len(u) - prior * (p.T @ at_p) / len(p)
        if loss_u - prior * loss_p < -slack:
            return -negative + _penalty(w, ridge)
        return negative - prior * (p.T @ (1 - at_p)) / len(p) + _penalty(w, ridge)

    return _descend(gradient, p.shape[1], steps, rate)


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, least_share: float = 0.2) -> float:
    """The share of positives among unlabelled rows.

    A first model tells positives from unlabelled rows on one half of each.
    On the other halves, the share of unlabelled rows above a score over that
    of positives is smallest where only positives remain, and there it is the
    prior.  Scores that fewer than ``least_share`` of the positives reach are
    too noisy to count.
    """
    half_p, half_u = len(positive) // 2, len(unlabelled) // 2
    if not half_p or not half_u:
        return 0.5
    w = fit_positive_unlabelled(positive[:half_p], unlabelled[:half_u], 0.5, ridge=1e-3, steps=200)
    p, u = np.sort(with_intercept(positive[half_p:]) @ w), np.sort(with_intercept(unlabelled[half_u:]) @ w)
    above_p = 1 - np.arange(len(p)) / len(p)
    above_u = 1 - np.searchsorted(u, p, "left") / len(u)
    ratio = (above_u / above_p)[above_p >= least_share]
    return float(np.clip(ratio.min(), 0.01, 0.99))

"""A linear-chain conditional random field in numpy.

Chains lie end to end in flat arrays.  All chains take a step at a time
together, the longest first, so none is padded and one very long chain costs no
more than its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SMOOTHING, RATE, STEPS = 1e-3, 0.1, 100


def _steps(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each step, the chains that are that long and the places of their units."""
    order = np.argsort(-lengths, kind="stable")
    begins = np.cumsum(lengths) - lengths
    for t in range(int(lengths.max(initial=0))):
        order = order[lengths[order] > t]
        yield order, begins[order] + t


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class SequenceField:
    """Weights of features for each label, and of each label after another; label 0 comes before every chain."""

    def __init__(self, features: int, labels: int):
        self.weights = np.zeros((features, labels))
        self.moves = np.zeros((labels, labels))

    def fit(self, units: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> SequenceField:
        """Maximise the likelihood of ``labels``; ``units`` holds the feature numbers of each unit."""
        steps = list(_steps(lengths))
        before = np.zeros(len(labels), int)
        before[1:] = labels[:-1]
        before[np.cumsum(lengths)[:-1]] = 0
        moment, spread = [np.zeros_like(w) for w in (self.weights, self.moves)], [np.zeros_like(w) for w in (self.weights, self.moves)]
        for k in range(1, STEPS + 1):
            wanted, moved = self._expected(units, steps)
            wanted[np.arange(len(labels)), labels] -= 1
            np.subtract.at(moved, (before, labels), 1)
            slope = np.stack([np.bincount(units.ravel(), np.repeat(w, units.shape[1]), len(self.weights)) for w in wanted.T], 1)
            for w, g, m, s in zip((self.weights, self.moves), (slope, moved), moment, spread, strict=True):
                g = g / len(lengths) + SMOOTHING * w
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= RATE * (m / (1 - 0.9**k)) / (np.sqrt(s / (1 - 0.99**k)) + 1e-8)
        return self

    def _scores(self, units: np.ndarray) -> np.ndarray:
        return self.weights[units].sum(1)

    def _expected(self, units: np.ndarray, steps: list) -> tuple[np.ndarray, np.ndarray]:
        """How likely each unit has each label, and how often each label is expected after another."""
        scores = self._scores(units)
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        for t, (_, at) in enumerate(steps):
            ahead[at] = scores[at] + (_log_sum(ahead[at - 1][:, :, None] + self.moves, 1) if t else self.moves[0])
        for _, at in reversed(steps[1:]):
            behind[at - 1] = _log_sum(self.moves + (scores[at] + behind[at])[:, None, :], 2)
        total = _log_sum(ahead + behind, 1)
        moved = np.zeros_like(self.moves)
        for t, (_, at) in enumerate(steps):
            if t:
                pairs = ahead[at - 1][:, :, None] + self.moves + (scores[at] + behind[at])[:, None, :]
                moved += np.exp(pairs - total[at][:, None, None]).sum(0)
            else:
                moved[0] += np.exp(ahead[at] + behind[at] - total[at][:, None]).sum(0)
        return np.exp(ahead + behind - total[:, None]), moved

    def decode(self, units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The likeliest labels of each chain (Viterbi)."""
        scores = self._scores(units)
        best, origin = np.empty_like(scores), np.zeros(scores.shape, int)
        steps = list(_steps(lengths))
        for t, (_, at) in enumerate(steps):
            if t:
                ways = best[at - 1][:, :, None] + self.moves
                origin[at] = ways.argmax(1)
                best[at] = scores[at] + ways.max(1)
            else:
                best[at] = scores[at] + self.moves[0]
        labels = best.argmax(1)
        for _, at in reversed(steps[1:]):
            labels[at - 1] = origin[at, labels[at]]
        return labels

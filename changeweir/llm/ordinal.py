"""Cumulative-link (proportional odds) regression on sparse features (McCullagh, 1980).

All grades share one weight per feature. A row's score is the weighted sum of its features, and the
probability that its grade is above the ``k``-th is ``sigmoid(score - threshold[k])``.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from changeweir.llm.batches import sizes_to_segment_ids


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix: row ``n`` spans ``offsets[n]:offsets[n + 1]`` of ``features`` and ``values``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        products = self.values * weights[self.features]
        return np.bincount(
            sizes_to_segment_ids(np.diff(self.offsets)), products, len(self)
        )

    def weighted_sum(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        """Return the weighted sum of the rows as a dense vector."""
        products = self.values * np.repeat(row_weights, np.diff(self.offsets))
        return np.bincount(self.features, products, width)


@dataclass(frozen=True)
class OrdinalModel:
    """Ordinal model with shared ``weights`` and ``thresholds`` between ascending ``grades``."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def chances(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of each grade for each row."""
        return -np.diff(
            _cumulative_probabilities(rows.times(self.weights), self.thresholds), axis=1
        )

    @classmethod
    def fit(
        cls,
        blocks: Sequence[SparseRows],
        labels: np.ndarray,
        width: int,
        penalty: float,
    ) -> OrdinalModel:
        """Maximise the log-likelihood of ``labels`` minus the L2 term ``penalty / 2 * ||w||^2``.

        The grades are the distinct labels. With fewer than two, the model has all-zero weights.
        """
        grades, ranks, counts = np.unique(
            labels, return_inverse=True, return_counts=True
        )
        if len(grades) < 2:
            return cls(np.zeros(width), np.zeros(0), grades)
        rows = np.arange(len(ranks))
        splits = np.cumsum([len(block) for block in blocks])[:-1]

        # The parameter vector holds the weights, the first threshold, then the log gaps between
        # consecutive thresholds. This keeps the thresholds ordered throughout optimisation.
        def get_threshold_steps(parameters: np.ndarray) -> np.ndarray:
            return np.append(parameters[width], np.exp(parameters[width + 1 :]))

        def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            weights = parameters[:width]
            steps = get_threshold_steps(parameters)
            scores = np.concatenate([block.times(weights) for block in blocks])
            tail_probs = _cumulative_probabilities(scores, np.cumsum(steps))
            p_ge = tail_probs[rows, ranks]
            p_gt = tail_probs[rows, ranks + 1]
            likelihood = np.maximum(p_ge - p_gt, 1e-300)
            d_lower = p_ge * (1 - p_ge) / likelihood
            d_upper = p_gt * (1 - p_gt) / likelihood
            threshold_grad = (
                np.bincount(ranks, d_lower)[1:] - np.bincount(ranks, d_upper)[:-1]
            )
            step_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(1, steps[1:])
            weight_grad = penalty * weights
            for block, score_grad in zip(blocks, np.split(p_ge + p_gt - 1, splits)):
                weight_grad += block.weighted_sum(score_grad, width)
            value = penalty / 2 * weights @ weights - np.log(likelihood).sum()
            return value, np.append(weight_grad, step_grad)

        cumulative_counts = np.cumsum(counts)[:-1]
        prior = np.log(cumulative_counts / (len(ranks) - cumulative_counts))
        best = minimise(
            loss, np.concatenate([np.zeros(width), prior[:1], np.log(np.diff(prior))])
        )
        return cls(best[:width], np.cumsum(get_threshold_steps(best)), grades)


def _cumulative_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade >= k)`` for each score and grade ``k``, plus a final column of zeros."""
    return sigmoid(scores[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]]))


def minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    tolerance: float = 1e-5,
    history_size: int = 8,
) -> np.ndarray:
    """Run L-BFGS until convergence. ``loss`` must return its value and gradient."""
    value, gradient = loss(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=history_size)
    while True:
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction -= alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction *= step @ grad_delta / (grad_delta @ grad_delta)
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step

        while not (trial := loss(point + direction))[0] <= value + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if direction @ (trial[1] - gradient) > 1e-12:
            history.append((direction, trial[1] - gradient))
        point, improvement, (value, gradient) = (
            point + direction,
            value - trial[0],
            trial,
        )
        if improvement <= tolerance * max(abs(value), 1):
            return point

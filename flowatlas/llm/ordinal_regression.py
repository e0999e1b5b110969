"""Cumulative-link (proportional odds) regression on sparse features (McCullagh, 1980).

All grades share one score ``w . x``, and ``P(grade > k) = sigmoid(score - thresholds[k])`` with increasing thresholds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MIN_GAP = 1e-3


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade > k)`` per score (row) and threshold ``k`` (column). Each row sums to its expected grade."""
    return _sigmoid(scores[:, None] - thresholds)


def fit(
    features: SparseMatrix,
    grades: np.ndarray,
    penalty: float,
    n_steps: int = 600,
    learning_rate: float = 0.5,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds to zero-based ``grades`` by maximum likelihood, using projected Adam.

    Weights are non-negative and L1-regularized with strength ``penalty``, which leaves most of them at zero.
    """
    n_samples, n_features = features.shape
    lower_bounds = np.concatenate(
        [np.zeros(n_features), [-np.inf], np.full(grades.max() - 1, _MIN_GAP)]
    )
    # Parameter layout: the weights, the first threshold, then the gaps between consecutive thresholds.
    params = np.concatenate([np.zeros(n_features), np.ones(grades.max())])
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    features_t = features.transposed()
    for step in range(1, n_steps + 1):
        scores = features.dot(params[:n_features])
        thresholds = np.concatenate(
            [[-np.inf], np.cumsum(params[n_features:]), [np.inf]]
        )
        p_at_least = _sigmoid(scores - thresholds[grades])
        p_above = _sigmoid(scores - thresholds[grades + 1])
        # Factoring the likelihood as p_at_least * (1 - p_above) * (1 - exp(-gap)) keeps the gradient of its log stable.
        gap_term = (1 / np.expm1(np.diff(thresholds)))[grades]
        threshold_grad = np.bincount(grades, 1 - p_at_least + gap_term, len(thresholds))
        threshold_grad -= np.bincount(grades + 1, p_above + gap_term, len(thresholds))
        gap_grad = np.cumsum(threshold_grad[-2:0:-1])[::-1]
        gradient = (
            np.concatenate(
                [features_t.dot(p_at_least + p_above - 1) + penalty, gap_grad]
            )
            / n_samples
        )

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        params = np.maximum(
            params - learning_rate * (1 - step / (n_steps + 1)) * direction,
            lower_bounds,
        )
    return params[:n_features], np.cumsum(params[n_features:])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)

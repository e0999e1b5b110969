"""Histogram-based gradient-boosted trees for binary classification, trained with Newton steps (Friedman, 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per array row.

    Node ``n`` branches to ``2n + 1`` if its feature exceeds its split threshold in ``cuts``, otherwise to ``2n``.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 80,
        depth: int = 7,
        learning_rate: float = 0.3,
        l2_penalty: float = 2,
    ) -> BoostedTrees:
        """Fit the ensemble, sampling half of the features per tree so the model does not rely on any single one."""
        edges = np.array([_bin_edges(column) for column in samples.T])
        binned = np.array(list(map(np.searchsorted, edges, samples.T)), np.uint8)
        model = cls(
            np.zeros((num_trees, 2**depth), int),
            np.full((num_trees, 2**depth), np.inf),
            np.zeros((num_trees, 2**depth)),
        )
        log_odds = np.zeros(len(samples))
        rng = np.random.default_rng(0)
        sample_indices = np.arange(len(samples))
        for tree in range(num_trees):
            probabilities = 0.5 + 0.5 * np.tanh(log_odds / 2)
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            feature_subset = rng.permutation(len(edges))[: (len(edges) + 1) // 2]
            nodes = np.zeros(len(samples), int)
            for level in range(depth):
                num_nodes = 2**level
                gains = [
                    _split_gains(
                        histogram_indices, residuals, hessians, num_nodes, l2_penalty
                    )
                    for histogram_indices in nodes * _BINS + binned[feature_subset]
                ]
                subset_indices, split_bins = np.divmod(
                    np.hstack(gains).argmax(axis=1), _BINS
                )
                features = model.features[tree, num_nodes : 2 * num_nodes] = (
                    feature_subset[subset_indices]
                )
                model.cuts[tree, num_nodes : 2 * num_nodes] = edges[
                    features, split_bins
                ]
                nodes = 2 * nodes + (
                    binned[features[nodes], sample_indices] > split_bins[nodes]
                )
            residual_sums, hessian_sums = (
                np.bincount(nodes, weights, 2**depth)
                for weights in (residuals, hessians)
            )
            model.leaves[tree] = (
                learning_rate * residual_sums / (hessian_sums + l2_penalty)
            )
            log_odds += model.leaves[tree, nodes]
        return model

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        flat_values = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        scores = np.zeros(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.cuts, self.leaves, strict=True
        ):
            nodes = np.ones(len(samples), int)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = 2 * nodes + (
                    flat_values.take(row_offsets + features.take(nodes))
                    > thresholds.take(nodes)
                )
            scores += leaves.take(nodes - len(leaves))
        return scores


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper bin edges for one feature, padded with infinity.

    Edges are midpoints between adjacent values, taken at quantiles of both the samples and the distinct values.
    """
    values = np.unique(column).astype(float)
    quantiles = np.linspace(0, 1, _BINS // 2, endpoint=False)
    quantile_indices = np.searchsorted(
        values, np.quantile(column, quantiles[1:], method="lower")
    )
    edge_indices = np.union1d(
        quantile_indices, ((quantiles + 1 / _BINS) * len(values)).astype(int)
    )
    edges = (values[edge_indices] + np.append(values, np.inf)[edge_indices + 1]) / 2
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def _split_gains(
    histogram_indices: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    num_nodes: int,
    l2_penalty: float,
) -> np.ndarray:
    """Compute the gain from splitting each node (row) after each bin (column) of one feature."""
    left_residual, left_hessian = (
        np.bincount(histogram_indices, weights, num_nodes * _BINS)
        .reshape(num_nodes, _BINS)
        .cumsum(axis=1)
        for weights in (residuals, hessians)
    )
    return left_residual**2 / (left_hessian + l2_penalty) + (
        left_residual[:, -1:] - left_residual
    ) ** 2 / (left_hessian[:, -1:] - left_hessian + l2_penalty)

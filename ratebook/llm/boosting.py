"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from typing import NamedTuple

import numpy as np

_NUM_BINS = 256
_L2_PENALTY = 1.0
_FEATURE_FRACTION = 0.5


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


class GradientBoostedTrees(NamedTuple):
    """Complete binary trees, one per array row. Node `n` has children `2n+1` and `2n+2`."""

    prior: float
    features: np.ndarray
    thresholds: (
        np.ndarray
    )  # Greater values go right; infinite for nodes that do not split.
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, vectorized over samples and trees at each level."""
        trees = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(
            self.prior + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float,
) -> GradientBoostedTrees:
    """Fit trees by minimizing log loss with Newton steps. With no samples, the model predicts 0.5."""
    num_internal_nodes = 2**depth - 1
    model = GradientBoostedTrees(
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((trees, num_internal_nodes), np.int64),
        thresholds=np.full((trees, num_internal_nodes), np.inf),
        leaves=np.zeros((trees, num_internal_nodes + 1)),
    )
    if not len(samples):
        return model
    bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)],
        np.uint8,
    )
    margins = np.full(len(samples), model.prior)
    rng = np.random.default_rng(0)
    for tree in range(trees):
        predictions = sigmoid(margins)
        residuals, hessians = labels - predictions, predictions * (1 - predictions)
        feature_subset = rng.permutation(len(bin_edges))[
            : max(1, int(len(bin_edges) * _FEATURE_FRACTION))
        ]
        nodes = np.zeros(len(samples), np.int64)
        for num_nodes in 2 ** np.arange(depth):
            best_indices, split_bins = _find_best_splits(
                bins[feature_subset], nodes, num_nodes, residuals, hessians
            )
            features = feature_subset[best_indices]
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            model.features[tree, level] = features
            model.thresholds[tree, level] = bin_edges[features, split_bins]
            nodes = 2 * nodes + (
                bins[features[nodes], np.arange(len(samples))] > split_bins[nodes]
            )
        residual_sum, hessian_sum = (
            np.bincount(nodes, v, num_internal_nodes + 1) for v in (residuals, hessians)
        )
        model.leaves[tree] = learning_rate * residual_sum / (hessian_sum + _L2_PENALTY)
        margins += model.leaves[tree, nodes]
    return model


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges: half at quantiles, half evenly spaced to cover gaps."""
    steps = np.linspace(0, 1, _NUM_BINS // 2 + 1)
    uniform_edges = column.min() + steps[1:-1] * np.ptp(column)
    return np.sort([*np.quantile(column, steps[:-1]), *uniform_edges, np.inf])


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    histogram_indices = nodes * _NUM_BINS + bins

    def compute_left_sums(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(idx, values, num_nodes * _NUM_BINS) for idx in histogram_indices
        ]
        return (
            np.reshape(histograms, (-1, num_nodes, _NUM_BINS))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    residual_sum = compute_left_sums(residuals)
    hessian_sum = compute_left_sums(hessians)
    scores = residual_sum**2 / (hessian_sum + _L2_PENALTY)
    scores += (residual_sum[..., -1:] - residual_sum) ** 2 / (
        hessian_sum[..., -1:] - hessian_sum + _L2_PENALTY
    )
    gains = scores - scores[..., -1:]
    features = gains.max(axis=2).argmax(axis=1)
    gains = gains[np.arange(num_nodes), features]
    # Empty bins produce tied gains; pick the middle one for the widest margin on both sides.
    tie_counts = (gains == gains.max(axis=1, keepdims=True)).cumsum(axis=1)
    middle_bins = (2 * tie_counts >= tie_counts[:, -1:]).argmax(axis=1)
    return features, np.where(gains.max(axis=1) > 1e-9, middle_bins, _NUM_BINS - 1)

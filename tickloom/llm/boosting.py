"""Gradient-boosted decision trees, fitted on a bounded sample and stored as arrays for executors.

Split finding is histogram-based and uses second-order gains of the logistic loss. Each tree is
trained on a random subset of the columns and a weighted row sample that favours large gradients;
see Ibragimov and Gusev, "Minimal Variance Sampling in Stochastic Gradient Boosting" (2019).
"""

from dataclasses import dataclass, replace

import numpy as np

_NUM_BINS = 64
_L2_PENALTY = 3.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree. Node ``n`` routes rows above its threshold to ``2 * n + 1``."""

    columns: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def values(self, features: np.ndarray) -> np.ndarray:
        flat = features.ravel()
        row_offsets = np.arange(len(features)) * features.shape[1]
        node = np.ones(len(features), np.intp)
        for _ in range(len(self.leaves).bit_length() - 1):
            node = 2 * node + (
                flat.take(row_offsets + self.columns.take(node))
                > self.limits.take(node)
            )
        return self.leaves.take(node - len(self.leaves))


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[Tree, ...]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return sum(tree.values(features) for tree in self.trees)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 150,
    depth: int = 6,
    learning_rate: float = 0.2,
    rows_per_tree: int = 6_000,
    columns_per_tree: int = 32,
) -> BoostedTrees:
    """Fit a model of the log odds of the boolean ``labels``. Training is deterministic."""
    quantiles = np.linspace(0, 1, _NUM_BINS, endpoint=False)
    bin_edges = np.quantile(features, quantiles, axis=0, method="lower").T
    bin_edges[:, -1] = np.inf
    bins = np.column_stack([*map(np.searchsorted, bin_edges, features.T)]).astype(
        np.uint8
    )

    rng = np.random.default_rng(0)
    fitted_trees = []
    logits = np.zeros(len(labels))
    for _ in range(trees):
        probs = 1 / (1 + np.exp(-logits))
        gradient, hessian = probs - labels, probs * (1 - probs)
        importance = np.abs(gradient) + 1e-12
        sampling_probs = np.minimum(1, importance * rows_per_tree / importance.sum())
        sampled_rows = np.flatnonzero(rng.random(len(labels)) < sampling_probs)
        weighted_stats = (
            values[sampled_rows] / sampling_probs[sampled_rows]
            for values in (gradient, hessian)
        )
        sampled_cols = rng.permutation(bins.shape[1])[:columns_per_tree]
        split_cols, split_bins, leaf_values = _fit_tree(
            bins[sampled_rows].take(sampled_cols, axis=1), *weighted_stats, depth
        )
        binned_tree = Tree(
            sampled_cols[split_cols],
            split_bins.astype(bins.dtype),
            learning_rate * leaf_values,
        )
        logits += binned_tree.values(bins)
        fitted_trees.append(
            replace(binned_tree, limits=bin_edges[binned_tree.columns, split_bins])
        )
    return BoostedTrees(tuple(fitted_trees))


def _fit_tree(
    bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each internal node's split column and last left bin, and each leaf's Newton step."""
    num_rows, num_cols = bins.shape
    bin_indices = bins + np.arange(num_cols) * _NUM_BINS
    repeated_stats = [np.repeat(values, num_cols) for values in (gradient, hessian)]
    splits, node = [np.zeros(1, np.intp)], np.zeros(num_rows, np.intp)
    for level in range(depth):
        shape = (2**level, num_cols, _NUM_BINS)
        flat_indices = (
            bin_indices + (node * num_cols * _NUM_BINS)[:, np.newaxis]
        ).ravel()
        left_gradient, left_hessian = (
            np.bincount(flat_indices, values, np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in repeated_stats
        )
        right_stats = (left[..., -1:] - left for left in (left_gradient, left_hessian))
        gains = _split_gain(left_gradient, left_hessian) + _split_gain(*right_stats)
        splits.append(gains.reshape(2**level, -1).argmax(axis=1))
        split_col, split_bin = np.divmod(splits[-1][node], _NUM_BINS)
        node = 2 * node + (bins[np.arange(num_rows), split_col] > split_bin)
    leaf_gradients, leaf_hessians = (
        np.bincount(node, values, 2**depth) for values in (gradient, hessian)
    )
    return *np.divmod(np.concatenate(splits), _NUM_BINS), -leaf_gradients / (
        leaf_hessians + _L2_PENALTY
    )


def _split_gain(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient * gradient / (hessian + _L2_PENALTY)

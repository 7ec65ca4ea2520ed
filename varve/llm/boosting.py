"""Gradient-boosted trees for binary classification, small enough to run inference inside a task.

Spark's own ensembles score DataFrame rows. This model scores a page's nodes in the task that parsed it, which avoids
exploding and regrouping them. The trees are oblivious (one split per level), so inference takes only a few
vectorised comparisons.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    features: np.ndarray
    thresholds: np.ndarray
    leaf_values: np.ndarray

    def __call__(self, columns: np.ndarray) -> np.ndarray:
        leaf_ids = np.zeros(columns.shape[1], np.uint8)
        for feature, threshold in zip(self.features, self.thresholds):
            leaf_ids += leaf_ids + (columns[feature] > threshold)
        return self.leaf_values.take(leaf_ids)


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[Tree, ...]

    def log_odds(self, columns: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each sample. ``columns`` has shape ``(n_features, n_samples)``."""
        return sum((tree(columns) for tree in self.trees), np.zeros(columns.shape[1]))

    @classmethod
    def fit(
        cls,
        columns: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 120,
        depth: int = 6,
        learning_rate: float = 0.2,
        batch_size: int = 4000,
    ) -> BoostedTrees:
        """Fit the ensemble by Newton boosting on the logistic loss. ``depth`` must be at most 8.

        Each tree uses about ``batch_size`` samples, drawn in proportion to their errors and reweighted to avoid bias.
        """
        bin_edges = np.quantile(
            columns, np.linspace(0, 1, _NUM_BINS)[:-1], axis=1, method="lower"
        ).T
        bins = np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(bin_edges, columns)
            ],
            np.uint8,
        )
        logits = np.zeros(len(labels))
        trees = []
        rng = np.random.default_rng(0)
        for _ in range(n_trees):
            probs = (1 + np.tanh(logits / 2)) / 2
            residuals = labels - probs
            importance = np.abs(residuals) + np.abs(residuals).mean() + 1e-12
            sampling_probs = np.minimum(importance * batch_size / importance.sum(), 1)
            sampled = np.flatnonzero(rng.random(len(labels)) < sampling_probs)
            gradients = (residuals / sampling_probs)[sampled]
            hessians = (probs * (1 - probs) / sampling_probs)[sampled]
            features, split_bins, leaf_values = _grow_tree(
                bins[:, sampled], gradients, hessians, depth
            )
            trees.append(
                Tree(
                    features,
                    bin_edges[features, split_bins],
                    learning_rate * leaf_values,
                )
            )
            logits += trees[-1](columns)
        return cls(tuple(trees))


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow a tree from histograms. Return each level's split feature and last left-hand bin, and the leaf values."""
    leaf_ids = np.zeros(len(gradients), np.int64)
    splits = []
    weights = np.tile(gradients, len(bins)), np.tile(hessians, len(bins))
    feature_bin_idx = np.arange(len(bins))[:, None] * _NUM_BINS + bins
    for level in range(depth):
        shape = 2**level, len(bins), _NUM_BINS
        hist_idx = (leaf_ids * len(bins) * _NUM_BINS + feature_bin_idx).ravel()
        cum_grad, cum_hess = (
            np.bincount(hist_idx, w, np.prod(shape)).reshape(shape).cumsum(axis=2)
            for w in weights
        )
        left_gain = cum_grad**2 / (cum_hess + _L2_PENALTY)
        right_gain = (cum_grad[..., -1:] - cum_grad) ** 2 / (
            cum_hess[..., -1:] - cum_hess + _L2_PENALTY
        )
        feature, split_bin = divmod(
            int((left_gain + right_gain).sum(axis=0).argmax()), _NUM_BINS
        )
        splits.append((feature, split_bin))
        leaf_ids = 2 * leaf_ids + (bins[feature] > split_bin)
    values = np.bincount(leaf_ids, gradients, 2**depth) / (
        np.bincount(leaf_ids, hessians, 2**depth) + _L2_PENALTY
    )
    return *np.array(splits).T, values.clip(-4, 4)

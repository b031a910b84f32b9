"""Isolation forest anomaly detection: points isolated by fewer random splits are more anomalous."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from haggle.functions.expressions import register_pickle_by_value

register_pickle_by_value(__name__)

_POINT_BATCH_SIZE = 512


def average_path_length(num_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_points`` points."""
    return 2 * sum(1 / k for k in range(2, num_points + 1))


@dataclass(frozen=True)
class IsolationForest:
    """Equal-depth trees stored as arrays indexed by tree and node, where node n has children 2n and 2n + 1.

    Each node stores its feature's range over its training points, and ``steps`` is its contribution to the path
    length. Had an out-of-range point been in the training data, the split would have isolated it with a probability
    that grows with its distance from the range. Path lengths are discounted by that probability, so a forest
    trained only on inliers can still measure how extreme an outlier is.
    """

    feature: np.ndarray
    split: np.ndarray
    low: np.ndarray
    high: np.ndarray
    steps: np.ndarray
    usual_path: float
    resolution: float

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        num_trees: int = 100,
        sample_size: int = 256,
        resolution: float = 0.05,
        seed: int = 0,
    ) -> IsolationForest:
        """Fit each tree on a random subsample of at least one point. ``resolution`` is the minimum feature range."""
        rng = np.random.default_rng(seed)
        sample_size = min(sample_size, len(points))
        num_leaves = 2 ** max(math.ceil(math.log2(sample_size)), 1)
        feature = rng.integers(points.shape[1], size=(num_trees, 2 * num_leaves))
        split = np.zeros(feature.shape)
        steps = np.zeros(feature.shape)
        low = np.full(feature.shape, -np.inf)
        high = np.full(feature.shape, np.inf)
        for tree in range(num_trees):
            stack = [(1, points[rng.choice(len(points), sample_size, replace=False)])]
            while stack:
                node, samples = stack.pop()
                if node >= num_leaves or len(samples) < 2:
                    steps[tree, node] = average_path_length(len(samples))
                    continue
                idx = (tree, node)
                values = samples[:, feature[tree, node]]
                low[idx], high[idx], steps[idx] = values.min(), values.max(), 1
                split[idx] = (
                    rng.uniform(low[idx], high[idx]) if low[idx] < high[idx] else np.inf
                )
                stack += [
                    (2 * node, samples[values <= split[idx]]),
                    (2 * node + 1, samples[values > split[idx]]),
                ]
        return cls(
            feature,
            split,
            low,
            high,
            steps,
            max(average_path_length(sample_size), 1),
            resolution,
        )

    def _mean_paths(self, points: np.ndarray) -> np.ndarray:
        num_trees, nodes_per_tree = self.feature.shape
        nodes = np.ones((len(points), num_trees), np.int64)
        path_lengths = np.zeros(nodes.shape)
        survival_prob = np.ones(nodes.shape)
        for _ in range(nodes_per_tree.bit_length() - 1):
            idx = nodes + nodes_per_tree * np.arange(num_trees)
            values = np.take_along_axis(points, self.feature.take(idx), 1)
            low = self.low.take(idx)
            high = self.high.take(idx)
            path_lengths += survival_prob * self.steps.take(idx)
            distance = np.maximum(np.maximum(low - values, values - high), 0)
            survival_prob /= 1 + distance / np.maximum(high - low, self.resolution)
            nodes = 2 * nodes + (values > self.split.take(idx))
        return path_lengths.mean(axis=1)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return each point's anomaly score between 0 and 1: about 0.5 or less for inliers, near 1 for outliers."""
        batches = np.array_split(points, len(points) // _POINT_BATCH_SIZE + 1)
        return 2 ** (
            -np.concatenate([self._mean_paths(batch) for batch in batches])
            / self.usual_path
        )

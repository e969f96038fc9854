"""Isolation forest (Liu, Ting and Zhou, "Isolation-based anomaly detection", 2012).

Random splits isolate outliers sooner than inliers, so a short mean path length across the trees
indicates an anomaly. Each tree is fitted on a subsample of a few hundred points.
"""

import math

import numpy as np


class IsolationForest:
    """Ensemble of random trees, fitted on inliers, that computes anomaly scores for new points."""

    def __init__(
        self,
        points: np.ndarray,
        num_trees: int = 100,
        points_per_tree: int = 256,
        seed: int = 0,
    ) -> None:
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        self._usual_path = average_path_length(sample_size)
        self._trees = [
            _IsolationTree(
                points[rng.choice(len(points), sample_size, replace=False)], rng
            )
            for _ in range(num_trees if sample_size > 1 else 0)
        ]

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1, where scores up to about 0.5 indicate inliers.

        A forest fitted on fewer than two points scores everything 0.5.
        """
        if not self._trees:
            return np.full(len(points), 0.5)
        mean_path_length = sum(tree.path_lengths(points) for tree in self._trees) / len(
            self._trees
        )
        return 2 ** (-mean_path_length / self._usual_path)


def average_path_length(num_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_points``."""
    return 2 * sum(1 / k for k in range(2, num_points + 1))


class _IsolationTree:
    """Array-backed tree in heap layout: node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, points: np.ndarray, rng: np.random.Generator) -> None:
        self._height = math.ceil(math.log2(len(points)))
        num_nodes = 2 ** (self._height + 1)
        self._feature = np.zeros(num_nodes, dtype=np.int64)
        self._cut, self._low, self._high, self._steps = np.zeros((4, num_nodes))
        self._grow(1, points, rng)

    def _grow(self, node: int, points: np.ndarray, rng: np.random.Generator) -> None:
        if len(points) < 2 or node >> self._height:
            self._steps[node] = average_path_length(len(points))
            return
        feature = rng.integers(points.shape[1])
        values = points[:, feature]
        threshold = rng.uniform(values.min(), values.max())
        self._feature[node], self._cut[node], self._steps[node] = feature, threshold, 1
        self._low[node], self._high[node] = values.min(), values.max()
        self._grow(2 * node, points[values <= threshold], rng)
        self._grow(2 * node + 1, points[values > threshold], rng)

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Return the expected number of splits needed to isolate each point.

        If a point outside a node's range had been in the training data, the split would have
        isolated it with probability gap / extended range. The rest of the path is weighted by the
        complementary probability, so the tree also isolates points outside its training range.
        """
        rows = np.arange(len(points))
        node = np.ones(len(points), dtype=np.int64)
        lengths = np.zeros(len(points))
        reach_prob = np.ones(len(points))
        for _ in range(self._height):
            values = points[rows, self._feature[node]]
            low = self._low[node]
            high = self._high[node]
            lengths += reach_prob * self._steps[node]
            span = np.maximum(high, values) - np.minimum(low, values)
            reach_prob *= np.divide(
                high - low, span, out=np.ones(len(points)), where=span > 0
            )
            node = 2 * node + (values > self._cut[node])
        return lengths + reach_prob * self._steps[node]

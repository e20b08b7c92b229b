"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies are points that take few random splits to isolate."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored as one complete binary tree per array row; node ``n`` has children ``2n`` and ``2n + 1``.

    Unsplit nodes route all points left, so every traversal ends on the last level, where ``path_lengths``
    holds the actual path length.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    expected_length: float

    @classmethod
    def fit(
        cls, points: np.ndarray, trees: int = 200, max_samples: int = 256, seed: int = 0
    ) -> "IsolationForest":
        rng = np.random.default_rng(seed)
        n_samples = min(max_samples, len(points))
        height = math.ceil(math.log2(max(n_samples, 2)))
        shape = (trees, 1 << height)
        features = np.zeros(shape, int)
        thresholds = np.full(shape, np.inf)
        path_lengths = np.zeros(shape)
        for tree in range(trees):
            stack = [(1, 0, points[rng.choice(len(points), n_samples, replace=False)])]
            while stack:
                node, depth, samples = stack.pop()
                varying_features = np.flatnonzero((samples != samples[:1]).any(axis=0))
                if depth == height or not len(varying_features):
                    path_lengths[tree, (node << height - depth) - shape[1]] = (
                        depth + _average_path_length(len(samples))
                    )
                    continue
                feature = features[tree, node] = varying_features[
                    rng.integers(len(varying_features))
                ]
                values = samples[:, feature]
                threshold = thresholds[tree, node] = rng.uniform(
                    values.min(), values.max()
                )
                stack.append((2 * node, depth + 1, samples[values <= threshold]))
                stack.append((2 * node + 1, depth + 1, samples[values > threshold]))
        return cls(
            features,
            thresholds,
            path_lengths,
            max(_average_path_length(n_samples), 1.0),
        )

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return an anomaly score of at most 1 for each point. Inliers score near or below 0.5."""
        n_leaves = self.cuts.shape[1]
        rows = np.arange(len(points))
        total_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            nodes = np.ones(len(points), int)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (points[rows, features[nodes]] > thresholds[nodes])
            total_length += path_lengths[nodes - n_leaves]
        return 2.0 ** (-total_length / len(self.cuts) / self.expected_length)


def _average_path_length(n_samples: int) -> float:
    """Return the average path length in a random tree built from ``n_samples`` points."""
    if n_samples <= 2:
        return max(n_samples - 1, 0)
    return (
        2 * (math.log(n_samples - 1) + np.euler_gamma) - 2 * (n_samples - 1) / n_samples
    )

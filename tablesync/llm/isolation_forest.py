"""Isolation forest (Liu, Ting and Zhou, ICDM 2008): outliers take fewer random splits to isolate."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored one per array row, where node n has children 2n and 2n + 1.

    Shallow leaves have an infinite threshold, routing points left to the bottom level, where path lengths are stored.
    """

    features: np.ndarray
    splits: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        weights: np.ndarray,
        trees: int,
        points_per_tree: int,
        seed: int,
    ) -> IsolationForest:
        """Fit each tree on its own subsample of ``points``, choosing split features in proportion to ``weights``.

        Weights must be positive. A forest fitted on fewer than two points gives every point the same score.
        """
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        height = max(sample_size - 1, 1).bit_length()
        shape = (trees, 2**height)
        forest = cls(
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
            max(_average_path_length(sample_size), 1),
        )

        def build_subtree(tree: int, node: int, samples: np.ndarray) -> None:
            depth = node.bit_length() - 1
            splittable = (
                np.flatnonzero(np.ptp(samples, axis=0))
                if len(samples) > 1 and depth < height
                else []
            )
            if not len(splittable):
                forest.path_lengths[tree, (node << (height - depth)) - 2**height] = (
                    depth + _average_path_length(len(samples))
                )
                return
            feature = forest.features[tree, node] = rng.choice(
                splittable, p=weights[splittable] / weights[splittable].sum()
            )
            values = samples[:, feature]
            threshold = forest.splits[tree, node] = rng.uniform(
                values.min(), values.max()
            )
            build_subtree(tree, 2 * node, samples[values <= threshold])
            build_subtree(tree, 2 * node + 1, samples[values > threshold])

        for tree in range(trees):
            build_subtree(tree, 1, points[rng.permutation(len(points))[:sample_size]])
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores: up to 1 for outliers (short paths), and about 0.5 or less for inliers."""
        num_trees, num_leaves = self.splits.shape
        rows = np.arange(len(points))
        total_length = np.zeros(len(points))
        for features, splits, path_lengths in zip(
            self.features, self.splits, self.path_lengths
        ):
            nodes = np.ones(len(points), np.intp)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (points[rows, features[nodes]] > splits[nodes])
            total_length += path_lengths[nodes - num_leaves]
        return 2 ** (-total_length / num_trees / self.usual_length)


def _average_path_length(num_points: int) -> float:
    """Return the expected depth of a point in a random tree built from ``num_points`` points."""
    return 2 * sum(1 / n for n in range(2, num_points + 1))

"""A kd-tree with vectorised batch queries."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log2

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """A complete binary tree of median splits whose leaf bounding boxes cover the whole space.

    Node ``i`` splits axis ``axes[i]`` at ``cuts[i]`` and has children ``2 i`` and ``2 i + 1``.
    """

    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, min_leaves: float) -> KdTree:
        """Build at least ``min_leaves`` leaves by median splits on the highest-variance axis."""
        n_leaves = 2 ** ceil(log2(max(min_leaves, 1)))
        axes = np.zeros(n_leaves, int)
        split_values = np.full(n_leaves, np.inf)
        highs = np.full((2 * n_leaves, points.shape[1]), np.inf)
        lows, points_by_node = -highs, {1: points}
        for node in range(1, n_leaves):
            subset = points_by_node.pop(node)
            children = [2 * node, 2 * node + 1]
            if len(subset):
                axes[node] = subset.var(axis=0).argmax()
                split_values[node] = np.median(subset[:, axes[node]])
            axis, split = axes[node], split_values[node]
            points_by_node.update(
                zip(
                    children,
                    (subset[subset[:, axis] <= split], subset[subset[:, axis] > split]),
                )
            )
            lows[children], highs[children] = lows[node], highs[node]
            highs[2 * node, axis] = min(split, highs[node, axis])
            lows[2 * node + 1, axis] = split
        return cls(axes, split_values, lows[n_leaves:], highs[n_leaves:])

    def __len__(self) -> int:
        return len(self.lows)

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        nodes = np.ones(len(points), np.int64)
        row_idx = np.arange(len(points))
        for _ in range(len(self).bit_length() - 1):
            nodes = 2 * nodes + (points[row_idx, self.axes[nodes]] > self.cuts[nodes])
        return nodes - len(self)

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Return squared distances from each point (rows) to each leaf's bounding box (columns)."""
        squared_distances = np.zeros((len(points), len(self)))
        for coords, lows, highs in zip(points.T[:, :, None], self.lows.T, self.highs.T):
            squared_distances += (
                np.maximum(np.maximum(lows - coords, coords - highs), 0) ** 2
            )
        return squared_distances

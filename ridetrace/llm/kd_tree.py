"""A balanced kd-tree for low-dimensional points."""

import numpy as np


class KDTree:
    """Splits the points ``depth`` times, each time at the median of the highest-variance axis.

    ``leaves`` holds the point indices of each leaf. The leaf regions cover the whole space, so
    points that the tree wasn't built from also map to a leaf.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = max(0, min(depth, len(points).bit_length() - 1))
        self.leaves = [np.arange(len(points))]
        self._lows = np.full((1, points.shape[1]), -np.inf)
        self._highs = -self._lows
        splits = []
        for _ in range(self.depth):
            parents, self.leaves = self.leaves, []
            self._lows, self._highs = self._lows.repeat(2, axis=0), self._highs.repeat(
                2, axis=0
            )
            for node, indices in enumerate(parents):
                axis = points[indices].var(axis=0).argmax()
                sorted_indices = indices[
                    np.argsort(points[indices, axis], kind="stable")
                ]
                lower, upper = np.split(sorted_indices, [len(sorted_indices) // 2])
                threshold = points[upper[0], axis]
                self._highs[2 * node, axis] = self._lows[2 * node + 1, axis] = threshold
                self.leaves += [lower, upper]
                splits.append((axis, threshold))
        self._splits = np.array(splits, [("axis", np.intp), ("cut", np.float64)])

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose region contains each point."""
        nodes = np.zeros(len(points), np.intp)
        rows = np.arange(len(points))
        for _ in range(self.depth):
            splits = self._splits[nodes]
            nodes = 2 * nodes + 1 + (points[rows, splits["axis"]] >= splits["cut"])
        return nodes - len(self._splits)

    def distances_to_leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the minimum distance from each point to each leaf's region."""
        squared_distances = np.zeros((len(points), len(self._lows)))
        for axis in np.unique(self._splits["axis"]):
            coords = points[:, axis, None]
            squared_distances += (
                coords - coords.clip(self._lows[:, axis], self._highs[:, axis])
            ) ** 2
        return np.sqrt(squared_distances)


def required_depth(points: int, leaf_size: int) -> int:
    """Return the depth needed to split ``points`` points into leaves of at most ``leaf_size``."""
    return (max(points - 1, 0) // leaf_size).bit_length()

"""A k-d tree over points whose missing coordinates are NaN.

Used both to partition the full space into regions, which are Spark's shuffle key, and to split a region into blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SPLIT_SAMPLE_SIZE = 256

# Batch sizes that bound the memory used by a tree traversal, even if every point reaches every leaf.
NODES_PER_STEP = 1 << 14
LEAVES_PER_STEP = 1 << 18


@dataclass(frozen=True)
class KdTree:
    """A k-d tree whose nodes have three children: at or below the split value, above it, and coordinate missing.

    Nodes are stored as parallel arrays. ``child`` is the index of the first of the three children, or 0 for a leaf.
    ``low`` and ``high`` bound the node along its split ``axis``. A node holds the points ``order[start:stop]``,
    and its row of ``centers`` is their approximate centroid.
    """

    start: np.ndarray
    stop: np.ndarray
    child: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    order: np.ndarray
    centers: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, leaf_size: int) -> "KdTree":
        """Build a tree by splitting at the mean of the highest-variance axis, favouring axes that are rarely missing."""
        is_missing = np.isnan(points)
        axis_weights = (
            1 - is_missing.sum(axis=0) / (is_missing.any(axis=1).sum() + 1)
        ) ** 2
        order = np.arange(len(points))
        nodes = []
        centers = []
        queue = [(0, len(points), {})]
        for start, stop, bounds in queue:
            members = order[start:stop]
            sample = points[members[:: len(members) // SPLIT_SAMPLE_SIZE + 1]].clip(
                -1e100, 1e100
            )
            centers.append(
                np.nansum(sample, axis=0) / (~np.isnan(sample)).sum(axis=0).clip(1)
            )
            split = (
                _choose_split(sample, centers[-1], axis_weights)
                if len(members) > leaf_size
                else None
            )
            if split is None:
                nodes.append((start, stop, 0, 0, 0.0, 0.0, 0.0))
                continue
            axis, split_value = split
            low, high = bounds.get(axis, (-np.inf, np.inf))
            nodes.append((start, stop, len(queue), axis, split_value, low, high))
            branches = (points[members, axis] > split_value) + 2 * is_missing[
                members, axis
            ].astype(np.int8)
            order[start:stop] = members[np.argsort(branches, kind="stable")]
            right_start, missing_start = (
                start + np.bincount(branches, minlength=3).cumsum()[:2]
            )
            queue.append((start, right_start, bounds | {axis: (low, split_value)}))
            queue.append(
                (right_start, missing_start, bounds | {axis: (split_value, high)})
            )
            queue.append((missing_start, stop, bounds))
        return cls(*map(np.array, zip(*nodes)), order, np.array(centers))

    def leaf_of(self, points: np.ndarray, follow_gaps: bool = True) -> np.ndarray:
        """Return the leaf index of each point.

        If ``follow_gaps`` is false, a point missing the split coordinate goes to the child with the nearer centroid on
        its other coordinates. The wrong child would give it a radius so large that it has to scan the whole tree.
        """
        nodes = np.zeros(len(points), dtype=np.int64)
        while (active := np.flatnonzero(self.child[nodes])).size:
            current_nodes = nodes[active]
            values = points[active, self.axis[current_nodes]]
            first_child = self.child[current_nodes]
            branches = (values > self.cut[current_nodes]).astype(np.int64)
            is_missing = np.isnan(values)
            branches[is_missing] = (
                2
                if follow_gaps
                else self._nearer_side(
                    points[active[is_missing]], first_child[is_missing]
                )
            )
            nodes[active] = first_child + branches
        return nodes

    def _nearer_side(self, points: np.ndarray, first_child: np.ndarray) -> np.ndarray:
        """Return 0 if ``first_child`` has the nearer centroid and 1 if the next child does. Ties go to the larger node."""
        points, sizes = points.clip(-1e100, 1e100), self.stop - self.start
        left_dist, right_dist = (
            np.nansum((points - self.centers[node]) ** 2, axis=1)
            for node in (first_child, first_child + 1)
        )
        return np.where(
            left_dist == right_dist,
            sizes[first_child + 1] > sizes[first_child],
            right_dist < left_dist,
        )

    def leaves_within(
        self, points: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (point, leaf, squared distance) for every leaf within a point's squared distance limit."""
        return tuple(map(np.concatenate, zip(*self.leaves_in_steps(points, limits))))

    def leaves_in_steps(
        self,
        points: np.ndarray,
        limits: np.ndarray,
        base_distances: np.ndarray | float = 0.0,
        with_empty: bool = True,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``leaves_within`` results in batches of about ``LEAVES_PER_STEP``, offset by ``base_distances``.

        Most splits have an empty missing-value child, which matters (``with_empty``) only for trees built from a sample.
        """
        should_visit = (self.start < self.stop) | with_empty
        stack = [
            (
                np.arange(len(points)),
                np.zeros(len(points), np.int64),
                np.zeros(len(points)) + base_distances,
            )
        ]
        coordinates = points.ravel()
        leaf_buffer = []
        n_buffered = 0
        while stack:
            point_idx, nodes, distances = stack.pop()
            first_child = self.child[nodes]
            leaf_idx = np.flatnonzero(first_child == 0)
            inner_idx = np.flatnonzero(first_child)
            leaf_buffer.append(
                (point_idx[leaf_idx], nodes[leaf_idx], distances[leaf_idx])
            )
            n_buffered += len(leaf_idx)
            point_idx = point_idx[inner_idx]
            nodes = nodes[inner_idx]
            distances = distances[inner_idx]
            first_child = first_child[inner_idx]
            values = coordinates[point_idx * points.shape[1] + self.axis[nodes]]
            parent_offsets = np.fmax(
                np.fmax(self.low[nodes] - values, values - self.high[nodes]), 0
            )
            split_offsets = values - self.cut[nodes]
            child_offsets = np.stack(
                [
                    np.fmax(parent_offsets, split_offsets),
                    np.fmax(parent_offsets, -split_offsets),
                    parent_offsets,
                ]
            )
            distances = distances + (child_offsets - parent_offsets) * (
                child_offsets + parent_offsets
            )
            in_range = distances <= limits[point_idx]
            in_range[2] &= should_visit[first_child + 2]
            parent, branch = np.divmod(np.flatnonzero(in_range.T), 3)
            frontier = (
                point_idx[parent],
                first_child[parent] + branch,
                distances[branch, parent],
            )
            for start in range(0, len(parent), NODES_PER_STEP):
                stack.append(
                    tuple(array[start : start + NODES_PER_STEP] for array in frontier)
                )
            if n_buffered >= LEAVES_PER_STEP or not stack:
                yield tuple(map(np.concatenate, zip(*leaf_buffer)))
                leaf_buffer, n_buffered = [], 0


def _choose_split(
    sample: np.ndarray, means: np.ndarray, axis_weights: np.ndarray
) -> tuple[int, float] | None:
    """Return an axis and split value with sample points on both sides, or None if the sample is constant."""
    mins = np.fmin.reduce(sample)
    maxs = np.fmax.reduce(sample)
    if not (mins < maxs).any():
        return None
    axis = np.where(
        mins < maxs, np.nansum((sample - means) ** 2, axis=0) * axis_weights, -1
    ).argmax()
    return int(axis), float(
        means[axis] if mins[axis] <= means[axis] < maxs[axis] else mins[axis]
    )

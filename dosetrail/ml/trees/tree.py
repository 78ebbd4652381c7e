"""Binary decision tree over binned features, grown level by level from histograms.

A histogram has one column per open node, candidate feature slot and bin. Its rows hold the target sums, the weight sums
and, if a minimum leaf size applies, the row counts. A node's value is its target sum divided by its weight sum.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MIN_GAIN = 1e-9


class Splits(NamedTuple):
    """The best split for each open node, with the parent and child values. A ``gain`` of 0 means no split."""

    slot: np.ndarray
    bin: np.ndarray
    gain: np.ndarray
    value: np.ndarray
    left_value: np.ndarray
    right_value: np.ndarray

    @classmethod
    def best(
        cls,
        hist: np.ndarray,
        slots: np.ndarray,
        widths: np.ndarray,
        penalty: float,
        min_leaf: int,
    ) -> "Splits":
        """Find the best split for each node from a histogram.

        ``slots`` has one row of candidate slots per node. Ties resolve to the first split.
        """
        sizes = widths[slots].ravel()
        ends = sizes.cumsum()
        node_ends = ends[slots.shape[1] - 1 :: slots.shape[1]]
        node_sizes = np.diff(node_ends, prepend=0)
        left = hist.cumsum(axis=1)
        totals = np.diff(left[:, ends - 1], prepend=0)
        left -= np.repeat(left[:, ends - 1] - totals, sizes, axis=1)
        totals = totals[:, :: slots.shape[1]]

        # Only non-empty bins can be split thresholds, and every node has at least one.
        nonempty_bins = np.flatnonzero(hist[1] > 0)
        node_starts = np.searchsorted(nonempty_bins, node_ends - node_sizes)
        counts = np.diff(node_starts, append=len(nonempty_bins))
        left = left.take(nonempty_bins, axis=1)
        right = np.repeat(totals, counts, axis=1) - left

        def compute_value(stats: np.ndarray) -> np.ndarray:
            return stats[0] / np.maximum(stats[1] + penalty, MIN_GAIN)

        is_valid = (
            right[1] > 0 if min_leaf == 1 else np.minimum(left[2], right[2]) >= min_leaf
        )
        scores = (
            left[0] * compute_value(left) + right[0] * compute_value(right)
        ) * is_valid
        max_indices = np.flatnonzero(
            scores == np.repeat(np.maximum.reduceat(scores, node_starts), counts)
        )
        best = max_indices[np.searchsorted(max_indices, node_starts)]
        candidate = np.searchsorted(ends, nonempty_bins[best], "right")
        gain = scores[best] - totals[0] * compute_value(totals)
        return cls(
            slots.ravel()[candidate],
            nonempty_bins[best] - (ends - sizes)[candidate],
            np.where(gain > MIN_GAIN, gain, 0.0),
            *(
                compute_value(stats)
                for stats in (totals, left[:, best], right[:, best])
            ),
        )


@dataclass(frozen=True)
class Tree:
    """Decision tree with nodes stored in level order.

    Rows above the ``bin`` threshold in ``slot`` go to the right child, ``left + 1``; a leaf has ``left`` 0.
    The last ``open_nodes`` nodes may still be split. ``gains`` holds the total impurity reduction per slot.
    """

    nodes: np.ndarray
    gains: np.ndarray
    open_nodes: int = 0

    NODE = np.dtype(
        [("slot", "<i4"), ("bin", "<u2"), ("left", "<i4"), ("value", "<f4")]
    )

    @classmethod
    def stump(cls, slots: int) -> "Tree":
        return cls(np.zeros(1, cls.NODE), np.zeros(slots), 1)

    @property
    def first_open(self) -> int:
        return len(self.nodes) - self.open_nodes

    @property
    def depth(self) -> int:
        """The number of splits on the longest root-to-leaf path."""
        depth, last_node = 0, 0
        while last_node < len(self.nodes) - 1:
            depth = depth + 1
            last_node = self.nodes["left"][: last_node + 1].max() + 1
        return depth

    @property
    def is_small(self) -> bool:
        """Whether every node ID fits in a byte."""
        return len(self.nodes) <= 256

    def split(self, splits: Splits) -> "Tree":
        """Return a new tree with ``splits`` applied to the open nodes, adding one level."""
        chosen = np.flatnonzero(splits.gain)
        nodes = np.concatenate([self.nodes, np.zeros(2 * len(chosen), self.NODE)])
        parents = self.first_open + chosen
        children = np.arange(len(self.nodes), len(nodes), 2)
        nodes["value"][self.first_open : len(self.nodes)] = splits.value
        nodes["value"][children], nodes["value"][children + 1] = (
            splits.left_value[chosen],
            splits.right_value[chosen],
        )
        nodes["slot"][parents], nodes["bin"][parents] = (
            splits.slot[chosen],
            splits.bin[chosen],
        )
        nodes["left"][parents] = children
        return Tree(
            nodes,
            self.gains + np.bincount(splits.slot, splits.gain, len(self.gains)),
            2 * len(chosen),
        )

    def step(
        self, bins: np.ndarray, rows: np.ndarray, node_ids: np.ndarray
    ) -> np.ndarray:
        """Advance the given rows of ``bins`` one level from their current ``node_ids``. Rows at a leaf stay there."""
        left = self.nodes["left"][node_ids]
        goes_right = (
            bins.ravel()[rows * bins.shape[1] + self.nodes["slot"][node_ids]]
            > self.nodes["bin"][node_ids]
        )
        return np.where(left > 0, left + goes_right, node_ids)

    def descend(self, bins: np.ndarray, max_depth: int | None = None) -> np.ndarray:
        """Return the leaf node ID for each row, with the tree truncated to ``max_depth``."""
        node_ids = np.zeros(len(bins), np.int64)
        rows = np.arange(len(bins))
        for _ in range(len(self.nodes) if max_depth is None else max_depth):
            rows = rows.compress(self.nodes["left"][node_ids[rows]] > 0)
            if not len(rows):
                break
            node_ids[rows] = self.step(bins, rows, node_ids[rows])
        return node_ids

    def descend_columns(
        self, get_column: Callable[[int], np.ndarray], num_rows: int
    ) -> np.ndarray:
        """Return each row's leaf node ID in a small, untruncated tree. ``get_column`` returns the bins of a slot.

        Every split is evaluated for every row. On byte arrays, this is several times faster than per-row traversal.
        """
        leaf_ids = {}
        for node_id, (slot, threshold, left, _) in reversed(
            list(enumerate(self.nodes.tolist()))
        ):
            if left:
                left_ids = leaf_ids.pop(left)
                right_ids = leaf_ids.pop(left + 1)
                leaf_ids[node_id] = left_ids ^ (left_ids ^ right_ids) * (
                    get_column(slot) > threshold
                ).view(np.uint8)
            else:
                leaf_ids[node_id] = np.uint8(node_id)
        return np.full(num_rows, leaf_ids[0], np.int64)

    def predict(self, bins: np.ndarray, max_depth: int | None = None) -> np.ndarray:
        return self.nodes["value"][self.descend(bins, max_depth)].astype(np.float64)

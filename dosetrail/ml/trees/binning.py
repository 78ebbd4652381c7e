"""Feature binning and blocks of binned training rows."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from dosetrail.ml.trees.bundles import Bundles


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length numeric lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def hash_to_uniform(keys: np.ndarray, stream: int) -> np.ndarray:
    """Hash each 64-bit key to a deterministic value in [0, 1), independent across streams (SplitMix64)."""
    mixed = keys.view(np.uint64) + np.uint64((stream + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return (mixed >> 11) / 2.0**53


@dataclass(frozen=True)
class Binning:
    """Each feature's ascending bin boundaries (``cuts``) and the bin of its most frequent value (``usual``)."""

    cuts: list[list[float]]
    usual: list[int]

    @classmethod
    def of(cls, sample: np.ndarray, max_bins: int) -> "Binning":
        """Fit one bin per distinct value, or quantile bins for features with over ``max_bins`` distinct values."""
        cuts, mode_bins = [], []
        for column in sample.T:
            values, counts = np.unique(column, return_counts=True)
            cut_indices = np.arange(len(values) - 1)
            if len(values) > max_bins:
                target_ranks = np.arange(1, max_bins) * len(column) / max_bins
                cut_indices = np.unique(
                    np.searchsorted(counts.cumsum(), target_ranks).clip(
                        max=len(values) - 2
                    )
                )
            cuts.append(
                (values[cut_indices] / 2 + values[cut_indices + 1] / 2).tolist()
            )
            mode_bins.append(int(np.searchsorted(cuts[-1], values[counts.argmax()])))
        return cls(cuts, mode_bins)

    @cached_property
    def widths(self) -> np.ndarray:
        return np.array([len(cuts) + 1 for cuts in self.cuts])

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.widths.max() - 1)

    def apply(self, features: pa.Array) -> np.ndarray:
        values = to_matrix(features)
        bins = np.empty(values.shape, self.dtype)
        for feature_index, cuts in enumerate(self.cuts):
            bins[:, feature_index] = np.searchsorted(cuts, values[:, feature_index])
        return bins


@dataclass(frozen=True)
class Block:
    """Binned training rows within one task. ``draws`` holds the row key hashes that determine all sampling.

    A block with ``stored`` set has bundles but no ``bins``. Otherwise, bundles are built lazily from ``bins``.
    """

    binning: Binning
    bins: np.ndarray | None
    labels: np.ndarray
    draws: np.ndarray
    stored: Bundles | None = None

    @classmethod
    def of(cls, batches: Iterable[pa.RecordBatch], binning: Binning) -> "Block":
        chunks = [
            (binning.apply(batch["features"]), batch["label"], batch["draw"])
            for batch in batches
        ]
        return cls(binning, *map(np.concatenate, zip(*chunks)))

    @cached_property
    def bundles(self) -> Bundles:
        return self.stored or Bundles.of(
            self.bins, self.binning.widths, self.binning.usual
        )

    def only(self, indices: np.ndarray) -> "Block":
        """Select the rows at ``indices``, which must be strictly increasing."""
        if len(indices) == len(self.labels):
            return self
        return Block(
            self.binning,
            None,
            self.labels.take(indices),
            self.draws.take(indices),
            self.bundles.only(indices),
        )

    def histogram(
        self, node_ids: np.ndarray, num_nodes: int, row_stats: np.ndarray
    ) -> np.ndarray:
        return self.bundles.histogram(node_ids, num_nodes, row_stats)

"""Compact representation of binned rows, used by gradient boosting for storage and histogram building.

Most feature slots are one-hot indicators or flags, with few distinct combinations per block. Such slots are grouped
into a *bundle*, where one *code* encodes a combination. The encoding is lossless, and rows are aggregated once per
bundle instead of once per slot.
"""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from dosetrail.ml.trees.tree import Tree

# The number of codes that fit in a byte. A slot with more bins raises the capacity of every bundle.
MIN_CODES = 256


@dataclass(frozen=True)
class Bundles:
    """Bundled features for a block of rows. ``codes`` has shape (bundles, rows).

    A slot has ``widths[slot]`` bins and belongs to bundle ``homes[slot]``. ``bins[slot, code]`` decodes that bundle's
    code to the slot's bin.
    """

    widths: np.ndarray
    homes: np.ndarray
    bins: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(
        cls, binned: np.ndarray, widths: np.ndarray, default_bins: list[int]
    ) -> "Bundles":
        """Bundle slots greedily, starting with those that have the fewest bins.

        A slot is added to the last bundle if that bundle has enough free codes for the slot's non-default bins.
        """
        bins = np.array(default_bins, binned.dtype)[:, None].repeat(
            max(widths.max(), MIN_CODES), axis=1
        )
        columns = binned.T.copy()
        bundle_ids = np.full(len(widths), -1)
        codes = []
        num_used = 0
        for slot in np.argsort(widths, kind="stable"):
            column, width = columns[slot], widths[slot]
            rows = np.flatnonzero(column != default_bins[slot])
            pairs = (codes[-1][rows] if codes else 0) * width + column[rows]
            distinct = np.unique(pairs)
            if codes and num_used + len(distinct) <= bins.shape[1]:
                members = bundle_ids == len(codes) - 1
                new_codes = slice(num_used, num_used + len(distinct))
                bins[members, new_codes], bins[slot, new_codes] = (
                    bins[members][:, distinct // width],
                    distinct % width,
                )
                codes[-1][rows] = num_used + np.searchsorted(distinct, pairs)
                num_used += len(distinct)
            else:
                bins[slot, :width], num_used = np.arange(width), width
                codes.append(column)
            bundle_ids[slot] = len(codes) - 1
        return cls(widths, bundle_ids, bins, np.stack(codes))

    def only(self, rows: np.ndarray) -> "Bundles":
        """Select the given rows, keeping the same bundle layout."""
        subset = replace(self, codes=self.codes.take(rows, axis=1))
        vars(subset)["_columns"] = self._columns
        return subset

    def histogram(
        self, node_ids: np.ndarray, num_nodes: int, stats: np.ndarray
    ) -> np.ndarray:
        """Sum each row of ``stats`` by node, slot and bin, over all slots. Negative node IDs are skipped."""
        rows = np.flatnonzero((node_ids >= 0) & (stats[1] > 0))
        codes = self.codes
        num_codes = self.bins.shape[1]
        if len(rows) < len(node_ids):
            node_ids, stats, codes = (
                node_ids[rows],
                stats.take(rows, axis=1),
                codes.take(rows, axis=1),
            )
        # Pack two statistics into a complex number to accumulate both for the cost of one.
        packed = stats[0] + 1j * stats[1]
        offsets = node_ids * num_codes
        sums = np.empty((len(stats) * num_nodes, self.widths.sum()))
        for bundle_codes, (columns, decoder) in zip(codes, self._columns):
            index, packed_sums = offsets + bundle_codes, np.zeros(
                num_nodes * num_codes, complex
            )
            np.add.at(packed_sums, index, packed)
            other_sums = [
                np.bincount(index, stat, len(packed_sums)) for stat in stats[2:]
            ]
            by_code = np.concatenate(
                [packed_sums.real, packed_sums.imag, *other_sums]
            ).reshape(-1, num_codes)
            sums[:, columns] = (
                by_code[:, : columns.stop - columns.start]
                if decoder is None
                else by_code @ decoder
            )
        return sums.reshape(len(stats), -1)

    def descend(self, tree: Tree) -> np.ndarray:
        """Return the leaf node ID for each row."""
        if tree.is_small:
            return tree.descend_columns(self._bins_of, self.codes.shape[1])
        slots = tree.nodes["slot"]
        left = tree.nodes["left"][:, None]
        num_rows = self.codes.shape[1]
        goes_right = self.bins[slots] > tree.nodes["bin"][:, None]
        next_node = np.where(
            left > 0, left + goes_right, np.arange(len(slots))[:, None]
        )
        offsets = self.homes[slots] * num_rows
        rows = np.arange(num_rows)
        node_ids = next_node[0].take(self.codes[self.homes[slots[0]]])
        for _ in range(1, tree.depth):
            node_ids = next_node.take(
                node_ids * next_node.shape[1]
                + self.codes.take(offsets.take(node_ids) + rows)
            )
        return node_ids

    def _bins_of(self, slot: int) -> np.ndarray:
        if slot not in self._decoded:
            self._decoded[slot] = self.bins[slot].take(self.codes[self.homes[slot]])
        return self._decoded[slot]

    @cached_property
    def _decoded(self) -> dict[int, np.ndarray]:
        """Cache of decoded bins, keyed by slot. Single-slot bundles need no decoding, so they are prepopulated."""
        singletons = np.flatnonzero(np.bincount(self.homes)[self.homes] == 1)
        return {
            slot: self.codes[bundle]
            for slot, bundle in zip(
                singletons.tolist(), self.homes[singletons].tolist()
            )
        }

    @cached_property
    def _columns(self) -> list[tuple[slice | np.ndarray, np.ndarray | None]]:
        """Each bundle's histogram columns and, for multi-slot bundles, a matrix mapping codes to those columns."""
        starts = self.widths.cumsum() - self.widths
        layouts = []
        for bundle in range(len(self.codes)):
            slots = np.flatnonzero(self.homes == bundle)
            widths = self.widths[slots]
            if len(slots) == 1:
                layouts.append(
                    (slice(starts[slots[0]], starts[slots[0]] + widths[0]), None)
                )
                continue
            decoder = np.zeros((self.bins.shape[1], widths.sum()))
            decoder[
                np.arange(len(decoder)),
                (widths.cumsum() - widths)[:, None] + self.bins[slots],
            ] = 1
            layouts.append(
                (np.flatnonzero(self.homes.repeat(self.widths) == bundle), decoder)
            )
        return layouts

"""Blockwise nearest-neighbour search within a single region.

A *distance* is always squared: the sum of squared differences over the coordinates present in both points,
scaled up to the full number of coordinates. A *cell* is one missing coordinate of a query point, identified by
its index in the flattened point matrix.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from dosetrail.operators.neighbors.kdtree import KdTree

BLOCK_SIZE = 384
MAX_PENDING_PAIRS = 1 << 18
PAIRS_PER_STEP = 1 << 17
DISTANCES_PER_STEP = 1 << 11

# A missingness pattern gets its own group if its donors fill a block and make up at least this fraction of the region.
PATTERN_FRACTION = 0.05

# Blocks within this fraction of a point's search radius are scanned first, as their matches prune most other blocks.
NEAR_FRACTION = 0.1

# Distances are rounded to this many significant bits so that floating-point noise cannot break a tie.
DISTANCE_BITS = 34

# Relative tolerance applied to every pruning test, well above its rounding error.
FLOAT_TOLERANCE = 1e-9

# Magnitudes in this range can be squared in float32 without underflow or overflow.
SMALLEST, LARGEST = 1e-15, 1e15

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def compute_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise distances between ``left`` and ``right``, with NaN for rows that share no coordinate."""
    sq_diffs = (left - right) ** 2
    distances = (
        np.fmax(sq_diffs, 0).sum(axis=-1)
        * left.shape[-1]
        / (sq_diffs >= 0).sum(axis=-1)
    )
    mantissa, exponent = np.frexp(distances)
    return np.ldexp(
        np.rint(np.ldexp(mantissa, DISTANCE_BITS)), exponent - DISTANCE_BITS
    )


def unscaling(points: np.ndarray) -> np.ndarray:
    """Return the per-point factor that converts a distance to an upper bound on the unscaled sum of squares."""
    return (1 + FLOAT_TOLERANCE) * (~np.isnan(points)).mean(axis=1)


@dataclass(frozen=True)
class Kind:
    """A group of donors in a region: their ascending indices (``members``), their ``points`` and a k-d tree over them.

    One missing value makes a whole block's bounding box unbounded on that axis, and a donor cannot impute a coordinate
    that it lacks. Donors are therefore grouped by missingness pattern, with all rare patterns in a single group.
    """

    members: np.ndarray
    points: np.ndarray
    tree: KdTree

    @classmethod
    def all_of(cls, donors: np.ndarray) -> list["Kind"]:
        """Group donors by missingness pattern, largest group first because it yields the tightest radii."""
        masks = np.packbits(np.isnan(donors), axis=1)
        _, pattern, counts = np.unique(
            masks.view(f"S{masks.shape[1]}").ravel(),
            return_inverse=True,
            return_counts=True,
        )
        labels = np.where(
            counts[pattern] >= max(BLOCK_SIZE, PATTERN_FRACTION * len(donors)),
            pattern,
            -1,
        )
        groups = sorted(
            (np.flatnonzero(labels == label) for label in np.unique(labels)),
            key=len,
            reverse=True,
        )
        return [
            cls(
                members,
                points := donors.take(members, axis=0),
                KdTree.grow(points, BLOCK_SIZE),
            )
            for members in groups
        ]


def find_nearest_across_patterns(
    groups: Sequence[Kind], points: np.ndarray, radii: np.ndarray, k: int
) -> Matches:
    """Run ``find_nearest_donors`` across all donor groups and merge the results. Tightens ``radii`` in place."""
    matches = [_empty_matches()]
    is_missing = np.isnan(points)
    n_dims = points.shape[1]
    with np.errstate(all="ignore"):
        scales = unscaling(points)
        for group in groups:
            group_radii = np.where(
                is_missing & ~np.isnan(group.points).all(axis=0), radii, -np.inf
            )
            limits = group_radii.max(axis=1) * scales
            point_idx = np.flatnonzero(limits >= 0)
            point_idx = point_idx[
                _project_onto_box(points[point_idx], group.points)[1]
                <= limits[point_idx]
            ]
            if point_idx.size:
                cell, donor, distance = find_nearest_donors(
                    group.tree,
                    group.points,
                    points[point_idx],
                    group_radii[point_idx],
                    k,
                )
                matches.append(
                    (
                        point_idx[cell // n_dims] * n_dims + cell % n_dims,
                        group.members[donor],
                        distance,
                    )
                )
                _shrink_radii(matches[-1], radii, k)
    top_k = _select_top_k(*map(np.concatenate, zip(*matches)), k)
    _shrink_radii(top_k, radii, k)
    return top_k


def find_nearest_donors(
    tree: KdTree, donors: np.ndarray, points: np.ndarray, radii: np.ndarray, k: int
) -> Matches:
    """Return (cell, donor, distance) for each cell's ``k`` nearest donors that have its coordinate, sorted by cell.

    ``radii`` has the shape of ``points`` and holds each cell's search radius. A point whose radius is still
    unbounded gets an initial bound from its own block.
    """
    with np.errstate(all="ignore"):
        search = _BlockSearch(donors, points, radii, k)
        unbounded = np.flatnonzero(np.isposinf(search.reach))
        for block, batch in _by_leaf(
            tree, tree.leaf_of(points[unbounded], False), margin=BLOCK_SIZE // 8
        ):
            search.shrink(block, unbounded[batch])

        # For a point outside the donors' bounding box, the distance to the box counts against its search radius.
        projections, box_distances = _project_onto_box(points, donors)
        prev_limits = np.full(len(points), -np.inf)
        for fraction in (NEAR_FRACTION, 1):
            limits = fraction * search.reach
            for point_idx, leaves, distances in tree.leaves_in_steps(
                projections, limits, box_distances, with_empty=False
            ):
                is_new = (distances > prev_limits[point_idx]) & (
                    distances <= limits[point_idx]
                )
                point_idx = point_idx[is_new]
                for block, batch in _by_leaf(tree, leaves[is_new]):
                    search.compare(block, point_idx[batch])
            search.settle()
            prev_limits = limits
        cell_order = np.argsort(search.found[0], kind="stable")
        return tuple(array[cell_order] for array in search.found)


class _BlockSearch:
    """Compares query points with blocks of donors, incrementally tightening the search radii.

    A bounding-box test and a float32 matrix product prune nearly all pairs, and the donors' missingness masks prune
    most of the rest. Surviving pairs are buffered and evaluated exactly once they exceed ``MAX_PENDING_PAIRS``, keeping
    only the top ``k`` per cell.
    """

    def __init__(
        self, donors: np.ndarray, points: np.ndarray, radii: np.ndarray, k: int
    ):
        self.donors = np.ascontiguousarray(donors)
        self.points = np.ascontiguousarray(points)
        self.k = k
        self.center = np.ma.median(
            np.ma.masked_invalid(points[:: len(points) // 64 + 1]), axis=0
        ).filled(0)
        present, x = self._terms(points)
        # Subtract twice the worst-case rounding error of a sum with three terms per axis.
        slack = np.float32(1 - 6 * (points.shape[1] + 2) * np.finfo(np.float32).eps)
        # A point's squares collapse into a single term over the axes that are present in every donor.
        self.patchy = np.isnan(self.donors).any(axis=0)
        squares = slack * x * x
        complete_axes_sum = squares[:, ~self.patchy].sum(axis=1, keepdims=True)
        self.factors = np.hstack(
            [complete_axes_sum, squares[:, self.patchy], slack * present, -2 * x]
        )
        self.unscaling = unscaling(points)
        self.radii = np.where(present, -np.inf, radii)
        self.cells = np.nonzero(self.radii >= 0)
        self.reach = self._largest(self.radii[self.cells]) * self.unscaling
        self.wanted = np.unique(self.cells[1])
        self.point_axes = _pack_bitsets(present)
        self.donor_axes = _pack_bitsets(~np.isnan(donors))
        self.found = _empty_matches()
        self.pairs, self.waiting, self.known = [], 0, {}

    def compare(self, block: np.ndarray, point_idx: np.ndarray) -> None:
        """Buffer the (point, donor) pairs that may be within the search radius of a coordinate present in the block."""
        available_axes, lower, upper, present, terms = self._describe(block)
        limits = self.reach[point_idx]
        if available_axes is not None:
            limits = (
                self.radii[point_idx].max(axis=1, where=available_axes, initial=-np.inf)
                * self.unscaling[point_idx]
            )
        is_near_box = (
            _squared_distances_to_box(self.points.take(point_idx, axis=0), lower, upper)
            <= limits
        )
        if not (point_idx := point_idx[is_near_box]).size:
            return
        lower_bounds = self.factors.take(point_idx, axis=0) @ terms
        rows, columns = np.divmod(
            np.flatnonzero(
                lower_bounds <= _round_up_to_float32(limits[is_near_box])[:, None]
            ),
            len(block),
        )

        dense_rows = np.flatnonzero(np.bincount(rows) > 8 * self.k)
        if dense_rows.size:
            self._shrink(
                block, present, point_idx[dense_rows], lower_bounds[dense_rows]
            )
            in_range = (
                lower_bounds[rows, columns]
                <= _round_up_to_float32(self.reach[point_idx])[rows]
            )
            rows, columns = rows[in_range], columns[in_range]
        self.pairs.append(
            (point_idx[rows], block[columns], lower_bounds[rows, columns])
        )
        self.waiting += len(rows)
        if self.waiting > MAX_PENDING_PAIRS:
            self.settle()

    def _describe(self, block: np.ndarray) -> tuple:
        """Return a block's cached available axes (None if it has all required ones), bounding box and donor terms."""
        if block[0] not in self.known:
            donors = self.donors.take(block, axis=0)
            by_axis = donors.T.copy()
            available_axes = ~np.isnan(by_axis).all(axis=1)
            box = by_axis.min(axis=1), by_axis.max(axis=1)
            self.known[block[0]] = (
                None if available_axes[self.wanted].all() else available_axes,
                *box,
                *self._donor_terms(donors),
            )
        return self.known[block[0]]

    def settle(self) -> None:
        """Flush the pending pairs, evaluating each point's smallest lower bounds first and pruning between rounds."""
        if not self.waiting:
            return
        point_idx, donor_idx, lower_bounds = map(np.concatenate, zip(*self.pairs))
        self.pairs, self.waiting = [], 0
        pairs = np.flatnonzero(self._may_serve(point_idx, donor_idx, lower_bounds))
        pairs_per_point = self.k
        # Non-negative floats sort in the same order as their bit patterns.
        pairs = pairs[
            np.argsort(
                point_idx[pairs] << 32 | lower_bounds[pairs].clip(0).view(np.uint32)
            )
        ]
        while len(pairs):
            is_selected = _rank_within_cell(point_idx[pairs]) < pairs_per_point
            selected = pairs[is_selected]
            pairs = pairs[~is_selected]
            pairs_per_point = 3 * pairs_per_point
            for start in range(0, len(selected), PAIRS_PER_STEP):
                batch = selected[start : start + PAIRS_PER_STEP]
                self._measure(point_idx[batch], donor_idx[batch])
            pairs = pairs[
                self._may_serve(point_idx[pairs], donor_idx[pairs], lower_bounds[pairs])
            ]

    def _may_serve(
        self, point_idx: np.ndarray, donors: np.ndarray, lower_bounds: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that may be within the radius of a cell that the donor can impute.

        ``lower_bounds`` bounds each pair's sum of squares, which is scaled up more the fewer coordinates it shares.
        A donor that lacks the point's largest-radius cells is tested against the largest remaining radius.
        """
        radii = self.radii[self.cells]
        is_max_radius = np.zeros(self.radii.shape, bool)
        max_radii = self._largest(radii)
        is_max_radius[self.cells] = radii == max_radii[self.cells[0]]
        fallback_radii = self._largest(
            np.where(is_max_radius[self.cells], -np.inf, radii)
        )
        available_axes = self.donor_axes.take(donors, axis=1)
        has_max_axis = (
            available_axes & _pack_bitsets(is_max_radius).take(point_idx, axis=1)
        ).any(axis=0)
        n_shared = np.bitwise_count(
            available_axes & self.point_axes.take(point_idx, axis=1)
        ).sum(axis=0)
        radius = np.where(
            has_max_axis, max_radii.take(point_idx), fallback_radii.take(point_idx)
        )
        return lower_bounds <= _round_up_to_float32(
            radius * (n_shared * ((1 + FLOAT_TOLERANCE) / self.points.shape[1]))
        )

    def _largest(self, radii: np.ndarray) -> np.ndarray:
        """Return each point's maximum radius, given one radius per entry in ``cells``."""
        max_radii = np.full(len(self.points), -np.inf)
        np.maximum.at(max_radii, self.cells[0], radii)
        return max_radii

    def _measure(self, point_idx: np.ndarray, donors: np.ndarray) -> None:
        """Compute exact distances for the given pairs and merge the matches into ``found``."""
        matches, n_dims = [], self.points.shape[1]
        for start in range(0, len(point_idx), DISTANCES_PER_STEP):
            point = point_idx[start : start + DISTANCES_PER_STEP]
            donor = donors[start : start + DISTANCES_PER_STEP]
            values = self.donors.take(donor, axis=0)
            distance = compute_distances(self.points.take(point, axis=0), values)
            is_match = (
                distance[:, None] <= self.radii.take(point, axis=0)
            ) & ~np.isnan(values)
            pair, axis = np.divmod(np.flatnonzero(is_match), n_dims)
            matches.append((point[pair] * n_dims + axis, donor[pair], distance[pair]))
        new_matches = tuple(map(np.concatenate, zip(*matches)))
        # Re-rank only the cells that have a new match.
        is_updated = np.zeros(self.radii.size, bool)
        is_updated[new_matches[0]] = True
        needs_rerank = is_updated[self.found[0]]
        top_k = _select_top_k(
            *(
                np.concatenate([old[needs_rerank], new])
                for old, new in zip(self.found, new_matches)
            ),
            self.k,
        )
        self.found = tuple(
            np.concatenate([old[~needs_rerank], new])
            for old, new in zip(self.found, top_k)
        )
        _shrink_radii(top_k, self.radii, self.k)
        self.reach = self._largest(self.radii[self.cells]) * self.unscaling

    def shrink(self, block: np.ndarray, point_idx: np.ndarray) -> None:
        """Tighten the radii using the block's closest donors. The farthest of any ``k`` donors is an upper bound."""
        present, terms = self._donor_terms(self.donors.take(block, axis=0))
        self._shrink(
            block, present, point_idx, self.factors.take(point_idx, axis=0) @ terms
        )

    def _shrink(
        self,
        block: np.ndarray,
        present: np.ndarray,
        point_idx: np.ndarray,
        lower_bounds: np.ndarray,
    ) -> None:
        rows, axis = np.nonzero(
            (self.radii[point_idx] > 0) & (present.sum(axis=0) >= self.k)
        )
        if rows.size:
            # Pack each donor's block offset into the low bits of its bound, so partitioning identifies the closest.
            offset_mask = np.int32((1 << len(block).bit_length()) - 1)
            distance_mask = np.iinfo(np.int32).max ^ offset_mask
            offsets = np.where(present.T, np.int32(0), distance_mask) | np.arange(
                len(block), dtype=np.int32
            )
            sort_keys = (np.fmax(lower_bounds, 0).view(np.int32) & distance_mask)[
                rows
            ] | offsets[axis]
            sort_keys.partition(self.k - 1)
            point = point_idx[rows]
            nearest = block[sort_keys[:, : self.k] & offset_mask]
            max_distances = compute_distances(
                self.points[point, None], self.donors[nearest]
            ).max(axis=1)
            self.radii[point, axis] = np.fmin(self.radii[point, axis], max_distances)
            self.reach[point_idx] = (
                self.radii[point_idx].max(axis=1) * self.unscaling[point_idx]
            )

    def _donor_terms(self, donors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the presence mask and the terms for which ``factors @ terms`` lower-bounds the sums of squares."""
        present, y = self._terms(donors)
        return (
            present,
            np.hstack(
                [np.ones((len(y), 1), bool), present[:, self.patchy], y * y, y]
            ).T,
        )

    def _terms(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the presence mask and centred coordinates, with 0 where missing. Clipping only reduces distances."""
        is_missing = np.isnan(points)
        centered = (points - self.center).astype(np.float32).clip(-LARGEST, LARGEST)
        centered[is_missing] = 0
        return ~is_missing, centered


def _squared_distances_to_box(
    points: np.ndarray, least: np.ndarray, most: np.ndarray
) -> np.ndarray:
    """Return each point's sum of squares to a bounding box. NaN bounds, from missing donor values, are unbounded."""
    deltas = least - points
    np.fmax(np.maximum(deltas, points - most, out=deltas), 0, out=deltas)
    return np.einsum("ij,ij->i", deltas, deltas)


def _project_onto_box(
    points: np.ndarray, donors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's projection onto the bounding box of ``donors`` and the sum of squares to that projection."""
    box = np.stack(
        [donors.min(axis=0, initial=np.inf), donors.max(axis=0, initial=-np.inf)]
    )
    lower, upper = np.where(np.isfinite(box), box, [[-np.inf], [np.inf]])
    return points.clip(lower, upper), _squared_distances_to_box(points, lower, upper)


def _pack_bitsets(flags: np.ndarray) -> np.ndarray:
    """Pack each row of ``flags`` into a column of 32-bit words."""
    padded = np.pad(flags, ((0, 0), (0, -flags.shape[1] % 32)))
    return (
        np.packbits(padded)
        .view(np.uint32)
        .reshape(len(flags), padded.shape[1] // 32)
        .T.copy()
    )


def _round_up_to_float32(limits: np.ndarray) -> np.ndarray:
    return (limits * (1 + 2.0**-22) + SMALLEST**2).astype(np.float32)


def _by_leaf(
    tree: KdTree, leaves: np.ndarray, margin: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each leaf's block, extended by ``margin`` on both sides, with batches of its indices in ``leaves``."""
    leaf_order = np.argsort(
        leaves.astype(np.min_scalar_type(len(tree.child))), kind="stable"
    )
    unique_leaves, offsets = np.unique(leaves[leaf_order], return_index=True)
    for leaf, indices in zip(unique_leaves, np.split(leaf_order, offsets[1:])):
        block = tree.order[max(tree.start[leaf] - margin, 0) : tree.stop[leaf] + margin]
        if block.size:
            batch_size = PAIRS_PER_STEP // len(block) + 1
            yield from (
                (block, indices[start : start + batch_size])
                for start in range(0, len(indices), batch_size)
            )


def _empty_matches() -> Matches:
    return np.empty(0, int), np.empty(0, int), np.empty(0)


def _shrink_radii(matches: Matches, radii: np.ndarray, k: int) -> None:
    """Cap the radius of each cell that has ``k`` matches at its k-th nearest distance, in place."""
    cell, _, distance = matches
    is_kth = _rank_within_cell(cell) == k - 1
    full_cells = np.divmod(cell[is_kth], radii.shape[1])
    radii[full_cells] = np.minimum(radii[full_cells], distance[is_kth])


def _select_top_k(
    cell: np.ndarray, donor: np.ndarray, distance: np.ndarray, k: int
) -> Matches:
    """Return each cell's ``k`` nearest matches, sorted by cell, breaking ties by donor index."""
    sort_key = cell * len(cell) + np.unique(distance, return_inverse=True)[1]
    order = np.argsort(
        np.unique(sort_key, return_inverse=True)[1] * (donor.max(initial=0) + 1) + donor
    )
    top_k_idx = order[_rank_within_cell(cell[order]) < k]
    return cell[top_k_idx], donor[top_k_idx], distance[top_k_idx]


def _rank_within_cell(cell: np.ndarray) -> np.ndarray:
    """Return the zero-based rank of each match within its cell. The input must be sorted by cell."""
    offsets = np.flatnonzero(np.diff(cell, prepend=-1) != 0)
    return np.arange(len(cell)) - offsets.repeat(np.diff(offsets, append=len(cell)))

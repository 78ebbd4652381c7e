"""Executor-side Arrow batch functions for the nearest-neighbour join.

A *visit* row assigns one incomplete query ``point`` to one ``region`` of donors. Its ``radii`` hold the maximum
search distance for each missing coordinate, in order. A *route* row is a visit that is still being routed; it also
carries the point's ``home`` region and ``gap``, the squared distance to the destination.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa

from dosetrail.operators.neighbors.blocks import (
    Kind,
    find_nearest_across_patterns,
    unscaling,
)
from dosetrail.operators.neighbors.kdtree import KdTree

DONOR_SCHEMA = "donor_id bigint, point array<double>, region bigint"
PROBE_SCHEMA = "digest string, point array<double>, region bigint, radii array<double>"
ROUTE_SCHEMA = f"{PROBE_SCHEMA}, home bigint, gap double"
SUBTREE_SCHEMA = "region bigint, subtree string"
MATCH_SCHEMA = f"{PROBE_SCHEMA}, found array<struct<axis: bigint, distance: double, donor_id: bigint, value: double>>"

# These bound a task's working memory, even if every point is routed to every region.
PROBES_PER_STEP = 1 << 15
ROUTES_PER_STEP = 1 << 21

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class RegionMap:
    """Partitions the feature space into regions with similar numbers of donors.

    Each leaf maps to an *area*: the ``shards`` consecutive regions starting at ``first_region[leaf]``. An area has
    multiple regions only when the donors would exceed the tree size limit. It then has its own map, called a subtree.

    A subtree's splits do not capture the distance to its area, so it also stores ``boxes``, the bounding box of each
    leaf's sample. These are used only to rank regions across areas, never to prune them.
    """

    tree: KdTree
    first_region: np.ndarray
    shards: int
    boxes: np.ndarray | None = None

    @classmethod
    def from_sample(
        cls, sample: np.ndarray, leaf_size: int, shards: int
    ) -> "RegionMap":
        """Build a map from a sample, merging small leaves (mostly incomplete donors) so one visit covers many."""
        tree = KdTree.grow(sample, leaf_size)
        sizes = np.where(tree.child == 0, tree.stop - tree.start, 0)
        leaf_order = np.lexsort((tree.start, sizes > leaf_size // 8))
        first_region = np.empty_like(sizes)
        first_region[leaf_order] = (
            (sizes[leaf_order].cumsum() - sizes[leaf_order]) // leaf_size * shards
        )
        return cls(replace(tree, order=tree.order[:0]), first_region, shards)

    def to_dict(self) -> dict:
        tree = {name: values.tolist() for name, values in asdict(self.tree).items()}
        boxes = {} if self.boxes is None else {"boxes": self.boxes.tolist()}
        return {
            "tree": tree,
            "first_region": self.first_region.tolist(),
            "shards": self.shards,
        } | boxes

    @classmethod
    def from_dict(cls, data: dict) -> "RegionMap":
        # Trees saved without centres default to a tie at every split.
        arrays = {"centers": [[0.0]] * len(data["first_region"])} | data["tree"]
        tree = KdTree(**{name: np.array(values) for name, values in arrays.items()})
        boxes = np.array(data["boxes"]) if "boxes" in data else None
        return cls(tree, np.array(data["first_region"]), data["shards"], boxes)

    def place_donors(self, batches: Batches) -> Batches:
        """Assign each donor to a region."""
        for batch in batches:
            regions = self.first_region[self.tree.leaf_of(to_point_matrix(batch))]
            yield batch.select(["donor_id", "point"]).append_column(
                "region", pa.array(regions)
            )

    def visit_home(self, batches: Batches) -> Batches:
        """Route each point to the region most likely to contain its nearest neighbours."""
        for batch in batches:
            points = to_point_matrix(batch)
            regions = self.first_region[self.tree.leaf_of(points, follow_gaps=False)]
            radii = _pack_radii(points, np.full(points.shape, np.inf))
            yield pa.record_batch(
                {
                    "digest": batch["digest"],
                    "point": batch["point"],
                    "region": regions,
                    "radii": radii,
                }
            )

    def visit_others(self, batches: Batches, probes: int | None) -> Batches:
        """Route each point to the other areas within its search radius, or to the nearest ``probes`` of them if set.

        A point is also routed back to its home area if that area has more than one region.
        """
        for batch in batches:
            for routes in _iter_slices(
                batch, ROUTES_PER_STEP // len(self.first_region) + 1
            ):
                points, radii = _unpack_points_and_radii(routes)
                with np.errstate(all="ignore"):
                    max_radii = radii.max(axis=1) * unscaling(points)
                    idx, first_regions, sq_dists = self._areas_within(points, max_radii)
                is_remote = (
                    routes["home"].to_numpy()[idx] // self.shards
                    != first_regions // self.shards
                )
                mask = is_remote | (self.shards > 1)
                if probes is not None:
                    ranks = np.cumsum(is_remote) - is_remote
                    mask &= (
                        ~is_remote
                        | np.isinf(max_radii[idx])
                        | (ranks - ranks[np.searchsorted(idx, idx)] < probes)
                    )
                for chunk in _iter_slices(np.flatnonzero(mask), PROBES_PER_STEP):
                    routed = routes.take(idx[chunk]).set_column(
                        2, "region", pa.array(first_regions[chunk])
                    )
                    yield routed.set_column(5, "gap", pa.array(sq_dists[chunk]))

    def _areas_within(
        self, points: np.ndarray, max_radii: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (point index, first region, squared distance) per area in range, sorted by point, then distance."""
        idx, leaves, sq_dists = self.tree.leaves_within(points, max_radii)
        if self.boxes is not None:
            sq_dists = np.where(self.tree.start < self.tree.stop, 0, np.inf)[leaves]
            for values, (lower, upper) in zip(points.T, self.boxes):
                sq_dists += (
                    np.fmax(
                        np.fmax(
                            lower[leaves] - values[idx], values[idx] - upper[leaves]
                        ),
                        0,
                    )
                    ** 2
                )
        first_regions = self.first_region[leaves]
        order = np.lexsort((sq_dists, idx))
        _, closest = np.unique(
            (idx * (self.first_region.max() + 1) + first_regions)[order],
            return_index=True,
        )
        selected = order[np.sort(closest)]
        return idx[selected], first_regions[selected], sq_dists[selected]


BatchTransform = Callable[[RegionMap, Batches], Batches]


def build_subtree(area: pa.Table, sample: pa.Table, shards: int) -> pa.Table:
    """Partition an area into at most ``shards`` regions using a sample of its donors."""
    points = to_point_matrix(limit_duplicate_donors(sample, 1))
    region_offset = area["region"][0].as_py()
    subtree = RegionMap.from_sample(points, len(points) // shards + 1, 1)
    leaves = subtree.tree.leaf_of(points)
    boxes = np.full((points.shape[1], 2, len(subtree.first_region)), np.nan)
    for values, (lower, upper) in zip(points.T, boxes):
        np.fmin.at(lower, leaves, values)
        np.fmax.at(upper, leaves, values)
    serialized = replace(
        subtree, first_region=region_offset + subtree.first_region, boxes=boxes
    ).to_dict()
    return pa.table({"region": [region_offset], "subtree": [json.dumps(serialized)]})


def step_in_subtree(rows: pa.Table, area: pa.Table, step: BatchTransform) -> pa.Table:
    """Route an area's rows to its regions by applying ``step`` with the area's subtree."""
    subtree = RegionMap.from_dict(json.loads(area["subtree"][0].as_py()))
    return pa.Table.from_batches(step(subtree, rows.to_batches()))


def limit_duplicate_donors(donors: pa.Table, max_per_point: int) -> pa.Table:
    """Keep at most ``max_per_point`` donors for each distinct point, preferring the smallest ids."""
    if not len(donors):
        return donors
    donors = donors.sort_by("donor_id")
    _, point_ids = np.unique(
        to_point_matrix(donors).view(np.int64), axis=0, return_inverse=True
    )
    order = np.argsort(point_ids, kind="stable")
    duplicate_rank = np.arange(len(point_ids)) - np.searchsorted(
        point_ids[order], point_ids[order]
    )
    return donors.take(np.sort(order[duplicate_rank < max_per_point]))


def search_region(visits: pa.Table, donors: pa.Table, k: int) -> pa.Table:
    """Add a ``found`` column with each visit's nearest donors in the region, and tighten its radii accordingly."""
    donor_ids, donor_points = _by_id(donors, len(visits["point"][0]))
    patterns, results = Kind.all_of(donor_points), []
    for start in range(0, len(visits), PROBES_PER_STEP):
        (batch,) = visits.slice(start, PROBES_PER_STEP).combine_chunks().to_batches()
        points, radii = _unpack_points_and_radii(batch)
        cell_idx, donor, distance = find_nearest_across_patterns(
            patterns, points, radii, k
        )
        point_idx, axis = np.divmod(cell_idx, points.shape[1])
        matches = pa.StructArray.from_arrays(
            [axis, distance, donor_ids[donor], donor_points[donor, axis]],
            ["axis", "distance", "donor_id", "value"],
        )
        updated_batch = batch.set_column(3, "radii", _pack_radii(points, radii))
        results.append(
            updated_batch.append_column(
                "found", _to_list_array(point_idx, matches, len(points))
            )
        )
    return pa.Table.from_batches(results)


def search_in_place(donors: Batches, visits: pa.Table, k: int) -> Batches:
    """Run the neighbour search for each region in the donor stream. Both inputs must be sorted by region."""
    visit_regions = visits["region"].to_numpy()
    chunks = (
        batch.slice(start, size)
        for batch in donors
        for _, start, size in zip(
            *np.unique(batch["region"], return_index=True, return_counts=True)
        )
    )
    for region, region_chunks in groupby(
        chunks, lambda chunk: chunk["region"][0].as_py()
    ):
        start, stop = np.searchsorted(visit_regions, [region, region + 1])
        if start < stop:
            yield from search_region(
                visits[start:stop], pa.Table.from_batches(region_chunks), k
            ).to_batches()


def to_point_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``point`` column to a matrix with one row per point."""
    points = (
        rows["point"].combine_chunks() if isinstance(rows, pa.Table) else rows["point"]
    )
    return (
        points.flatten()
        .to_numpy()
        .reshape(len(points), len(points[0]) if len(points) else 0)
    )


def _by_id(donors: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return donor ids and points sorted by id, copying the points only once."""
    ids = donors["donor_id"].to_numpy()
    positions = np.argsort(np.argsort(ids))
    points = np.empty((len(ids), width))
    for batch in donors.to_batches():
        points[positions[: len(batch)]] = to_point_matrix(batch).reshape(-1, width)
        positions = positions[len(batch) :]
    return np.sort(ids), points


def _unpack_points_and_radii(visits: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the point matrix and a matrix of the same shape with a radius at each missing coordinate."""
    points = to_point_matrix(visits)
    radii = np.zeros(points.shape)
    radii[np.isnan(points)] = visits["radii"].flatten().to_numpy()
    return points, radii


def _pack_radii(points: np.ndarray, radii: np.ndarray) -> pa.ListArray:
    point_idx, axes = np.nonzero(np.isnan(points))
    return _to_list_array(point_idx, pa.array(radii[point_idx, axes]), len(points))


def _to_list_array(
    parent_indices: np.ndarray, values: pa.Array, length: int
) -> pa.ListArray:
    """Group ``values`` into ``length`` lists by ``parent_indices``, which must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(length + 1)).astype(np.int32), values
    )


def _iter_slices(rows: pa.RecordBatch | np.ndarray, size: int) -> Iterator:
    """Yield slices of up to ``size`` rows. Empty input yields one empty slice to preserve the schema."""
    return (rows[start : start + size] for start in range(0, len(rows) or 1, size))

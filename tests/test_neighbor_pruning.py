"""Pruning reduces the cost of the neighbour search within a region without changing its results."""

import numpy as np
import pyarrow as pa

from dosetrail.operators.neighbors import blocks
from dosetrail.operators.neighbors.kdtree import KdTree
from dosetrail.operators.neighbors.tasks import search_region
from tests.brute_force import compute_knn_imputations, squared_distances


def test_prunes_most_blocks_for_point_outside_region(monkeypatch):
    rng = np.random.default_rng(1)
    donors = rng.random((4000, 4)) * [0, 100, 100, 0]
    points = rng.random((50, 4)) * [0, 100, 100, np.nan] + [500, 0, 0, 0]
    search_radii = [
        np.sort(squared_distances(point, donors))[4] + 1e-3 for point in points
    ]
    comparisons = []
    original_compare = blocks._BlockSearch.compare
    monkeypatch.setattr(
        blocks._BlockSearch,
        "compare",
        lambda *args: comparisons.extend(args[-1]) or original_compare(*args),
    )

    _, donor_ids, _ = blocks.find_nearest_donors(
        KdTree.grow(donors, 20), donors, points, np.outer(search_radii, np.ones(4)), 5
    )
    expected = compute_knn_imputations(donors, points)
    assert donor_ids.tolist() == [
        donor for cell in sorted(expected) for donor in expected[cell][0]
    ]
    assert len(comparisons) < 10 * len(points)


def test_point_outside_single_block_region_has_no_duplicate_donors():
    donors = np.array([[1.0, 10.0], [2.0, 20.0]])
    points = np.array([[-5.0, np.nan]])
    _, donor_ids, _ = blocks.find_nearest_donors(
        KdTree.grow(donors, 2), donors, points, np.full((1, 2), np.inf), 2
    )
    assert donor_ids.tolist() == [0, 1]


def test_large_radius_search_skips_donors_missing_the_imputed_column(monkeypatch):
    rng = np.random.default_rng(2)
    donors = rng.random((6000, 5)) * [1, 1, 1, 100, 100]
    donors[::3, :2] = np.nan
    points = rng.random((100, 5)) * [1, np.nan, np.nan, 100, 100] + [500, 0, 0, 0, 0]
    evaluated_pairs = []
    original_measure = blocks._BlockSearch._measure
    monkeypatch.setattr(
        blocks._BlockSearch,
        "_measure",
        lambda *args: evaluated_pairs.extend(args[-1]) or original_measure(*args),
    )

    probes = {
        "digest": range(100),
        "point": list(points),
        "region": [0] * 100,
        "radii": [[np.inf] * 2] * 100,
    }
    results = search_region(
        pa.table(probes), pa.table({"donor_id": range(6000), "point": list(donors)}), 5
    )
    expected = compute_knn_imputations(donors, points)
    donor_ids = [
        match["donor_id"]
        for matches in results.sort_by("digest")["found"].to_pylist()
        for match in matches
    ]
    assert donor_ids == [
        donor for cell in sorted(expected) for donor in expected[cell][0]
    ]
    assert len(evaluated_pairs) < 100 * len(points)

"""Neighbour search over donors with rare missing-value patterns, which nearly every incomplete row must check."""

import numpy as np
import pytest

from dosetrail.operators.neighbors import blocks
from dosetrail.operators.neighbors.kdtree import KdTree
from tests.brute_force import compute_knn_imputations


def nearest_donors(donors, points):
    tree = KdTree.grow(donors, blocks.BLOCK_SIZE)
    return blocks.find_nearest_donors(
        tree, donors, points, np.full(points.shape, np.inf), 5
    )[1].tolist()


def expected_donors(donors, points):
    expected = compute_knn_imputations(donors, points)
    return [donor for cell in sorted(expected) for donor in expected[cell][0]]


def test_distance_is_computed_only_within_radius_of_cells_donor_can_impute(monkeypatch):
    rng = np.random.default_rng(3)
    donors = rng.random((6000, 5))
    points = rng.random((100, 5)) * [np.nan, np.nan, 1, 1, 1]
    donors[np.arange(6000) % 60 > 0, 1] = np.nan
    evaluated_pairs = []
    original_measure = blocks._BlockSearch._measure
    monkeypatch.setattr(
        blocks._BlockSearch,
        "_measure",
        lambda *args: evaluated_pairs.extend(args[-1]) or original_measure(*args),
    )
    assert nearest_donors(donors, points) == expected_donors(donors, points)
    assert len(evaluated_pairs) < 30 * len(points)


@pytest.mark.parametrize("width", [8, 32, 33, 70])
def test_search_matches_brute_force_with_missing_values_in_many_columns(width):
    rng = np.random.default_rng(width)
    rows = np.where(
        rng.random((540, width)) < 0.3, np.nan, rng.integers(0, 9, (540, width))
    )
    assert nearest_donors(rows[:500], rows[500:]) == expected_donors(
        rows[:500], rows[500:]
    )

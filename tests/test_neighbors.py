"""Tests for the nearest-neighbour join against a brute-force reference."""

import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dosetrail.ml.imputers import NeighborImputerModel
from dosetrail.operators.neighbors import index as neighbor_index
from dosetrail.operators.neighbors.blocks import find_nearest_donors
from dosetrail.operators.neighbors.index import (
    PROBES,
    DonorIndex,
    RegionSizes,
    ResidentIndex,
)
from dosetrail.operators.neighbors.kdtree import KdTree
from dosetrail.operators.neighbors.tasks import RegionMap
from dosetrail.queries.inputs import load_training_features
from dosetrail.schema import NUMERIC_FEATURES
from dosetrail.workspace import create_inline_table
from tests.brute_force import (
    collect_as_matrix,
    compute_knn_imputations,
    squared_distances,
)
from tests.helpers import assert_same_rows, collect_sorted_tuples

TINY_REGIONS = RegionSizes(
    min_rows=30, max_rows=30, sample_per_region=10, min_lane_visits=20
)
TWO_LEVEL_REGIONS = RegionSizes(
    min_rows=30, max_rows=30, max_regions=6, sample_per_region=10, min_lane_visits=20
)


def random_points(seed, num_rows, missing_rate):
    """Generate points with a few discrete values on very different scales, so that many distances tie."""
    rng = np.random.default_rng(seed)
    points = rng.integers(0, 6, (num_rows, 4)) * np.array([100, 1, 0.1, 1 / 3])
    return np.where(rng.random(points.shape) < missing_rate, np.nan, points)


def make_points_df(spark, points):
    rows = [
        (key, *[None if np.isnan(value) else value for value in point])
        for key, point in enumerate(points)
    ]
    return create_inline_table(
        spark,
        rows,
        "id long, " + ", ".join(f"{name} double" for name in "abcd"[: len(points[0])]),
    )


def expected_imputations(donors, points, keys, feature_names):
    return [
        (int(keys[row]), feature_names[col], value)
        for (row, col), (_, value) in compute_knn_imputations(donors, points).items()
    ]


@settings(max_examples=150, deadline=None)
@given(
    seed=st.integers(0, 10**6),
    rows=st.integers(0, 120),
    gaps=st.sampled_from([0.05, 0.3, 0.8]),
    leaf_size=st.integers(1, 40),
    k=st.integers(1, 6),
)
def test_pruned_search_matches_brute_force(seed, rows, gaps, leaf_size, k):
    donors = random_points(seed, rows, gaps)
    points = random_points(seed + 1, 30, 0.4)
    cells, donor_indices, _ = find_nearest_donors(
        KdTree.grow(donors, leaf_size), donors, points, np.full(points.shape, np.inf), k
    )
    expected = compute_knn_imputations(donors, points, k)
    for flat_index, cell in enumerate(np.ndindex(points.shape)):
        assert donor_indices[cells == flat_index].tolist() == (
            expected[cell][0].tolist() if cell in expected else []
        )


@pytest.mark.parametrize(
    ("power", "offset"), [(-100, 0), (-70, 0), (55, 0), (200, 0), (0, 1e9)]
)
def test_search_is_exact_for_values_beyond_single_precision(power, offset):
    rows = np.rint(30 * random_points(1, 440, 0.3)) + offset * (
        np.arange(440)[:, None] % 2
    )
    expected = compute_knn_imputations(rows[:400], rows[400:])
    donors, points = np.split(rows * 2.0**power, [400])
    _, donor_indices, _ = find_nearest_donors(
        KdTree.grow(donors, 50), donors, points, np.full(points.shape, np.inf), 5
    )
    assert donor_indices.tolist() == [
        donor for cell in sorted(expected) for donor in expected[cell][0]
    ]


def test_point_with_missing_split_value_is_routed_by_other_features():
    mornings = [[480.0, 490.0]] * 30
    evenings = [[1260.0, 1250.0]] * 10
    regions = RegionMap.from_sample(np.array(mornings + evenings), 30, 1)
    morning_leaf, evening_leaf = regions.tree.leaf_of(
        np.array([mornings[0], evenings[0]])
    )
    incomplete_points = np.array([[np.nan, 500], [np.nan, 1240], [np.nan, np.nan]])
    assert regions.tree.leaf_of(incomplete_points, follow_gaps=False).tolist() == [
        morning_leaf,
        evening_leaf,
        morning_leaf,
    ]

    serialized = regions.to_dict()
    del serialized["tree"]["centers"]
    assert (
        RegionMap.from_dict(serialized)
        .tree.leaf_of(incomplete_points, follow_gaps=False)
        .tolist()
        == [morning_leaf] * 3
    )


def test_memory_is_bounded_when_no_block_can_be_pruned():
    def measure_peak_memory(num_donors):
        rng = np.random.default_rng(num_donors)
        donors = rng.random((num_donors, 2)) * [1e12, 1]
        points = rng.random((2000, 2)) * [np.nan, 1]
        tree = KdTree.grow(donors, 8)
        tracemalloc.start()
        try:
            find_nearest_donors(tree, donors, points, np.full(points.shape, np.inf), 5)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(12_000) < 1.5 * measure_peak_memory(4_000)


def test_ties_break_by_smallest_key_and_rows_without_donors_use_the_mean(spark):
    index = DonorIndex.build(
        make_points_df(spark, [(x, 10.0 * x) for x in np.arange(1.0, 7)]), "ab", "id"
    )
    imputed_df = index.fill_cells(
        make_points_df(
            spark, [(0.0, np.nan), (3.5, np.nan), (np.nan, np.nan), (1.0, 1.0)]
        ),
        "id",
    )
    first_five = [0, 1, 2, 3, 4]
    assert collect_sorted_tuples(imputed_df) == [
        (0, "b", first_five, 30),
        (1, "b", first_five, 30),
        (2, "a", [], 3.5),
        (2, "b", [], 35),
    ]


@pytest.mark.parametrize(
    "sizes", [TINY_REGIONS, TWO_LEVEL_REGIONS], ids=["one level", "two levels"]
)
@pytest.mark.parametrize("resident", [False, True], ids=["shuffled", "resident"])
def test_result_is_independent_of_region_partitioning(
    spark, monkeypatch, sizes, resident
):
    # At this threshold, home-region visits are broadcast but visits to the other regions are not.
    monkeypatch.setattr(neighbor_index, "BROADCAST_VISITS", 400)
    points = random_points(5, 600, np.array([0.1, 0.2, 0.3, 0.98]))
    points[::3] = [200, 3, np.nan, np.nan]
    df = make_points_df(spark, points).repartition(5)
    index = DonorIndex.build(df, "abcd", "id", sizes=sizes)
    imputed_df = (ResidentIndex.of(index) if resident else index).fill_cells(df, "id")
    expected = [
        (int(row), "abcd"[col], sorted(donor_ids.tolist()), value)
        for (row, col), (donor_ids, value) in compute_knn_imputations(
            points, points
        ).items()
    ]
    assert_same_rows(collect_sorted_tuples(imputed_df), expected)


def test_duplicates_do_not_skew_region_sizes(spark):
    points = np.random.default_rng(3).normal(size=(900, 3))
    points[::3] = 1.0
    index = DonorIndex.build(
        make_points_df(spark, points), "abc", "id", sizes=TINY_REGIONS
    )
    region_counts = [
        row["count"] for row in index.donors.groupBy("region").count().collect()
    ]
    assert sum(region_counts) == 600 + 5
    assert max(region_counts) <= 4 * TINY_REGIONS.max_rows


def test_duplicates_missed_by_top_level_sample_do_not_skew_region_sizes(spark):
    points = np.random.default_rng(3).normal(size=(10, 3)).repeat(400, axis=0)
    sizes = RegionSizes(
        min_rows=40,
        max_rows=40,
        max_regions=1,
        sample_per_region=4,
        min_lane_visits=1000,
    )
    index = DonorIndex.build(make_points_df(spark, points), "abc", "id", sizes=sizes)
    assert (
        max(row["count"] for row in index.donors.groupBy("region").count().collect())
        <= sizes.max_rows
    )
    assert index.donors.filter("donor_id % 400 < 5").count() == 50


def test_reloaded_two_level_index_handles_single_row_and_empty_input(spark, tmp_path):
    donors = random_points(7, 400, 0.1)
    point = np.array([[100, 2, np.nan, 1]])
    index = DonorIndex.build(
        make_points_df(spark, donors), "abcd", "id", sizes=TWO_LEVEL_REGIONS
    )
    NeighborImputerModel(index, None).save(str(tmp_path / "model"))
    loaded_index = NeighborImputerModel.load(str(tmp_path / "model")).index
    assert loaded_index.subtrees.count() > 1
    imputed_df = loaded_index.fill_cells(make_points_df(spark, point), "id").drop(
        "donor_ids"
    )
    assert_same_rows(
        collect_sorted_tuples(imputed_df),
        expected_imputations(donors, point, [0], "abcd"),
    )
    assert (
        loaded_index.fill_cells(make_points_df(spark, point).limit(0), "id").collect()
        == []
    )


def test_column_without_training_values_is_not_imputed(spark):
    df = make_points_df(spark, [(1.0, np.nan, 5.0), (2.0, np.nan, np.nan)])
    assert collect_sorted_tuples(DonorIndex.build(df, "abc", "id").fill_rows(df)) == [
        (0, 1, None, 5),
        (1, 2, None, 5),
    ]
    assert DonorIndex.build(df.limit(0), "abc", "id").fill_cells(df, "id").count() == 0


def test_complete_rows_pass_through(spark):
    df = make_points_df(spark, [(1.0, 2.0), (3.0, 4.0)])
    assert collect_sorted_tuples(
        DonorIndex.build(df, "ab", "id").fill_rows(df)
    ) == collect_sorted_tuples(df)


@pytest.mark.parametrize(
    "sizes",
    [
        RegionSizes(6250, 6250),
        RegionSizes(380, 380),
        RegionSizes(380, 380, max_regions=27),
    ],
    ids=["16 regions", "over 250 regions", "over 250 regions in two levels"],
)
def test_probe_limit_bounds_visits_regardless_of_region_count(
    spark, large_dir, monkeypatch, sizes
):
    train_df = load_training_features(spark, large_dir)
    visit_dfs = []
    original_search = DonorIndex._search
    monkeypatch.setattr(
        DonorIndex,
        "_search",
        lambda index, visits: visit_dfs.append(visits)
        or original_search(index, visits),
    )
    index = DonorIndex.build(train_df, NUMERIC_FEATURES, "row_id", sizes=sizes)
    imputed_cells = collect_sorted_tuples(
        index.fill_cells(train_df.filter("hash(row_id) % 80 = 0"), "row_id", PROBES)
    )
    assert (
        index.regions.first_region.max() + index.regions.shards
        >= 0.96 * 100_000 / sizes.max_rows
    )

    # Only rows with too few donors in their home region may search every region, and these are rare.
    visit_counts = visit_dfs[1].groupBy("digest").count().toArrow()["count"].to_numpy()
    assert (
        np.mean(visit_counts <= PROBES) > 0.98
        and visit_counts.sum() / visit_dfs[0].count() <= PROBES + 1
    )
    keys, points = collect_as_matrix(train_df, NUMERIC_FEATURES)
    is_true_neighbor = []
    for key, feature, donor_ids, _ in imputed_cells[::3]:
        distances = squared_distances(points[keys.searchsorted(key)], points)
        kth_distance = np.sort(
            distances[~np.isnan(points[:, NUMERIC_FEATURES.index(feature)])]
        )[4]
        is_true_neighbor += list(
            distances[keys.searchsorted(donor_ids)] <= kth_distance
        )
    assert np.mean(is_true_neighbor) >= 0.9

"""Tests for tree learners: splits, presets, size limits and reproducibility across cluster configurations."""

import numpy as np
import pytest
from pyspark import SparkContext

from dosetrail.ml.classifier import PreparedRows
from dosetrail.ml.families import TreeLimits, get_family
from dosetrail.ml.trees import boosting
from dosetrail.ml.trees.binning import Binning, Block
from dosetrail.ml.trees.boosting import Booster
from dosetrail.ml.trees.ensemble import prepare_training_rows
from tests.test_training import SCALING_PREPROCESSOR, make_synthetic_training_data

RANDOM_FOREST = get_family("random_forest")


@pytest.fixture(scope="module")
def prepared(spark):
    return PreparedRows.of(
        SCALING_PREPROCESSOR,
        make_synthetic_training_data(spark, 2002, 1),
        make_synthetic_training_data(spark, 302, 2),
    )


def make_training_block(prepared, model):
    return Block.of(
        prepare_training_rows(prepared.training).toArrow().to_batches(), model.binning
    )


def node_lists(model):
    return [tree.nodes.tolist() for tree in model.trees]


def test_binning_uses_distinct_values_for_low_cardinality_and_quantiles_otherwise():
    sample = np.stack(
        [np.arange(1024) % 3 // 2, np.arange(1024), np.ones(1024)], axis=1
    )
    assert Binning.of(sample, 4) == Binning(
        [[0.5], [255.5, 511.5, 767.5], []], [0, 0, 0]
    )


def test_max_bins_defaults_to_256_and_is_configurable(prepared):
    assert (
        prepared.fit(RANDOM_FOREST, trees=1).model.binning.widths.tolist() == [256] * 3
    )
    assert (
        prepared.fit(
            RANDOM_FOREST, TreeLimits(max_bins=8), trees=1
        ).model.binning.widths.tolist()
        == [8] * 3
    )


def test_boosting_matches_exhaustive_split_search(prepared):
    model = prepared.fit(
        get_family("boosted_plain"),
        TreeLimits(max_bins=16),
        rounds=4,
        learning_rate=0.3,
    ).model
    block = make_training_block(prepared, model)

    def grow_tree(node_mask, residuals, hessians, depth):
        def score_leaf(mask):
            return residuals[mask].sum() ** 2 / (hessians[mask].sum() + 1)

        candidate_masks = [
            node_mask & (column <= threshold)
            for column in block.bins.T
            for threshold in range(16)
        ]
        left_mask = max(
            candidate_masks,
            key=lambda mask: score_leaf(mask) + score_leaf(node_mask & ~mask),
        )
        if (
            not depth
            or score_leaf(left_mask) + score_leaf(node_mask & ~left_mask)
            <= score_leaf(node_mask) + 1e-9
        ):
            return (
                node_mask * residuals[node_mask].sum() / (hessians[node_mask].sum() + 1)
            )
        return grow_tree(left_mask, residuals, hessians, depth - 1) + grow_tree(
            node_mask & ~left_mask, residuals, hessians, depth - 1
        )

    margins = np.zeros(len(block.labels))
    for tree in model.trees:
        probabilities = 1 / (1 + np.exp(-margins))
        leaf_values = grow_tree(
            np.ones(len(margins), bool),
            block.labels - probabilities,
            probabilities * (1 - probabilities),
            3,
        )
        assert tree.predict(block.bins) == pytest.approx(leaf_values, abs=1e-3)
        margins += 0.3 * leaf_values


def test_only_min_leaf_preset_enforces_twenty_rows_per_leaf(prepared):
    def get_min_leaf_size(family_name):
        model = prepared.fit(get_family(family_name), max_depth=7, rounds=5).model
        bins = make_training_block(prepared, model).bins
        return min(
            np.unique(tree.descend(bins), return_counts=True)[1].min()
            for tree in model.trees
        )

    assert (
        get_min_leaf_size("boosted_plain") < 20 == get_min_leaf_size("boosted_min_leaf")
    )


def test_subsampled_preset_draws_independent_80_percent_sample_per_tree(prepared):
    model = prepared.fit(get_family("boosted_subsampled"), max_depth=1, rounds=1).model
    block = make_training_block(prepared, model)
    first_mask, second_mask = (
        Booster(0.1, 1, 2, 1, 0.8).amounts(block, round_index, np.zeros(2000))[1] > 0
        for round_index in (0, 1)
    )
    assert (
        first_mask.mean(),
        second_mask.mean(),
        (first_mask & second_mask).mean(),
    ) == pytest.approx((0.8, 0.8, 0.64), abs=0.03)
    labels = block.labels[first_mask & (model.trees[0].descend(block.bins) == 1)]
    assert model.trees[0].nodes["value"][1] == pytest.approx(
        (labels - 0.5).sum() / (len(labels) / 4 + 1), rel=1e-6
    )


@pytest.mark.parametrize("name", ["boosted_min_leaf", "boosted_subsampled"])
def test_distributed_histogram_aggregation_produces_identical_trees(
    prepared, monkeypatch, name
):
    monkeypatch.setattr(boosting, "ROUNDS_PER_STORE", 2)
    family = get_family(name)
    candidates = [
        dict(zip(("learning_rate", "max_depth", "rounds"), values))
        for values in [(0.3, 3, 4), (0.1, 1, 2)]
    ]
    distributed_models = family.learner(
        prepared.training.repartition(3),
        prepared.size,
        candidates,
        TreeLimits(block_cells=0),
    )
    assert list(map(node_lists, distributed_models)) == list(
        map(node_lists, prepared.fit_all(family, candidates))
    )


def test_deserialized_block_builds_histogram_without_sorting_again(
    prepared, monkeypatch
):
    block = make_training_block(prepared, prepared.fit(RANDOM_FOREST, trees=1).model)
    node_ids = np.arange(2000) % 3 - 1
    row_stats = np.stack([block.labels, np.ones(2000)])
    expected = block.histogram(node_ids, 2, row_stats)
    serialized = boosting._serialize_block(block, np.zeros((1, 2000)))
    monkeypatch.delattr(np, "argsort")
    ((deserialized, _),) = boosting._unpacked([serialized], block.binning)
    assert deserialized.histogram(node_ids, 2, row_stats).tolist() == expected.tolist()


def test_forest_size_is_bounded_by_row_limit_and_all_rows_are_scored(spark, prepared):
    def fit_forest(prepared_rows):
        return prepared_rows.fit(
            RANDOM_FOREST, TreeLimits(forest_rows=1500), max_depth=None, trees=50
        )

    small_fit = fit_forest(prepared)
    large_fit = fit_forest(
        PreparedRows.of(
            SCALING_PREPROCESSOR, make_synthetic_training_data(spark, 20_002, 1)
        )
    )
    node_counts = [
        sum(len(tree.nodes) for tree in forest.model.trees)
        for forest in (small_fit, large_fit)
    ]
    assert node_counts[1] == pytest.approx(node_counts[0], rel=0.2)
    assert (
        prepared.predict_held_out(small_fit)
        .filter("probability BETWEEN 0 AND 1")
        .count()
        == 302
    )


def test_large_fit_is_independent_of_core_count(spark, monkeypatch):
    df = make_synthetic_training_data(spark, 90_002, 3)
    fits = []
    for num_cores in (2, 7):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        prepared_rows = PreparedRows.of(SCALING_PREPROCESSOR, df.repartition(num_cores))
        models = [
            prepared_rows.fit(RANDOM_FOREST, trees=2).model,
            prepared_rows.fit(get_family("boosted_subsampled"), rounds=2).model,
        ]
        fits.append(list(map(node_lists, models)))
    assert fits[0] == fits[1]

"""Tests for histogram computation and aggregation in a distributed boosting pass."""

import numpy as np
import pytest

from dosetrail.ml.classifier import PreparedRows
from dosetrail.ml.families import TreeLimits, boosted_trees
from dosetrail.ml.trees import boosting
from tests.test_bundles import make_mixed_block
from tests.test_training import SCALING_PREPROCESSOR, make_synthetic_training_data
from tests.test_trees import node_lists


@pytest.mark.parametrize(
    ("allowed", "copies"), [(1 << 25, 2), (0, 1)], ids=["collected", "shuffled"]
)
def test_computes_one_histogram_per_sibling_pair(spark, monkeypatch, allowed, copies):
    rows = PreparedRows.of(
        SCALING_PREPROCESSOR, make_synthetic_training_data(spark, 402, 1)
    )
    collected_tables = []
    param_grid = [{"learning_rate": 0.1, "max_depth": 2, "rounds": 2}]
    (expected,) = boosted_trees(rows.training, rows.size, param_grid, TreeLimits())
    df_class = type(rows.training)
    original_to_arrow = df_class.toArrow
    monkeypatch.setattr(
        df_class,
        "toArrow",
        lambda df: collected_tables.append(original_to_arrow(df))
        or collected_tables[-1],
    )
    monkeypatch.setattr(boosting, "COLLECTED_BYTES", allowed, raising=False)
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 200)
    (distributed_model,) = boosted_trees(
        rows.training.repartition(2), rows.size, param_grid, TreeLimits(block_cells=0)
    )
    assert node_lists(distributed_model) == node_lists(expected)
    assert [
        len(table) for table in collected_tables if "node" in table.column_names
    ] == [copies] * 4


@pytest.mark.parametrize("depth", [0, 7, 14])
@pytest.mark.parametrize(
    "rows", [np.arange(0), np.arange(0, 6000, 3)], ids=["none", "some"]
)
def test_block_subset_traversal_matches_unbundled_bins(depth, rows):
    block = make_mixed_block(6000, 256)
    (tree,) = boosting._boost_block(boosting.Booster(0.1, depth, 1, 1, 1.0), block)
    assert tree.is_small == (depth <= 7)
    assert (
        block.only(rows).bundles.descend(tree).tolist()
        == tree.descend(block.bins[rows]).tolist()
    )

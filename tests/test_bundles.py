"""Tests that feature bundling is compact and lossless."""

import numpy as np
import pyarrow as pa
import pytest

from dosetrail.ml.trees import boosting
from dosetrail.ml.trees.binning import Binning, Block


def make_mixed_block(num_rows, max_bins):
    """Build a block with two numeric features, a constant, twelve independent flags and two one-hot categoricals."""
    rng = np.random.default_rng(1)
    one_hot = [
        np.eye(cardinality)[rng.integers(0, cardinality, num_rows)]
        for cardinality in (30, 40)
    ]
    flags = rng.integers(0, 2, (num_rows, 12))
    features = np.hstack(
        [rng.normal(size=(num_rows, 2)), np.ones((num_rows, 1)), flags, *one_hot]
    )
    labels = features[:, 0] + flags[:, 0] + rng.normal(size=num_rows) > 0
    binning = Binning.of(features, max_bins)
    return Block(
        binning,
        binning.apply(pa.array(list(features))),
        labels.astype(float),
        np.arange(num_rows),
    )


def test_bundling_compresses_one_hot_and_binary_features():
    assert (
        boosting._serialize_block(
            make_mixed_block(10_000, 256), np.zeros((1, 10_000))
        ).nbytes
        < 30 * 10_000
    )


@pytest.mark.parametrize(
    ("rows", "max_bins"), [(1, 256), (3000, 4), (3000, 256), (3000, 1000)]
)
def test_deserialized_block_histograms_and_traversal_match_unbundled_bins(
    rows, max_bins
):
    block = make_mixed_block(rows, max_bins)
    ((deserialized, _),) = boosting._unpacked(
        [boosting._serialize_block(block, np.zeros((1, rows)))], block.binning
    )
    node_ids = 2 - np.arange(rows) % 4
    row_stats = np.stack([block.labels - 0.5, np.full(rows, 0.25), np.ones(rows)])
    columns = list(zip(block.bins.T, block.binning.widths))
    for histogram, weights in zip(
        deserialized.histogram(node_ids, 3, row_stats), row_stats, strict=True
    ):
        expected = [
            np.bincount(bins, weights * (node_ids == node_id), num_bins)
            for node_id in range(3)
            for bins, num_bins in columns
        ]
        assert histogram.tolist() == np.concatenate(expected).tolist()
    for depth in (0, 1, 6):
        (tree,) = boosting._boost_block(boosting.Booster(0.1, depth, 1, 20, 1.0), block)
        assert (
            deserialized.bundles.descend(tree).tolist()
            == tree.descend(block.bins).tolist()
        )

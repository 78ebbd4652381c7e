"""Tests for partitioning a distributed boosting pass into tasks and blocks."""

import numpy as np
import pyarrow as pa
from pyspark import SparkContext

from dosetrail.ml.classifier import PreparedRows
from dosetrail.ml.families import TreeLimits, boosted_trees
from dosetrail.ml.trees import boosting
from dosetrail.ml.trees.binning import Binning
from dosetrail.workspace import materialize
from tests.test_training import SCALING_PREPROCESSOR, make_synthetic_training_data
from tests.test_trees import node_lists


def test_tasks_per_pass_are_capped_at_default_parallelism(spark, monkeypatch):
    rows = PreparedRows.of(
        SCALING_PREPROCESSOR, make_synthetic_training_data(spark, 402, 1)
    )
    materialized_dfs = []
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(
        boosting,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    param_grid = [{"learning_rate": 0.1, "max_depth": 2, "rounds": 1}]
    (distributed_model,) = boosted_trees(
        rows.training.repartition(8), rows.size, param_grid, TreeLimits(block_cells=0)
    )
    assert [blocks_df.rdd.getNumPartitions() for blocks_df in materialized_dfs] == [2]
    assert node_lists(distributed_model) == node_lists(
        *boosted_trees(rows.training, rows.size, param_grid, TreeLimits())
    )


def test_coalesces_small_batches_into_bounded_blocks(monkeypatch):
    monkeypatch.setattr(boosting, "STORED_CELLS", 80, raising=False)
    table = pa.table(
        {"label": np.ones(100), "draw": np.arange(100), "features": [[0.0, 1.0]] * 100}
    )
    binning = Binning([[0.5], [0.5]], [0, 0])
    blocks = boosting._unpacked(
        boosting._bin_rows(iter(table.to_batches(10)), binning, 1), binning
    )
    assert [block.draws.tolist() for block, _ in blocks] == [
        [*range(40)],
        [*range(40, 80)],
        [*range(80, 100)],
    ]

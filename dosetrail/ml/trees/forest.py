"""Random forest training. Trees are independent, so each task grows a batch of them on its own bounded sample."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from dosetrail.ml.trees.binning import Block, hash_to_uniform
from dosetrail.ml.trees.ensemble import (
    TreeEnsemble,
    grow_trees_in_tasks,
    fit_binning,
    prepare_training_rows,
)
from dosetrail.ml.trees.tree import Splits, Tree

TREES_PER_TASK = 25

# Poisson(1) CDF, used to draw the number of times a row appears in a bootstrap sample.
_POISSON_CDF = np.array(
    list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))
)


def fit_forests(
    train_df: DataFrame,
    num_rows: int,
    grid: Sequence[Mapping],
    max_bins: int,
    max_rows: int,
) -> list[TreeEnsemble]:
    """Fit one forest per ``grid`` entry, which sets ``max_depth`` (None for no limit) and ``trees``.

    Only one forest is trained, with the maximum depth and tree count. All randomness is derived from row, tree and
    node IDs, so truncating its first trees to a given depth reproduces a smaller forest exactly. Each task
    downsamples larger inputs to about ``max_rows`` rows, which bounds the tree size.
    """
    depths = [params["max_depth"] for params in grid]
    num_trees = max(params["trees"] for params in grid)
    max_depth = None if None in depths else max(depths)
    num_tasks = math.ceil(num_trees / TREES_PER_TASK)
    df = prepare_training_rows(train_df)
    binning = fit_binning(df, num_rows, max_bins)

    def grow_trees(task_id: int, block: Block) -> list[Tree]:
        tree_ids = range(
            task_id * TREES_PER_TASK, min((task_id + 1) * TREES_PER_TASK, num_trees)
        )
        return [_grow_tree(block, tree_id, max_depth) for tree_id in tree_ids]

    tasks_expr = f"filter(sequence(0, {num_tasks - 1}), task -> pmod(xxhash64(draw, task), {num_rows}) < {max_rows})"
    by_task = grow_trees_in_tasks(
        df.selectExpr("*", f"explode({tasks_expr}) AS task"),
        num_tasks,
        binning,
        grow_trees,
    )
    trees = [tree for task_trees in by_task for tree in task_trees]
    return [
        TreeEnsemble(binning, trees[: params["trees"]], params["max_depth"])
        for params in grid
    ]


def _grow_tree(block: Block, number: int, max_depth: int | None) -> Tree:
    """Grow a tree on a bootstrap sample using Gini impurity, with sqrt(number of slots) candidates per node.

    ``number`` is the tree ID, which seeds both row and feature sampling.
    """
    widths = block.binning.widths
    weights = np.searchsorted(
        _POISSON_CDF, hash_to_uniform(block.draws, number)
    ).astype(np.float64)
    weights += not weights.any()
    stats, rows = np.stack([weights * block.labels, weights]), np.flatnonzero(weights)
    tree = Tree.stump(len(widths))
    nodes = np.zeros_like(rows)
    depth = 0
    max_slots = math.ceil(math.sqrt(len(widths)))
    while tree.open_nodes and depth != max_depth:
        random_keys = hash_to_uniform(
            np.arange(tree.first_open * len(widths), len(tree.nodes) * len(widths)),
            number,
        )
        slots = np.sort(
            random_keys.reshape(-1, len(widths)).argpartition(max_slots - 1)[
                :, :max_slots
            ]
        )
        sizes, open_index = widths[slots], nodes - tree.first_open
        starts = sizes.cumsum().reshape(sizes.shape) - sizes
        index = (
            starts[open_index] + block.bins[rows[:, None], slots[open_index]]
        ).ravel()
        histogram = np.stack(
            [
                np.bincount(index, stat[rows].repeat(max_slots), sizes.sum())
                for stat in stats
            ]
        )
        tree = tree.split(
            Splits.best(histogram, slots, widths, penalty=0.0, min_leaf=1)
        )
        nodes = tree.step(block.bins, rows, nodes)
        rows, nodes, depth = (
            rows[nodes >= tree.first_open],
            nodes[nodes >= tree.first_open],
            depth + 1,
        )
    tree.nodes["value"][0] = stats[0].sum() / weights.sum()
    return tree

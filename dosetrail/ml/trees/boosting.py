"""Gradient boosting on the log loss with Newton steps, training all candidates in a parameter grid together.

One pass grows a level of every model's current tree: tasks build partial histograms, which are aggregated by model and
node. A grid therefore needs only as many passes as its deepest model. Only one node per sibling pair is computed; the
other is derived by histogram subtraction from the parent. Histogram size is independent of the row count.
Rows are binned once and materialized as blocks of feature bundles, which each pass reads without any conversion.

If the data fits in a single block, no cross-task aggregation is needed and each model is trained entirely within its
own task. Gradients are quantized so that their sums are exact in any order, and both plans produce identical trees.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dosetrail.ml.trees.binning import Binning, Block, hash_to_uniform
from dosetrail.ml.trees.bundles import Bundles
from dosetrail.ml.trees.ensemble import (
    TreeEnsemble,
    grow_trees_in_tasks,
    fit_binning,
    prepare_training_rows,
)
from dosetrail.ml.trees.tree import Splits, Tree
from dosetrail.session import ARROW_BATCH_SETTINGS, defaulting_to
from dosetrail.workspace import materialize, release_unused_storage

LEAF_L2_PENALTY = 1.0
GRADIENT_QUANTIZATION_STEPS = 1 << 16

# Checkpoint interval for each row's margin (its sum of tree values). Each pass re-evaluates the trees added since.
ROUNDS_PER_STORE = 5

# Each checkpoint supersedes the previous one. Stale checkpoints are released at this interval.
ROUNDS_PER_RELEASE = 25

# Sample size for estimating which sibling is smaller. A wrong estimate affects performance but not results.
PILOT_ROWS = 2_000

# Above this total size, partial histograms are merged in a shuffle before being collected to the driver.
COLLECTED_BYTES = 1 << 25
COLUMN_BYTES = 3 * 8

# Packed rows aggregate so quickly that launch overhead would dominate smaller tasks.
ROWS_PER_TASK = 250_000

# Flush a block once it reaches this many cells (rows * features). Even a small block costs a full histogram.
STORED_CELLS = 4_000_000

BLOCK_SCHEMA = "totals binary, labels binary, draws binary, homes binary, bins binary, codes binary"
HISTOGRAM_SCHEMA = "model int, node int, sums binary"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Booster:
    """Training configuration for one boosted model. Each tree is grown on a ``subsample`` fraction of the rows."""

    rate: float
    depth: int
    rounds: int
    min_leaf: int
    subsample: float

    def amounts(self, block: Block, number: int, totals: np.ndarray) -> np.ndarray:
        """Compute per-row gradient statistics for tree ``number``, given the earlier trees' margins in ``totals``."""
        probabilities = (1 + np.tanh(self.rate * totals / 2)) / 2
        residuals = np.rint(
            (block.labels - probabilities) * GRADIENT_QUANTIZATION_STEPS
        )
        hessians = np.maximum(
            np.rint(probabilities * (1 - probabilities) * GRADIENT_QUANTIZATION_STEPS),
            1,
        )
        counts = [np.ones(len(totals))] if self.min_leaf > 1 else []
        row_stats = np.stack(
            [
                residuals / GRADIENT_QUANTIZATION_STEPS,
                hessians / GRADIENT_QUANTIZATION_STEPS,
                *counts,
            ]
        )
        return (
            row_stats * (hash_to_uniform(block.draws, number) < self.subsample)
            if self.subsample < 1
            else row_stats
        )

    def splits(self, sums: np.ndarray, widths: np.ndarray) -> Splits:
        feature_indices = np.tile(
            np.arange(len(widths)), (sums.shape[1] // widths.sum(), 1)
        )
        # The subsample of a tiny table may be empty; treat the root as one row with zero residual in that case.
        sums[1, 0] += not sums[1, : widths[0]].any()
        return Splits.best(
            sums, feature_indices, widths, LEAF_L2_PENALTY, self.min_leaf
        )


def fit_boosted(
    training: DataFrame,
    size: int,
    candidates: Sequence[Mapping],
    max_bins: int,
    block_cells: int,
    min_leaf: int = 1,
    subsample: float = 1.0,
) -> list[TreeEnsemble]:
    """Fit one model per candidate (``learning_rate``, ``max_depth`` and ``rounds``) on all training rows.

    A candidate may override ``min_leaf`` and ``subsample``. Candidates that differ only in rounds are prefixes of one
    ensemble. ``block_cells`` is the maximum number of cells (rows * features) a task may hold; it selects the execution
    plan and does not affect the result.
    """
    configs = [
        (
            params["learning_rate"],
            params["max_depth"],
            params.get("min_leaf", min_leaf),
            params.get("subsample", subsample),
        )
        for params in candidates
    ]
    max_rounds_by_config = dict(
        sorted(zip(configs, (params["rounds"] for params in candidates)))
    )
    boosters = [
        Booster(*config[:2], rounds, *config[2:])
        for config, rounds in max_rounds_by_config.items()
    ]
    train_df = prepare_training_rows(training)
    binning = fit_binning(train_df, size, max_bins)
    if size * len(binning.widths) <= block_cells:
        replicated_df = train_df.selectExpr(
            "*", f"explode(sequence(0, {len(boosters) - 1})) AS task"
        )
        ensembles = grow_trees_in_tasks(
            replicated_df,
            len(boosters),
            binning,
            lambda task, block: _boost_block(boosters[task], block),
        )
    else:
        # Tasks stream a few blocks at a time, so more than one per core would only add launch overhead and histograms.
        num_tasks = min(
            math.ceil(size / ROWS_PER_TASK),
            training.sparkSession.sparkContext.defaultParallelism,
        )
        with defaulting_to(training.sparkSession, ARROW_BATCH_SETTINGS):
            ensembles = _boost_distributed(
                train_df.coalesce(num_tasks), boosters, binning
            )
    trees_by_config = dict(zip(max_rounds_by_config, ensembles))
    return [
        TreeEnsemble(
            binning,
            trees_by_config[config][: params["rounds"]],
            rate=params["learning_rate"],
        )
        for config, params in zip(configs, candidates)
    ]


def _build_level_histogram(
    block: Block,
    node: np.ndarray,
    row_stats: np.ndarray,
    parent_sums: np.ndarray | None,
) -> np.ndarray:
    """Build a level's histograms, indexed by statistic, node and bin. Larger siblings are derived by subtraction."""
    if parent_sums is None:
        return block.histogram(node, 1, row_stats)[:, None]
    pair_ids = np.arange(parent_sums.shape[1])
    smaller_nodes = _select_smaller_siblings(node, 2 * len(pair_ids))
    node_to_pair = np.full(2 * len(pair_ids) + 1, -1)
    node_to_pair[smaller_nodes] = pair_ids
    smaller_sums = block.histogram(
        node_to_pair[np.maximum(node, -1)], len(pair_ids), row_stats
    ).reshape(parent_sums.shape)
    return _derive_sibling_histograms(smaller_sums, smaller_nodes, parent_sums)


def _derive_sibling_histograms(
    counted: np.ndarray, nodes: np.ndarray, parent_sums: np.ndarray | None
) -> np.ndarray:
    """Complete a level by subtracting each ``counted`` child histogram from its parent's. Return the root as is."""
    if parent_sums is None:
        return counted
    sums = np.empty((len(parent_sums), 2 * len(nodes), parent_sums.shape[2]))
    sums[:, nodes], sums[:, nodes ^ 1] = counted, parent_sums - counted
    return sums


def _select_smaller_siblings(node: np.ndarray, nodes: int) -> np.ndarray:
    """Return the node with fewer rows from each sibling pair in a level, or just the root at the first level."""
    row_counts = np.bincount(node[node >= 0], minlength=nodes)
    return np.arange(0, nodes, 2) + row_counts.reshape(-1, min(nodes, 2)).argmin(axis=1)


def _boost_block(booster: Booster, block: Block) -> list[Tree]:
    widths = block.binning.widths
    row_indices = np.arange(len(block.bins))
    trees, margins = [], np.zeros(len(row_indices))
    for iteration in range(booster.rounds):
        tree = Tree.stump(len(widths))
        node_ids = np.zeros_like(row_indices)
        row_stats = booster.amounts(block, iteration, margins)
        parent_sums = None
        for _ in range(booster.depth):
            if tree.open_nodes:
                sums = _build_level_histogram(
                    block, node_ids - tree.first_open, row_stats, parent_sums
                )
                splits = booster.splits(sums.reshape(len(row_stats), -1), widths)
                tree = tree.split(splits)
                parent_sums = sums[:, splits.gain > 0]
                node_ids = tree.step(block.bins, row_indices, node_ids)
        trees.append(tree)
        margins += tree.nodes["value"][node_ids]
    return trees


def _boost_distributed(
    rows: DataFrame, boosters: Sequence[Booster], binning: Binning
) -> list[list[Tree]]:
    blocks_df = materialize(
        rows.mapInArrow(
            partial(_bin_rows, binning=binning, models=len(boosters)), BLOCK_SCHEMA
        )
    )
    sample_bins = binning.apply(
        rows.limit(PILOT_ROWS).toArrow()["features"].combine_chunks()
    )
    ensembles, last_checkpoint, num_tasks = (
        [[] for _ in boosters],
        0,
        blocks_df.rdd.getNumPartitions(),
    )
    for iteration in range(max(booster.rounds for booster in boosters)):
        if iteration == last_checkpoint + ROUNDS_PER_STORE:
            update_margins = partial(
                _update_margins,
                binning=binning,
                recent=[trees[last_checkpoint:] for trees in ensembles],
            )
            blocks_df, last_checkpoint = (
                materialize(blocks_df.mapInArrow(update_margins, BLOCK_SCHEMA)),
                iteration,
            )
        if iteration and iteration % ROUNDS_PER_RELEASE == 0:
            release_unused_storage(rows.sparkSession)
        recent_trees = [trees[last_checkpoint:] for trees in ensembles]
        build_histograms = partial(
            _build_partition_histograms,
            binning=binning,
            boosters=boosters,
            recent=recent_trees,
            number=iteration,
        )
        trees = {
            model: Tree.stump(len(binning.widths))
            for model, booster in enumerate(boosters)
            if iteration < booster.rounds
        }
        active_trees, parent_sums, depth = trees, {}, 0
        while active_trees := {
            i: trees[i]
            for i in active_trees
            if trees[i].open_nodes and depth < boosters[i].depth
        }:
            smaller_nodes = {
                model: _select_smaller_siblings(
                    tree.descend(sample_bins) - tree.first_open, tree.open_nodes
                )
                for model, tree in active_trees.items()
            }
            histograms_df = blocks_df.mapInArrow(
                partial(build_histograms, growing=active_trees, counted=smaller_nodes),
                HISTOGRAM_SCHEMA,
            )
            for model, smaller_sums in _collect_histograms(
                histograms_df, num_tasks, smaller_nodes, binning.widths.sum()
            ).items():
                sums = _derive_sibling_histograms(
                    smaller_sums, smaller_nodes[model], parent_sums.get(model)
                )
                splits = boosters[model].splits(
                    sums.reshape(len(sums), -1), binning.widths
                )
                trees[model], parent_sums[model] = (
                    trees[model].split(splits),
                    sums[:, splits.gain > 0],
                )
            depth += 1
        for model, tree in trees.items():
            ensembles[model].append(tree)
    return ensembles


def _collect_histograms(
    histograms_df: DataFrame,
    num_tasks: int,
    counted: Mapping[int, np.ndarray],
    total_bins: int,
) -> dict[int, np.ndarray]:
    """Collect each model's histograms, summed across tasks and indexed by statistic, ``counted`` node and bin."""
    if (
        num_tasks * sum(map(len, counted.values())) * total_bins * COLUMN_BYTES
        > COLLECTED_BYTES
    ):
        histograms_df = histograms_df.repartition("model", "node").mapInArrow(
            _merge_histogram_batches, HISTOGRAM_SCHEMA
        )
    sums = _sum_histograms(histograms_df.toArrow().to_batches())
    return {
        model: np.stack(
            [sums[model, node].reshape(-1, total_bins) for node in nodes], axis=1
        )
        for model, nodes in counted.items()
    }


def _serialize_block(block: Block, totals: np.ndarray) -> pa.RecordBatch:
    """Serialize a block and its per-model row margins (``totals``) into a single-row record batch."""
    arrays = {
        "totals": totals,
        "labels": block.labels.astype(np.uint8),
        "draws": block.draws,
    }
    arrays |= {
        "homes": block.bundles.homes,
        "bins": block.bundles.bins,
        "codes": block.bundles.codes,
    }
    return pa.record_batch(
        {name: [values.tobytes()] for name, values in arrays.items()}
    )


def _unpacked(batches: Batches, binning: Binning) -> Iterator[tuple[Block, np.ndarray]]:
    dtypes = (np.float64, np.uint8, np.int64, np.int64, binning.dtype, binning.dtype)
    for batch in batches:
        for row in zip(*batch.columns):
            margins, labels, row_hashes, bundle_ids, bins, codes = map(
                np.frombuffer, (cell.as_buffer() for cell in row), dtypes
            )
            bundles = Bundles(
                binning.widths,
                bundle_ids,
                bins.reshape(len(bundle_ids), -1),
                codes.reshape(-1, len(labels)),
            )
            yield Block(binning, None, labels, row_hashes, bundles), margins.reshape(
                -1, len(labels)
            )


def _bin_rows(batches: Batches, binning: Binning, models: int) -> Batches:
    def take_block_batches(first_batch: pa.RecordBatch) -> Batches:
        num_cells = 0
        for batch in chain([first_batch], batches):
            yield batch
            if (
                num_cells := num_cells + len(batch) * len(binning.widths)
            ) >= STORED_CELLS:
                return

    for first_batch in batches:
        block = Block.of(take_block_batches(first_batch), binning)
        yield _serialize_block(block, np.zeros((models, len(block.labels))))


def _add_tree_predictions(
    totals: np.ndarray, trees: Sequence[Tree], block: Block
) -> np.ndarray:
    return sum(
        (
            tree.nodes["value"].astype(np.float64).take(block.bundles.descend(tree))
            for tree in trees
        ),
        totals,
    )


def _update_margins(
    batches: Batches, binning: Binning, recent: Sequence[Sequence[Tree]]
) -> Batches:
    """Add the predictions of the ``recent`` trees to each row's margins."""
    for block, margins in _unpacked(batches, binning):
        yield _serialize_block(
            block,
            np.stack(
                [
                    _add_tree_predictions(model_margins, trees, block)
                    for model_margins, trees in zip(margins, recent)
                ]
            ),
        )


def _build_partition_histograms(
    batches: Batches,
    binning: Binning,
    boosters: Sequence[Booster],
    recent: Sequence[Sequence[Tree]],
    growing: Mapping[int, Tree],
    counted: Mapping[int, np.ndarray],
    number: int,
) -> Batches:
    """Yield one partition's histograms for the ``counted`` nodes of each tree in ``growing``.

    Rows in other nodes cost only a tree traversal.
    """
    sums = {}
    for block, margins in _unpacked(batches, binning):
        for model, tree in growing.items():
            node_to_histogram = np.full(len(tree.nodes), -1)
            node_to_histogram[tree.first_open + counted[model]] = np.arange(
                len(counted[model])
            )
            histogram_ids = node_to_histogram.take(block.bundles.descend(tree))
            row_indices = np.flatnonzero(histogram_ids >= 0)
            subset = block.only(row_indices)
            row_stats = boosters[model].amounts(
                subset,
                number,
                _add_tree_predictions(
                    margins[model].take(row_indices), recent[model], subset
                ),
            )
            sums[model] = sums.get(model, 0) + subset.histogram(
                histogram_ids.take(row_indices), len(counted[model]), row_stats
            )
    for model, model_sums in sums.items():
        nodes = counted[model].astype(np.int32)
        buffers = [
            histogram.tobytes() for histogram in np.hsplit(model_sums, len(nodes))
        ]
        yield pa.record_batch(
            {"model": np.full_like(nodes, model), "node": nodes, "sums": buffers}
        )


def _sum_histograms(
    batches: Iterable[pa.RecordBatch],
) -> dict[tuple[int, int], np.ndarray]:
    """Incrementally sum partial histograms by model and node."""
    sums = {}
    for batch in batches:
        for model, node, buffer in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            sums[model, node] = sums.get((model, node), 0) + np.frombuffer(buffer)
    return sums


def _merge_histogram_batches(batches: Batches) -> Batches:
    for (model, node), histogram in _sum_histograms(batches).items():
        yield pa.record_batch(
            {
                "model": np.int32([model]),
                "node": np.int32([node]),
                "sums": [histogram.tobytes()],
            }
        )

"""Spark ML stage for a fitted random forest or boosted model, plus training helpers shared by both learners."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from dosetrail.ml.stage import FittedStage
from dosetrail.ml.trees.binning import Binning, Block, to_matrix
from dosetrail.ml.trees.tree import Tree

MAX_BINNING_ROWS = 20_000
MAX_BINNING_CELLS = 10_000_000

TREE_SCHEMA = "task int, number int, nodes binary, gains array<double>"


@dataclass(eq=False)
class TreeEnsemble(FittedStage):
    """Fitted tree ensemble that adds the ``probability`` of class 1.

    The probability is the mean of the tree predictions or, if the learning ``rate`` is set, the sigmoid of their
    scaled sum. Traversal stops at ``max_depth``, so a deep forest can be reused as a shallower one.
    """

    binning: Binning
    trees: Sequence[Tree]
    max_depth: int | None = None
    rate: float | None = None

    @property
    def importances(self) -> np.ndarray:
        """Feature importances: each slot's share of the total impurity reduction."""
        gains = sum(tree.gains for tree in self.trees)
        return gains / (gains.sum() or 1)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("probability", probabilities([self])[0])

    def state(self) -> dict:
        trees_df = SparkSession.active().createDataFrame(
            pa.Table.from_batches([_serialize_trees(0, self.trees)])
        )
        return super().state() | {
            "binning": [self.binning.cuts, self.binning.usual],
            "trees": trees_df,
        }

    @classmethod
    def from_state(cls, state: dict) -> "TreeEnsemble":
        (trees,) = _collect_trees(state["trees"])
        return cls(**state | {"binning": Binning(*state["binning"]), "trees": trees})


def probabilities(models: Sequence[TreeEnsemble]) -> Column:
    """Score ``features`` and return an array with one probability per model. All models must come from the same fit."""
    binning = models[0].binning
    specs = [(model.trees, model.max_depth, model.rate) for model in models]

    def predict(features: pa.Array) -> pa.Array:
        bins = binning.apply(features)
        columns = []
        prefix_sums = {}
        by_slot = bins.T.copy()

        def predict_tree(tree: Tree, depth: int | None) -> np.ndarray:
            if depth is None and tree.is_small:
                return (
                    tree.nodes["value"]
                    .astype(np.float64)
                    .take(tree.descend_columns(by_slot.__getitem__, len(bins)))
                )
            return tree.predict(bins, depth)

        for trees, depth, rate in specs:
            # Reuse an earlier model's sum when its trees are a prefix of this model's trees.
            num_summed, total = prefix_sums.get((id(trees[0]), depth), (0, 0))
            num_summed, total = (
                (num_summed, total) if num_summed <= len(trees) else (0, 0)
            )
            total = sum(
                (predict_tree(tree, depth) for tree in trees[num_summed:]), total
            )
            prefix_sums[id(trees[0]), depth] = len(trees), total
            columns.append(
                total / len(trees)
                if rate is None
                else (1 + np.tanh(rate * total / 2)) / 2
            )
        return pa.ListArray.from_arrays(
            len(specs) * np.arange(len(bins) + 1), np.stack(columns, axis=1).ravel()
        )

    return arrow_udf(predict, "array<double>")(vector_to_array("features"))


def prepare_training_rows(train_df: DataFrame) -> DataFrame:
    return train_df.select(
        "label", "draw", vector_to_array("features").alias("features")
    )


def fit_binning(df: DataFrame, num_rows: int, max_bins: int) -> Binning:
    """Fit bin boundaries on a deterministic sample of bounded size."""
    sample_size = max(
        min(MAX_BINNING_ROWS, MAX_BINNING_CELLS // len(df.first().features)), 1
    )
    sample = (
        df.filter(f"pmod(draw, {num_rows}) < {sample_size}")
        .orderBy("draw")
        .limit(2 * sample_size)
        .toArrow()
    )
    return Binning.of(to_matrix(sample["features"].combine_chunks()), max_bins)


def grow_trees_in_tasks(
    df: DataFrame,
    num_tasks: int,
    binning: Binning,
    grow_trees: Callable[[int, Block], list[Tree]],
) -> list[list[Tree]]:
    """Grow trees on the bounded block of rows assigned to each ``task``, and return them grouped by task."""

    def run_task(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        task_id = key[0].as_py()
        yield _serialize_trees(task_id, grow_trees(task_id, Block.of(batches, binning)))

    return _collect_trees(
        df.repartitionById(num_tasks, "task")
        .groupBy("task")
        .applyInArrow(run_task, TREE_SCHEMA)
    )


def _serialize_trees(task_id: int, trees: Sequence[Tree]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "task": np.full(len(trees), task_id, np.int32),
            "number": np.arange(len(trees), dtype=np.int32),
            "nodes": [tree.nodes.tobytes() for tree in trees],
            "gains": [tree.gains for tree in trees],
        }
    )


def _collect_trees(trees_df: DataFrame) -> list[list[Tree]]:
    by_task = {}
    for row in (
        trees_df.toArrow()
        .sort_by([("task", "ascending"), ("number", "ascending")])
        .to_pylist()
    ):
        by_task.setdefault(row["task"], []).append(
            Tree(np.frombuffer(row["nodes"], Tree.NODE), np.array(row["gains"]))
        )
    return list(by_task.values())

"""Deterministic random ordering, train/test splits and stratified folds for tables with a unique key.

Results depend only on the keys and the seed, never on the order or partitioning of the input. Split and fold
boundaries are computed from the key column and applied as a comparison, which avoids shuffling the full rows.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from dosetrail.functions.sql import quoted, with_expressions
from dosetrail.operators.features import filter_labelled
from dosetrail.operators.ranking import RankedValues, add_running_total
from dosetrail.schema import TARGET
from dosetrail.workspace import get_shuffle_partitions

SEED = 42
TRAIN_RATIO = 0.8
FOLDS = 5


def shuffle_sort_key(key: str, seed: int = SEED) -> str:
    """Return SQL for a seeded hash that defines the shuffled order. Distinct integer keys never collide."""
    return f"xxhash64({seed}L, {quoted(key)})"


def add_shuffle_position(df: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Add ``position``, the 1-based row number in the shuffled order."""
    sort_key = shuffle_sort_key(key, seed)
    bits = (64 * get_shuffle_partitions(df.sparkSession)).bit_length()
    return add_running_total(
        df,
        "position",
        f"{sort_key}, {quoted(key)}",
        f"shiftright({sort_key}, {64 - bits})",
    )


@dataclass(frozen=True)
class TrainTestSplit:
    """A DataFrame with a ``side`` column of 'train' or 'test', and the row count of each split."""

    rows: DataFrame
    train_rows: int
    test_rows: int

    def side(self, name: str) -> DataFrame:
        return self.rows.filter(self.rows.side == name).drop("side")


def split_train_test(
    df: DataFrame, key: str, ratio: float = TRAIN_RATIO, seed: int = SEED
) -> TrainTestSplit:
    """Assign exactly the first floor(ratio * n) rows in shuffled order to the training set.

    The split is row-level and not stratified, so one patient's days can appear in both sets.
    """
    if not 0 <= ratio <= 1:
        raise ValueError(f"The training ratio must lie between 0 and 1, not {ratio}")
    sort_key = shuffle_sort_key(key, seed)
    ranked = RankedValues(
        df.selectExpr("'all' AS group", f"{sort_key} AS value", "1L AS weight")
    )
    total_count = ranked.counts.get("all", 0)
    train_count = math.floor(Fraction(str(ratio)) * total_count)
    train_condition = "false"
    if train_count:
        (cutoff,) = ranked.at([("all", train_count - 1)]).values()
        train_condition = f"{sort_key} <= {cutoff}L"
    split_df = with_expressions(df, {"side": f"IF({train_condition}, 'train', 'test')"})
    return TrainTestSplit(split_df, train_count, total_count - train_count)


def assign_folds(
    df: DataFrame, key: str, target: str = TARGET, num_folds: int = FOLDS
) -> DataFrame:
    """Return the labelled rows with a 0-based ``fold``. Fold sizes differ by at most one, overall and per class.

    Rows are not shuffled: each class is split into contiguous folds in order of the integer ``key``.
    """
    if num_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {num_folds}")
    labelled_df = filter_labelled(df, target)
    label = quoted(target)
    sort_key = quoted(key)
    ranked = RankedValues(
        labelled_df.selectExpr(
            f"{label} AS group", f"bigint({sort_key}) AS value", "1L AS weight"
        )
    )
    class_sizes = {
        class_id: ranked.counts[class_id]
        for class_id in sorted(ranked.counts, key=ranked.minimum)
    }
    bounds = _compute_fold_boundaries(class_sizes, num_folds)
    cutoffs = ranked.at(bounds)
    indicators = [
        f"int({label} = {class_id} AND {sort_key} >= {cutoffs[class_id, rank]}L)"
        for class_id, rank in bounds
    ]
    return with_expressions(labelled_df, {"fold": " + ".join(["0", *indicators])})


def _compute_fold_boundaries(
    class_sizes: dict[int, int], num_folds: int
) -> list[tuple[int, int]]:
    """Return ``(class, rank within the class)`` for each boundary at which the fold index increments.

    With the classes concatenated, a class contributes one row to fold i for each of its positions equal to i modulo
    ``num_folds``. This carries each class's remainder over to the next, keeping fold sizes balanced.
    """
    bounds, offset = [], 0
    for class_id, size in class_sizes.items():
        fold_sizes = [
            len(range((fold - offset) % num_folds, size, num_folds))
            for fold in range(num_folds)
        ]
        bounds += [(class_id, rank) for rank in accumulate(fold_sizes) if rank < size]
        offset += size
    return bounds

"""The five model families, their learners and their default hyperparameter grids.

The three boosted families are presets of one gradient-boosting learner.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import product

from pyspark.ml import Model
from pyspark.sql import DataFrame

from dosetrail.ml.logistic import fit_logistic
from dosetrail.ml.trees.boosting import fit_boosted
from dosetrail.ml.trees.forest import fit_forests

Grid = Mapping[str, Sequence]


@dataclass(frozen=True)
class TreeLimits:
    """Memory limits for the tree learners.

    Each feature is discretized into at most ``max_bins`` bins. With more than ``forest_rows`` labelled rows, each tree
    in a forest is trained on its own deterministic sample of about that size. Boosting always uses all rows, with at
    most ``block_cells`` values per task; this affects the execution plan but not the result.
    """

    max_bins: int = 256
    forest_rows: int = 100_000
    block_cells: int = 20_000_000


def logistic_regression(
    training: DataFrame, size: int, candidates: Sequence[Mapping], _: TreeLimits
) -> list[Model]:
    """Fit logistic regression, minimizing ``0.5 * ||w||^2 + c * sum(log loss)``. The intercept is not regularized."""
    return fit_logistic(training, size, [candidate["c"] for candidate in candidates])


def random_forest(
    training: DataFrame, size: int, candidates: Sequence[Mapping], limits: TreeLimits
) -> list[Model]:
    """Fit random forests on bootstrap samples, considering sqrt(number of features) features at each split."""
    return fit_forests(training, size, candidates, limits.max_bins, limits.forest_rows)


def boosted_trees(
    training: DataFrame,
    size: int,
    candidates: Sequence[Mapping],
    limits: TreeLimits,
    **preset,
) -> list[Model]:
    """Fit gradient-boosted trees with log loss."""
    return fit_boosted(
        training, size, candidates, limits.max_bins, limits.block_cells, **preset
    )


@dataclass(frozen=True)
class ModelFamily:
    """A learner with its default search grid and default (``untuned``) hyperparameters.

    If ``shares_work`` is set, candidates are submodels of a few shared models and count as one fit.
    ``parallel_fits`` caps concurrent fits to limit how many large models are in memory. Families with a ``preset``
    are configurations of the boosting learner, which can fit all of them in the same passes over the data.
    """

    name: str
    learner: Callable[[DataFrame, int, Sequence[Mapping], TreeLimits], list[Model]]
    grid: Grid
    untuned: Mapping
    shares_work: bool = True
    parallel_fits: int = 16
    preset: Mapping = field(default_factory=dict)

    @property
    def group(self) -> str:
        """The grouping key shared by families that can be fitted in a single learner run."""
        return "boosting" if self.preset else self.name

    def candidates(self, grid: Grid | None = None) -> dict[int, dict]:
        """Expand a grid into parameter combinations, numbered from 1 with the last parameter varying fastest."""
        grid = self.grid if grid is None else grid
        if set(grid) != set(self.grid) or not all(grid.values()):
            raise ValueError(
                f"A grid for {self.name} must list values for exactly: {', '.join(self.grid)}"
            )
        return {
            candidate_id: dict(zip(grid, values))
            for candidate_id, values in enumerate(product(*grid.values()), 1)
        }


# Hyperparameter grids for the tree-based families.
FOREST_GRID = {"max_depth": (None, 10, 20), "trees": (50, 100, 200)}
LEARNING_RATE_GRID = {"learning_rate": (0.01, 0.1, 0.3)}
DEPTH_GRID = {"max_depth": (3, 5, 7)}
ROUNDS_GRID = {"rounds": (50, 100, 200)}

DEFAULT_BOOSTING_PARAMS = {"learning_rate": 0.1, "max_depth": 3, "rounds": 50}


def _make_boosted_family(
    name: str, grid: Grid, min_leaf: int = 1, subsample: float = 1.0
) -> ModelFamily:
    preset = {"min_leaf": min_leaf, "subsample": subsample}
    return ModelFamily(
        name,
        partial(boosted_trees, **preset),
        grid,
        DEFAULT_BOOSTING_PARAMS,
        preset=preset,
    )


FAMILIES = (
    ModelFamily(
        "logistic_regression",
        logistic_regression,
        {"c": (0.1, 1.0, 10.0)},
        {"c": 1.0},
        shares_work=False,
    ),
    ModelFamily(
        "random_forest",
        random_forest,
        FOREST_GRID,
        {"max_depth": 10, "trees": 100},
        parallel_fits=2,
    ),
    _make_boosted_family(
        "boosted_plain", LEARNING_RATE_GRID | DEPTH_GRID | ROUNDS_GRID
    ),
    _make_boosted_family(
        "boosted_min_leaf", LEARNING_RATE_GRID | DEPTH_GRID | ROUNDS_GRID, min_leaf=20
    ),
    _make_boosted_family(
        "boosted_subsampled",
        DEPTH_GRID | ROUNDS_GRID | LEARNING_RATE_GRID,
        subsample=0.8,
    ),
)
FAMILY_NAMES = tuple(family.name for family in FAMILIES)

PARAMETER_TYPES = {
    "c": "double",
    "learning_rate": "double",
    "max_depth": "int",
    "trees": "int",
    "rounds": "int",
}


def get_family(name: str) -> ModelFamily:
    if name not in FAMILY_NAMES:
        raise ValueError(
            f"Unknown model family {name!r}; choose one of: {', '.join(FAMILY_NAMES)}"
        )
    return FAMILIES[FAMILY_NAMES.index(name)]

"""Pipeline stages for imputing missing values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dosetrail.functions.sql import literal, quoted, with_expressions
from dosetrail.ml.stage import FittedStage, Stage
from dosetrail.operators.neighbors.index import NEIGHBORS, DonorIndex
from dosetrail.operators.neighbors.tasks import RegionMap
from dosetrail.operators.profiling import melt
from dosetrail.schema import MISSING_CATEGORY


@dataclass(eq=False)
class ConstantImputer(FittedStage):
    """Replaces nulls with a per-column constant, preserving each column's data type."""

    values: dict[str, str | float]

    @classmethod
    def for_categories(cls, columns: Sequence[str]) -> "ConstantImputer":
        """Create an imputer that treats missing values as a separate category."""
        return cls(dict.fromkeys(columns, MISSING_CATEGORY))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        dtypes = dict(dataset.dtypes)
        fill_exprs = {
            name: f"coalesce({quoted(name)}, CAST({literal(value)} AS {dtypes[name]}))"
            for name, value in self.values.items()
        }
        return with_expressions(dataset, fill_exprs)


@dataclass(eq=False)
class ModeImputer(Stage):
    """Learns the mode of each numeric column, breaking ties by smallest value. All-null columns stay null."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> ConstantImputer:
        counts_df = (
            melt(dataset, self.columns, "double")
            .dropna()
            .groupBy("feature", "value")
            .count()
        )
        modes_df = counts_df.groupBy("feature").agg(
            expr("min_by(value, (-count, value))")
        )
        return ConstantImputer(dict(modes_df.collect()))


@dataclass(eq=False)
class NeighborImputerModel(FittedStage):
    """Imputes numeric columns from the nearest training rows.

    Saving the model persists those rows' numeric values, which are patient data.
    """

    index: DonorIndex
    probes: int | None

    @property
    def columns(self) -> tuple[str, ...]:
        """The imputed columns: those with at least one non-null training value."""
        return tuple(self.index.means)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.index.fill_rows(dataset, self.probes)

    def state(self) -> dict:
        return vars(self.index) | {
            "regions": self.index.regions.to_dict(),
            "probes": self.probes,
        }

    @classmethod
    def from_state(cls, state: dict) -> "NeighborImputerModel":
        probes = state.pop("probes")
        return cls(
            DonorIndex(**state | {"regions": RegionMap.from_dict(state["regions"])}),
            probes,
        )


@dataclass(eq=False)
class NeighborImputer(Stage):
    """Fits a k-NN imputer that fills each null with the mean of the nearest training rows where it is present."""

    columns: Sequence[str]
    key: str = "row_id"
    neighbors: int = NEIGHBORS
    probes: int | None = None

    def _fit(self, dataset: DataFrame) -> NeighborImputerModel:
        return NeighborImputerModel(
            DonorIndex.build(dataset, self.columns, self.key, self.neighbors),
            self.probes,
        )

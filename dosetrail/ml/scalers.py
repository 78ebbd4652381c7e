"""Pipeline stages that centre and scale numeric columns.

Spark ML's built-in scalers give different results: they estimate quartiles without interpolation, use the sample
variance (n - 1), and map features with zero spread to zero.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetrail.functions.sql import literal, sql_literals, quoted, with_expressions
from dosetrail.ml.stage import FittedStage, Stage
from dosetrail.operators.profiling import QUARTILES, create_feature_names_df, melt
from dosetrail.operators.ranking import RankedValues

# Scaled values below this magnitude are treated as floating-point noise and set to 0.
NOISE_TOLERANCE = 1e-9

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


@dataclass(eq=False)
class ScalerModel(FittedStage):
    """Scales each column to (value - center) / spread, treating a spread of 0 as 1. Nulls are preserved.

    A column that was all null in training has neither statistic and becomes entirely null.
    """

    centers: dict[str, float | None]
    spreads: dict[str, float | None]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        dtypes = dict(dataset.dtypes)

        def build_scale_expr(name: str) -> str:
            center = self.centers[name]
            spread = self.spreads[name] or 1.0
            expr = f"({quoted(name)} - {literal(center)}) / {literal(spread)}"
            # Skip the noise check where it cannot apply, to keep the generated code small enough to compile.
            if center is None or (
                dtypes[name] == "int"
                and _min_integer_distance(center) / spread > NOISE_TOLERANCE
            ):
                return expr
            return f"IF(abs({expr}) < {literal(NOISE_TOLERANCE)}, 0D, {expr})"

        return with_expressions(
            dataset, {name: build_scale_expr(name) for name in self.centers}
        )


def _min_integer_distance(number: float) -> float:
    """Return the smallest nonzero distance from ``number`` to an integer."""
    return abs(number - round(number)) or 1.0


@dataclass(eq=False)
class StandardScaler(Stage):
    """Learns each column's mean and population standard deviation."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> ScalerModel:
        agg_exprs = [
            f"array(avg({name}), stddev_pop({name}))"
            for name in map(quoted, self.columns)
        ]
        stats = dict(
            zip(self.columns, dataset.selectExpr(*agg_exprs, "count(*)").collect()[0])
        )
        return ScalerModel(
            {name: mean for name, (mean, _) in stats.items()},
            {name: stddev for name, (_, stddev) in stats.items()},
        )


@dataclass(eq=False)
class RobustScaler(Stage):
    """Learns each column's median and interquartile range, either exactly or from a single-pass quantile sketch."""

    columns: Sequence[str]
    exact: bool = True

    def _fit(self, dataset: DataFrame) -> ScalerModel:
        if self.exact:
            # Key values by column index, which is much cheaper than a name in the aggregations and joins that follow.
            cast_exprs = ", ".join(f"double({quoted(name)})" for name in self.columns)
            explode_expr = f"posexplode(CAST(array({cast_exprs}) AS array<double>)) AS (group, value)"
            quartiles_by_index = RankedValues(
                dataset.selectExpr(explode_expr, "1L AS weight")
            ).quantiles(QUARTILES)
            quartiles = {
                self.columns[index]: values
                for index, values in quartiles_by_index.items()
            }
        else:
            estimates = (
                estimate_quartiles(dataset, self.columns).filter("n > 0").collect()
            )
            quartiles = {row.feature: (row.q1, row.median, row.q3) for row in estimates}
        null_defaults = dict.fromkeys(self.columns)
        return ScalerModel(
            null_defaults
            | {name: median for name, (_, median, _) in quartiles.items()},
            null_defaults | {name: q3 - q1 for name, (q1, _, q3) in quartiles.items()},
        )


def estimate_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count, approximate quartiles and spread (the IQR, or 1 if that is 0)."""
    quartiles_df = (
        melt(df, columns, "double")
        .groupBy("feature")
        .agg(
            F.expr("count(value) AS n"),
            F.expr(
                f"percentile_approx(value, array({sql_literals(QUARTILES)}), {QUANTILE_ACCURACY}) AS q"
            ),
        )
    )
    return (
        create_feature_names_df(df.sparkSession, columns)
        .join(quartiles_df, "feature", "left")
        .selectExpr(
            "feature",
            "coalesce(n, 0L) AS n",
            "q[0] AS q1",
            "q[1] AS median",
            "q[2] AS q3",
        )
        .selectExpr("*", "IF(q3 = q1, 1D, q3 - q1) AS spread")
    )

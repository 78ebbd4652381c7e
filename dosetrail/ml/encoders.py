"""Pipeline stages for one-hot encoding and feature vector assembly."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr, unwrap_udt

from dosetrail.functions.sql import sql_literals, map_lookup, quoted
from dosetrail.ml.stage import FittedStage, Stage
from dosetrail.operators.lookup import (
    INLINE_LIMIT,
    LookupEntries,
    collect_if_small,
    apply_lookup,
)
from dosetrail.operators.profiling import melt
from dosetrail.operators.ranking import add_running_total
from dosetrail.workspace import materialize, create_inline_table

# Label used for the null category in feature names.
NULL_CATEGORY_NAME = "nan"


@dataclass(eq=False)
class CategoryEncoderModel(FittedStage):
    """Replaces each category with its one-hot index, or with null if it encodes to all zeros."""

    widths: dict[str, int]
    places: LookupEntries

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return apply_lookup(
            dataset, self.places, {name: name for name in self.widths}, "int"
        )

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """Return each encoded ``feature`` and ``category``, with its one-hot index as ``value``."""
        if isinstance(self.places, DataFrame):
            return self.places
        return create_inline_table(
            spark, self.places, "feature string, category string, value int"
        )

    def hot_indices(self, df: DataFrame, key: str) -> DataFrame:
        """Return the one-hot vector width and active index for each row and feature."""
        indices = melt(self.transform(df), list(self.widths), "int", [key])
        return indices.selectExpr(
            key,
            "feature",
            f"{map_lookup('feature', self.widths)} AS width",
            "value AS hot_index",
        )


@dataclass(eq=False)
class CategoryEncoder(Stage):
    """Assigns a one-hot index to each training category, in code-point order with nulls last.

    With ``drop_if_binary``, a feature that has exactly two categories keeps only the second. Vocabularies with
    more than ``inline_limit`` categories in total are indexed in Spark and kept as a DataFrame.
    """

    columns: Sequence[str]
    drop_if_binary: bool = False
    inline_limit: int = INLINE_LIMIT

    def _fit(self, dataset: DataFrame) -> CategoryEncoderModel:
        distinct_df = (
            melt(dataset, self.columns, "string").toDF("feature", "category").distinct()
        )
        categories = collect_if_small(distinct_df, self.inline_limit)
        assign_indices = (
            self._number_table
            if isinstance(categories, DataFrame)
            else self._number_list
        )
        sizes, indices = assign_indices(categories)
        return CategoryEncoderModel(
            {name: sizes[name] - self._dropped(sizes[name]) for name in self.columns},
            indices,
        )

    def _dropped(self, cardinality: int) -> int:
        return int(self.drop_if_binary and cardinality == 2)

    def _number_list(self, categories: list[list]) -> tuple[Counter, list[list]]:
        indices = []
        for name in self.columns:
            values = [category for feature, category in categories if feature == name]
            values.sort(key=lambda category: (category is None, category))
            indices += [
                [name, value, index]
                for index, value in enumerate(values[self._dropped(len(values)) :])
            ]
        return Counter(feature for feature, _ in categories), indices

    def _number_table(self, categories: DataFrame) -> tuple[Counter, DataFrame]:
        partitioned = categories.repartitionByRange(
            "feature", asc_nulls_last("category")
        )
        with_partition_id = materialize(
            partitioned.selectExpr("*", "spark_partition_id() AS part")
        )
        sizes = Counter(dict(with_partition_id.groupBy("feature").count().collect()))
        num_dropped = map_lookup(
            "feature", {name: self._dropped(size) for name, size in sizes.items()}
        )
        ranked = add_running_total(
            with_partition_id, "rank", "category NULLS LAST", "part", by=["feature"]
        )
        indices = ranked.selectExpr(
            "feature", "category", f"int(rank - 1 - {num_dropped}) AS value"
        )
        return sizes, materialize(indices.filter("value >= 0"))


@dataclass(eq=False)
class MatrixAssembler(FittedStage):
    """Assembles the ``features`` vector from numeric, one-hot, binary and remainder columns, in that order.

    Missing numeric values become NaN.
    """

    numeric: Sequence[str]
    widths: dict[str, int]
    binary: Sequence[str]
    remainder: Sequence[str] = ()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        widths = {name: width for name, width in self.widths.items() if width}
        index_cols = [f"_{name}_place" for name in widths]
        one_hot_cols = [f"_{name}_hot" for name in widths]
        if widths:
            # Map nulls to an extra last index, which the encoder drops. The metadata lets it fit without a scan.
            index_exprs = [
                expr(f"coalesce({quoted(name)}, {width})").alias(
                    index_col,
                    metadata={"ml_attr": {"type": "nominal", "num_vals": width + 1}},
                )
                for index_col, (name, width) in zip(index_cols, widths.items())
            ]
            dataset = dataset.select("*", *index_exprs)
            dataset = (
                OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
                .fit(dataset)
                .transform(dataset)
            )
        input_cols = [*self.numeric, *one_hot_cols, *self.binary, *self.remainder]
        assembler = VectorAssembler(
            inputCols=input_cols, outputCol="features", handleInvalid="keep"
        )
        return assembler.transform(dataset).drop(*index_cols, *one_hot_cols)

    def catalog(self, vocabulary: DataFrame) -> DataFrame:
        """Return every vector ``slot`` with its ``feature`` name, ``source_column`` and ``role``."""
        *offsets, binary_start = accumulate(
            self.widths.values(), initial=len(self.numeric)
        )
        scalar_slots = [
            (slot, f"num__{name}", name, "numeric")
            for slot, name in enumerate(self.numeric)
        ]
        scalar_slots += [
            (slot, f"binary__{name}", name, "binary")
            for slot, name in enumerate(self.binary, binary_start)
        ]
        remainder_slots = enumerate(self.remainder, binary_start + len(self.binary))
        scalar_slots += [
            (slot, f"remainder__{name}", name, "remainder")
            for slot, name in remainder_slots
        ]
        one_hot_slots = vocabulary.selectExpr(
            f"{map_lookup('feature', dict(zip(self.widths, offsets)))} + value",
            f"concat('cat__', feature, '_', coalesce(category, '{NULL_CATEGORY_NAME}'))",
            "feature",
            "'categorical'",
        )
        schema = "slot int, feature string, source_column string, role string"
        return create_inline_table(vocabulary.sparkSession, scalar_slots, schema).union(
            one_hot_slots
        )

    def cells(self, features_df: DataFrame, key: str) -> DataFrame:
        """Explode vectors into ``key``, ``slot`` and ``value`` rows, omitting one-hot zeros. NaN becomes null."""
        binary_start = len(self.numeric) + sum(self.widths.values())
        scalar_slots = [
            *range(len(self.numeric)),
            *range(binary_start, binary_start + len(self.binary) + len(self.remainder)),
        ]
        # A sparse vector stores only its nonzero values, so the cost here is independent of its width.
        unpacked = features_df.select(
            key, unwrap_udt("features").alias("vector")
        ).selectExpr(
            key,
            "vector.values",
            "coalesce(vector.indices, sequence(0, size(vector.values) - 1)) AS indices",
        )
        slots_sql = f"array_union(array({sql_literals(scalar_slots)}), filter(indices, (slot, at) -> values[at] != 0))"
        value_sql = "nanvl(coalesce(get(values, int(array_position(indices, slot)) - 1), 0D), NULL)"
        # Spark skips codegen for operators that contain a lambda, so compute the slots in a separate projection.
        exploded = unpacked.selectExpr("*", f"{slots_sql} AS slots").selectExpr(
            "*", "explode_outer(slots) AS slot"
        )
        return exploded.filter("slot IS NOT NULL").selectExpr(
            key, "slot", f"{value_sql} AS value"
        )

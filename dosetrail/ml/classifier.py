"""A trained classifier bundled with its fitted preprocessing pipeline."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Model, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, posexplode

from dosetrail.functions.labels import flag
from dosetrail.functions.sql import quoted, with_expressions
from dosetrail.ml.families import ModelFamily, TreeLimits
from dosetrail.ml.imputers import NeighborImputerModel
from dosetrail.ml.preprocessing import Preprocessor, build_slot_catalog
from dosetrail.ml.trees.ensemble import TreeEnsemble, probabilities
from dosetrail.operators.features import filter_labelled
from dosetrail.operators.splits import shuffle_sort_key
from dosetrail.schema import TARGET
from dosetrail.sources.folders import Location
from dosetrail.workspace import materialize, create_inline_table

TOP_FEATURES = 10

# Training makes hundreds of passes, so each task must be large enough to amortize its scheduling overhead.
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 500_000
TARGET_TASK_COUNT = 64

# Declare two classes up front so that learners do not scan the labels to infer the count.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

_PREDICTION = {"prediction": flag("probability > 0.5")}
_PUBLISHED = "_PUBLISHED"


def apply_model(model: Model, features_df: DataFrame) -> DataFrame:
    """Replace ``features`` with the positive-class ``probability`` and a ``prediction`` of 1 where it exceeds 0.5."""
    scored = model.transform(features_df)
    if not isinstance(model, TreeEnsemble):
        scored = scored.withColumn("probability", vector_to_array("probability")[1])
    return with_expressions(scored.drop("features", "rawPrediction"), _PREDICTION)


def apply_models(models: Sequence[Model], features_df: DataFrame) -> DataFrame:
    """Score rows like ``apply_model`` for several models from one fit, returning one row per input row and model.

    ``place`` is the model's index in ``models``. Tree ensembles are scored in a single pass.
    """
    if len(models) == 1 or not isinstance(models[0], TreeEnsemble):
        scored_dfs = [
            apply_model(model, features_df).withColumn("place", lit(i))
            for i, model in enumerate(models)
        ]
        return reduce(DataFrame.union, scored_dfs)
    scored = features_df.select(
        "*", posexplode(probabilities(models)).alias("place", "probability")
    )
    return with_expressions(scored.drop("features"), _PREDICTION)


def get_published_version(model_dir: Location) -> Location | None:
    """Return the latest published version in ``model_dir``, or None if no save has completed."""
    versions = (
        model_dir / f"version={number}"
        for number in range(_get_latest_version_number(model_dir), 0, -1)
    )
    return next(
        (version for version in versions if (version / _PUBLISHED).exists()), None
    )


def _get_latest_version_number(model_dir: Location) -> int:
    names = (str(entry).rpartition("/")[2] for entry in model_dir.children())
    return max(
        (
            int(name.removeprefix("version="))
            for name in names
            if name.startswith("version=")
        ),
        default=0,
    )


@dataclass(frozen=True)
class Classifier:
    """Preprocesses and scores feature rows. Persisted as a standard Spark ML ``PipelineModel``."""

    preprocessing: PipelineModel
    model: Model

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction``. The feature columns are left in their preprocessed form."""
        return apply_model(self.model, self.preprocessing.transform(features))

    def predict_with_fills(self, features: DataFrame) -> DataFrame:
        """Predict, also adding a ``filled`` struct of imputed, unscaled numerics and the null count ``n_filled``."""
        imputer, *remaining_stages = self.preprocessing.stages
        if not isinstance(imputer, NeighborImputerModel):
            raise ValueError("This model does not fill numbers from neighbours")
        columns_sql = ", ".join(map(quoted, imputer.columns))
        with_null_count = with_expressions(
            features,
            {
                "n_filled": f"size(filter(array({columns_sql}), number -> number IS NULL))"
            },
        )
        imputed = with_expressions(
            imputer.transform(with_null_count), {"filled": f"struct({columns_sql})"}
        )
        return apply_model(
            self.model, PipelineModel(remaining_stages).transform(imputed)
        )

    def save(self, path: str) -> None:
        """Save the model with its imputation donors, scales and vocabularies as the latest version under ``path``.

        Each save writes a new version, which is published only once the write completes. Earlier versions are left
        untouched, so a failed save loses no data and jobs that have loaded an earlier version keep working.
        """
        writer = PipelineModel([*self.preprocessing.stages, self.model]).write()
        model_dir = Location(writer.sparkSession, path)
        model_dir.require_replaceable("version=*,metadata,stages")
        version_dir = model_dir / f"version={_get_latest_version_number(model_dir) + 1}"
        writer.save(str(version_dir))
        (version_dir / _PUBLISHED).touch()

    @classmethod
    def load(cls, path: str) -> "Classifier":
        """Load a specific saved version. Use ``load_model`` to load the latest version in a model directory."""
        *preprocessing, model = PipelineModel.load(path).stages
        return cls(PipelineModel(preprocessing), model)

    def top_features(self, spark: SparkSession, count: int = TOP_FEATURES) -> DataFrame:
        """Return the top ``count`` features by impurity-based importance. The result is empty for non-tree models."""
        importances = (
            self.model.importances if isinstance(self.model, TreeEnsemble) else []
        )
        slots = sorted(range(len(importances)), key=lambda slot: -importances[slot])[
            :count
        ]
        ranked = [
            (rank, slot, float(importances[slot])) for rank, slot in enumerate(slots, 1)
        ]
        top_df = create_inline_table(
            spark, ranked, "rank int, slot int, importance double"
        )
        return top_df.join(
            build_slot_catalog(spark, self.preprocessing), "slot"
        ).select("rank", "slot", "feature", "importance")


@dataclass(frozen=True)
class PreparedRows:
    """A fitted preprocessing pipeline and its training and held-out feature matrices, reusable across learners."""

    preprocessing: PipelineModel
    training: DataFrame
    size: int
    held_out: DataFrame

    @classmethod
    def of(
        cls,
        preprocessor: Preprocessor,
        training: DataFrame,
        held_out: DataFrame | None = None,
        key: str = "row_id",
        target: str = TARGET,
    ) -> "PreparedRows":
        """Fit the preprocessor on the labelled rows of ``training``, then transform them and all of ``held_out``.

        Learners sample by ``draw``, a seeded hash of the key, and the partition count depends only on the row count,
        so the same rows produce the same model on any cluster.
        """
        columns = [quoted(name) for name in (key, target, *preprocessor.inputs)]
        df = filter_labelled(training, target).selectExpr(*columns, "true AS _training")
        size = df.count()
        if not size:
            raise ValueError(
                f"There is nothing to train on: no row has {target} 0 or 1"
            )
        if held_out is not None:
            df = df.union(held_out.selectExpr(*columns, "false AS _training"))
        preprocessing, encoded = preprocessor.fit_encode(df, "_training")
        # Spark cannot push a filter below the assembler, so filter first to avoid assembling both splits twice.
        train_df, held_out_df = (
            preprocessing.stages[-1].transform(encoded.filter(predicate))
            for predicate in ("_training", "!_training")
        )

        num_partitions = max(
            min(math.ceil(size / MIN_ROWS_PER_TASK), TARGET_TASK_COUNT),
            math.ceil(size / MAX_ROWS_PER_TASK),
        )
        label = expr(f"double({quoted(target)})").alias(
            "label", metadata=_BINARY_LABEL_METADATA
        )
        partitioned = train_df.repartition(num_partitions, key).sortWithinPartitions(
            key
        )
        held_out_df = held_out_df.select(key, target, "features")
        return cls(
            preprocessing,
            materialize(
                partitioned.select(
                    label, "features", expr(shuffle_sort_key(key)).alias("draw")
                )
            ),
            size,
            held_out_df if held_out is None else materialize(held_out_df),
        )

    def fit(
        self, family: ModelFamily, limits: TreeLimits = TreeLimits(), **parameters
    ) -> Classifier:
        """Fit one candidate. Unspecified hyperparameters default to the family's ``untuned`` values."""
        return Classifier(
            self.preprocessing,
            *self.fit_all(family, [{**family.untuned, **parameters}], limits),
        )

    def fit_all(
        self,
        family: ModelFamily,
        candidates: Sequence[Mapping],
        limits: TreeLimits = TreeLimits(),
    ) -> list[Model]:
        return family.learner(self.training, self.size, candidates, limits)

    def fit_together(
        self,
        configs: Sequence[tuple[ModelFamily, Mapping]],
        limits: TreeLimits = TreeLimits(),
    ) -> list[Model]:
        """Fit one model per ``(family, candidate)`` pair in a single run. All families must have the same ``group``."""
        return self.fit_all(
            configs[0][0],
            [{**family.preset, **candidate} for family, candidate in configs],
            limits,
        )

    def predict_held_out(self, classifier: Classifier) -> DataFrame:
        """Return the key, target, ``probability`` and ``prediction`` for every held-out row."""
        return apply_model(classifier.model, self.held_out)

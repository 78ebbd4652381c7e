"""Basic and advanced preprocessing pipelines that turn feature columns into a design matrix."""

from abc import abstractmethod
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from dosetrail.ml.encoders import CategoryEncoder, CategoryEncoderModel, MatrixAssembler
from dosetrail.ml.imputers import ConstantImputer, ModeImputer, NeighborImputer
from dosetrail.ml.scalers import RobustScaler, StandardScaler
from dosetrail.ml.stage import Stage
from dosetrail.operators.features import FeatureRoles
from dosetrail.operators.neighbors.index import compute_column_means
from dosetrail.workspace import materialize


class Preprocessor(Stage):
    """Fits a ``PipelineModel`` that adds a ``features`` vector column."""

    roles: FeatureRoles

    @property
    def inputs(self) -> tuple[str, ...]:
        """The input columns of the feature vector."""
        return self.roles.names

    @abstractmethod
    def fit_encode(
        self, df: DataFrame, train_filter: str = "true"
    ) -> tuple[PipelineModel, DataFrame]:
        """Fit on rows matching the SQL predicate ``train_filter``, then apply all but the last stage to every row.

        The last stage only assembles the feature vector.
        """

    def fit_transform(
        self, df: DataFrame, train_filter: str = "true"
    ) -> tuple[PipelineModel, DataFrame]:
        """Run ``fit_encode`` and assemble the feature vector."""
        model, encoded_df = self.fit_encode(df, train_filter)
        return model, model.stages[-1].transform(encoded_df)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        return self.fit_encode(dataset)[0]


@dataclass(eq=False)
class AdvancedPreprocessor(Preprocessor):
    """Imputes (k-NN) and robust-scales numeric columns, encodes categoricals, and mode-imputes binary columns.

    Any role may be empty. Numeric ``passthrough`` columns are appended unchanged and do not affect other features.
    ``probes`` makes the neighbour search approximate; see ``DonorIndex.fill_cells``.
    """

    roles: FeatureRoles
    key: str = "row_id"
    probes: int | None = None
    passthrough: tuple[str, ...] = ()

    @property
    def inputs(self) -> tuple[str, ...]:
        return self.roles.names + self.passthrough

    def fit_encode(
        self, df: DataFrame, train_filter: str = "true"
    ) -> tuple[PipelineModel, DataFrame]:
        """Fit and encode, reusing one neighbour search to fit the downstream stages and to build the output."""
        imputer = NeighborImputer(self.roles.numeric, self.key, probes=self.probes).fit(
            df.filter(train_filter)
        )
        imputed_df = materialize(imputer.transform(df))
        # A binary column that is all null in training stays in the feature vector and is filled with 0.
        binary_imputers = [
            ModeImputer(self.roles.binary),
            ConstantImputer(dict.fromkeys(self.roles.binary, 0.0)),
        ]
        stages = [
            RobustScaler(imputer.columns),
            *binary_imputers,
            *self._category_stages(),
        ]
        fitted = Pipeline(stages=stages).fit(imputed_df.filter(train_filter))
        assembler = MatrixAssembler(
            imputer.columns,
            fitted.stages[-1].widths,
            self.roles.binary,
            self.passthrough,
        )
        return PipelineModel([imputer, *fitted.stages, assembler]), fitted.transform(
            imputed_df
        )

    def catalog(self, df: DataFrame) -> DataFrame:
        """Return the vector slots that fitting on ``df`` would produce, without numeric imputation or scaling."""
        encoder = Pipeline(stages=self._category_stages()).fit(df).stages[-1]
        _, means = compute_column_means(df, self.roles.numeric)
        assembler = MatrixAssembler(
            tuple(means), encoder.widths, self.roles.binary, self.passthrough
        )
        return assembler.catalog(encoder.vocabulary(df.sparkSession))

    def _category_stages(self) -> list:
        columns = self.roles.categorical
        return [
            ConstantImputer.for_categories(columns),
            CategoryEncoder(columns, drop_if_binary=True),
        ]


@dataclass(eq=False)
class BasicPreprocessor(Preprocessor):
    """Standardizes numeric and binary columns and one-hot encodes categoricals, treating null as a category.

    Numeric nulls are preserved unless ``zero_fill`` is set, which imputes the mean so that estimators can use the rows.
    """

    roles: FeatureRoles
    zero_fill: bool = False

    def fit_encode(
        self, df: DataFrame, train_filter: str = "true"
    ) -> tuple[PipelineModel, DataFrame]:
        numeric_cols = self.roles.numeric + self.roles.binary
        imputers = (
            [ConstantImputer(dict.fromkeys(numeric_cols, 0.0))]
            if self.zero_fill
            else []
        )
        stages = [
            StandardScaler(numeric_cols),
            *imputers,
            CategoryEncoder(self.roles.categorical),
        ]
        fitted = Pipeline(stages=stages).fit(df.filter(train_filter))
        model = PipelineModel(
            [
                *fitted.stages,
                MatrixAssembler(numeric_cols, fitted.stages[-1].widths, ()),
            ]
        )
        return model, fitted.transform(df)


def get_stage(model: PipelineModel, stage_class: type):
    """Return the first pipeline stage of the given class."""
    return next(stage for stage in model.stages if isinstance(stage, stage_class))


def build_slot_catalog(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return the name, source column and role of each slot in a fitted pipeline's feature vector."""
    return get_stage(model, MatrixAssembler).catalog(
        get_stage(model, CategoryEncoderModel).vocabulary(spark)
    )

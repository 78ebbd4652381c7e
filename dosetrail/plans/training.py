"""Tune, refit and compare classifiers."""

import logging
from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from json import dumps

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from dosetrail.functions.sql import quoted
from dosetrail.ml.classifier import Classifier, PreparedRows
from dosetrail.ml.families import FAMILY_NAMES, ModelFamily, get_family
from dosetrail.ml.preprocessing import (
    AdvancedPreprocessor,
    Preprocessor,
    build_slot_catalog,
)
from dosetrail.ml.search import (
    CrossValidation,
    SearchSettings,
    get_pending_fits,
    rank_candidates,
    build_score_table,
    build_search_report,
)
from dosetrail.operators.features import FeatureRoles, derive_features, filter_labelled
from dosetrail.operators.metrics import (
    METRIC_EXPRS,
    compute_binary_metrics,
    select_best_model,
    select_prediction_pairs,
)
from dosetrail.plans.serving import write_reports
from dosetrail.schema import TARGET
from dosetrail.sources.tables import replace_table
from dosetrail.workspace import (
    parallel_map,
    materialize,
    run_concurrently,
    create_inline_table,
)

log = logging.getLogger(__name__)

LOGISTIC = "logistic_regression"
SERVED_FAMILY = "boosted_subsampled"

WEIGHT_SCHEMA = "c double, slot int, feature string, weight double, n_train bigint, objective double"


@dataclass(frozen=True)
class TunedModel:
    """A model family's best candidate, refitted on all training rows."""

    name: str
    candidates: int
    best_candidate: int
    parameters: dict
    cv_f1: float
    classifier: Classifier


def default_preprocessor(
    features_df: DataFrame,
    settings: SearchSettings = SearchSettings(),
    exclude: Sequence[str] = (),
) -> Preprocessor:
    """Build an ``AdvancedPreprocessor`` for all feature columns except those in ``exclude``."""
    unknown_cols = set(exclude) - set(features_df.columns)
    if unknown_cols:
        raise ValueError(
            f"Cannot exclude features that the input lacks: {', '.join(sorted(unknown_cols))}"
        )
    roles = FeatureRoles.of(
        features_df.columns, settings.target, (settings.key, *exclude)
    )
    return AdvancedPreprocessor(roles, settings.key, settings.probes)


def train_and_save(
    features_df: DataFrame, path: str, family_name: str = SERVED_FAMILY, **params
) -> Classifier:
    """Fit one model family without tuning and save it, overwriting any existing model. Uses exact KNN imputation."""
    family = get_family(family_name)
    preprocessor = default_preprocessor(features_df, SearchSettings(probes=None))
    classifier = PreparedRows.of(preprocessor, features_df).fit(family, **params)
    classifier.save(path)
    return classifier


def search_grid(
    family_name: str,
    features_df: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Run a grid search and return one row per candidate and fold, with F1, mean F1 and a best-candidate flag."""
    family = get_family(family_name)
    fits = get_pending_fits(family, settings)
    scores = CrossValidation(
        features_df, default_preprocessor(features_df, settings), settings
    ).run(fits)
    return build_search_report(
        build_score_table(features_df.sparkSession, scores), family, settings
    )


def tune_models(
    family_names: Sequence[str],
    train_df: DataFrame,
    holdout_df: DataFrame | None = None,
    preprocessor: Preprocessor | None = None,
    settings: SearchSettings = SearchSettings(),
) -> tuple[list[TunedModel], PreparedRows]:
    """Grid search each model family on the training features, and refit its best candidate on all labelled rows.

    ``holdout_df`` does not affect training. It is only preprocessed during the refit so it is ready for prediction.
    """
    spark = train_df.sparkSession
    families = [get_family(name) for name in family_names]
    preprocessor = preprocessor or default_preprocessor(train_df, settings)
    fits = [fit for family in families for fit in get_pending_fits(family, settings)]
    cv = CrossValidation(train_df, preprocessor, settings)
    scores, prepared = run_concurrently(
        spark,
        lambda: cv.run(fits),
        lambda: PreparedRows.of(
            preprocessor, cv.rows, holdout_df, settings.key, settings.target
        ),
    )
    best_rows = {
        row.model: row
        for row in rank_candidates(build_score_table(spark, scores))
        .filter("is_best")
        .collect()
    }
    best_params = {
        family.name: settings.candidates(family)[best_rows[family.name].candidate]
        for family in families
    }

    def refit(group: str) -> dict[str, Model]:
        members = [family for family in families if family.group == group]
        fitted = prepared.fit_together(
            [(family, best_params[family.name]) for family in members], settings
        )
        return {family.name: model for family, model in zip(members, fitted)}

    def build_tuned_model(family: ModelFamily) -> TunedModel:
        grid_size = len(settings.candidates(family))
        best = best_rows[family.name]
        params = best_params[family.name]
        log.info(
            "Chose %s for %s, with a mean F1 of %.4f", params, family.name, best.mean_f1
        )
        classifier = Classifier(prepared.preprocessing, models[family.name])
        return TunedModel(
            family.name, grid_size, best.candidate, params, best.mean_f1, classifier
        )

    models = ChainMap(
        *parallel_map(spark, refit, {family.group for family in families})
    )
    return [build_tuned_model(family) for family in families], prepared


def compare_and_save(
    train_df: DataFrame,
    test_df: DataFrame,
    output_dir: str,
    family_names: Sequence[str] = FAMILY_NAMES,
    settings: SearchSettings = SearchSettings(),
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Tune and evaluate models on raw train and test data, save the best, and return the saved comparison table.

    Writes ``comparison``, ``classification_report``, ``confusion_matrix``, ``top_features`` and
    ``models/<family>`` under ``output_dir``. Selects the model with the highest test F1, breaking ties by the order
    of ``family_names``. Raises ``ValueError`` without writing anything if no F1 is above 0.
    """
    spark = train_df.sparkSession
    target = settings.target
    train_df, test_df = (
        derive_features(df, training=True, target=target) for df in (train_df, test_df)
    )
    preprocessor = default_preprocessor(train_df, settings, exclude)
    models, prepared = tune_models(
        family_names, train_df, filter_labelled(test_df, target), preprocessor, settings
    )

    pair_dfs = [
        select_prediction_pairs(prepared.predict_held_out(m.classifier), m.name, target)
        for m in models
    ]
    pairs_df = materialize(reduce(DataFrame.union, pair_dfs))
    tuning_df = create_inline_table(
        spark,
        [
            (
                m.name,
                position,
                m.candidates,
                m.best_candidate,
                dumps(m.parameters),
                m.cv_f1,
            )
            for position, m in enumerate(models, 1)
        ],
        "model string, position int, candidates int, best_candidate int, parameters string, cv_f1 double",
    )
    leaderboard_df = tuning_df.join(
        compute_binary_metrics(pairs_df).withColumnRenamed("model_name", "model"),
        "model",
    )
    best = select_best_model(leaderboard_df, ["position"]).first()
    if best is None:
        raise ValueError("No model has a test F1 above 0, so none was saved")

    models[best.position - 1].classifier.save(f"{output_dir}/models/{best.model}")
    write_reports(pairs_df, output_dir)
    top_feature_dfs = [
        m.classifier.top_features(spark).select(lit(m.name).alias("model"), "*")
        for m in models
    ]
    replace_table(
        reduce(DataFrame.union, top_feature_dfs).coalesce(1),
        f"{output_dir}/top_features",
    )
    comparison_df = leaderboard_df.selectExpr(
        *tuning_df.columns,
        f"{prepared.size}L AS n_train",
        "n AS n_test",
        "tp + fn AS positives",
        *("tp", "fp", "fn", "tn"),
        *METRIC_EXPRS,
        f"position = {best.position} AS is_best",
    )
    return replace_table(comparison_df.coalesce(1), f"{output_dir}/comparison")


def fit_logistic_weights(
    train_df: DataFrame, preprocessor: Preprocessor, c_values: Sequence[float]
) -> DataFrame:
    """Fit logistic regression at each inverse regularization strength ``c`` and return the converged slot weights.

    Slot -1 is the intercept, and ``objective`` is the regularized loss at those weights. The result is empty
    unless both classes are present.
    """
    spark = train_df.sparkSession
    if not has_both_classes(train_df):
        return create_inline_table(spark, [], WEIGHT_SCHEMA)
    prepared = PreparedRows.of(preprocessor, train_df)
    dfs = parallel_map(
        spark,
        lambda c: build_weight_table(
            prepared, prepared.fit(get_family(LOGISTIC), c=c), c
        ),
        c_values,
    )
    return reduce(DataFrame.union, dfs)


def has_both_classes(df: DataFrame, target: str = TARGET) -> bool:
    """Return whether both classes are present. Each check stops at the first matching row."""
    return not any(
        df.filter(f"{quoted(target)} = {label}").isEmpty() for label in (0, 1)
    )


def build_weight_table(
    prepared: PreparedRows, classifier: Classifier, c: float
) -> DataFrame:
    """Return the named weights and objective of a logistic model fitted on ``prepared`` with the given ``c``."""
    model = classifier.model
    margins_df = model.transform(prepared.training).select(
        "label", vector_to_array("rawPrediction")[1].alias("margin")
    )
    loss = margins_df.selectExpr(
        "sum(log1p(exp(-abs(margin))) + greatest(margin, 0) - label * margin)"
    ).first()[0]
    objective = float(model.coefficients.norm(2)) ** 2 / 2 + c * loss
    weights = [model.intercept, *model.coefficients.toArray().tolist()]
    spark = prepared.training.sparkSession
    names_df = create_inline_table(
        spark, [(-1, "intercept")], "slot int, feature string"
    )
    names_df = names_df.union(
        build_slot_catalog(spark, prepared.preprocessing).select("slot", "feature")
    )
    weight_rows = [
        (c, slot, None, weight, prepared.size, objective)
        for slot, weight in enumerate(weights, -1)
    ]
    weights_df = create_inline_table(spark, weight_rows, WEIGHT_SCHEMA)
    return weights_df.drop("feature").join(names_df, "slot").select(weights_df.columns)

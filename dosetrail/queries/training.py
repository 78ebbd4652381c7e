"""Queries that train, tune, compare and serve dose adherence classifiers.

Unless a query excludes them, the features include dose time and blood pressure. Both leak the target,
so good scores here do not prove that missed doses can be predicted in advance.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from dosetrail.ml.classifier import PreparedRows
from dosetrail.ml.families import FAMILIES, get_family
from dosetrail.ml.preprocessing import BasicPreprocessor
from dosetrail.ml.search import SearchSettings
from dosetrail.operators.features import FeatureRoles
from dosetrail.operators.metrics import (
    METRIC_EXPRS,
    compute_binary_metrics,
    select_prediction_pairs,
)
from dosetrail.plans.ingest import load_features, load_trained_predictions
from dosetrail.plans.resumable_search import continue_search
from dosetrail.plans.retraining import retrain
from dosetrail.plans.serving import answer_backlog
from dosetrail.plans.training import (
    LOGISTIC,
    compare_and_save,
    default_preprocessor,
    fit_logistic_weights,
    search_grid,
    train_and_save,
    tune_models,
)
from dosetrail.plans.upload_training import train_from_table, train_layouts
from dosetrail.queries.inputs import (
    load_basic_holdout_features,
    load_basic_training_features,
    load_holdout_features,
    load_training_features,
    stage_uploads,
)
from dosetrail.schema import BASIC_FEATURES, LEAKING_FEATURES
from dosetrail.sources.models import load_model
from dosetrail.sources.tables import read_table, table_path
from dosetrail.sources.uploads import with_file_id
from dosetrail.workspace import parallel_map, create_inline_table, new_scratch_path

BOOSTED_FAMILIES = ("boosted_plain", "boosted_min_leaf", "boosted_subsampled")

SHALLOW_FOREST_GRID = {"max_depth": (3, 5, 7), "trees": (100, 200)}
SINGLE_CANDIDATE_GRIDS = {
    family.name: {name: [value] for name, value in family.untuned.items()}
    for family in FAMILIES
}


def _load_prepared_rows(
    spark: SparkSession, data_dir: str, exclude: tuple[str, ...] = ()
) -> PreparedRows:
    train_df = load_training_features(spark, data_dir)
    preprocessor = default_preprocessor(train_df, exclude=exclude)
    return PreparedRows.of(
        preprocessor, train_df, load_holdout_features(spark, data_dir)
    )


def _basic_preprocessor() -> BasicPreprocessor:
    return BasicPreprocessor(FeatureRoles.of(BASIC_FEATURES), zero_fill=True)


def _run_model_comparison(
    spark: SparkSession, data_dir: str, settings: SearchSettings
) -> DataFrame:
    train_df = read_table(spark, data_dir, "patient_days")
    holdout_df = read_table(spark, data_dir, "holdout_days")
    return compare_and_save(
        train_df, holdout_df, new_scratch_path(spark, "comparison"), settings=settings
    )


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return converged logistic regression weights for the basic pipeline at three regularization strengths."""
    train_df = load_basic_training_features(spark, data_dir)
    return fit_logistic_weights(
        train_df, _basic_preprocessor(), get_family(LOGISTIC).grid["c"]
    )


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an untuned random forest and return its holdout predictions."""
    prepared = _load_prepared_rows(spark, data_dir)
    return prepared.predict_held_out(prepared.fit(get_family("random_forest")))


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three boosted model families without tuning and return their holdout predictions."""
    prepared = _load_prepared_rows(spark, data_dir)

    def fit_and_predict(name: str) -> DataFrame:
        return prepared.predict_held_out(prepared.fit(get_family(name))).selectExpr(
            f"'{name}' AS model", "*"
        )

    return reduce(
        DataFrame.union, parallel_map(spark, fit_and_predict, BOOSTED_FAMILIES)
    )


def train_without_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from untuned logistic regression, excluding features that leak the target."""
    prepared = _load_prepared_rows(spark, data_dir, exclude=LEAKING_FEATURES)
    return prepared.predict_held_out(prepared.fit(get_family(LOGISTIC)))


def top_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most important features for each of the random forest and the plain boosted model."""
    train_df = load_training_features(spark, data_dir)
    prepared = PreparedRows.of(default_preprocessor(train_df), train_df)

    def compute_top_features(name: str) -> DataFrame:
        return (
            prepared.fit(get_family(name))
            .top_features(spark)
            .selectExpr(f"'{name}' AS model", "*")
        )

    return reduce(
        DataFrame.union,
        parallel_map(spark, compute_top_features, ["random_forest", "boosted_plain"]),
    )


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout row's predicted probability before and after a model save/load round trip."""
    model_path = new_scratch_path(spark, "model")
    prepared = _load_prepared_rows(spark, data_dir)
    classifier = prepared.fit(get_family(LOGISTIC))
    classifier.save(model_path)
    before_df = prepared.predict_held_out(classifier).selectExpr(
        "row_id", "probability AS probability_before"
    )
    after_df = load_model(spark, model_path).predict(
        load_holdout_features(spark, data_dir)
    )
    return before_df.join(
        after_df.selectExpr("row_id", "probability AS probability_after", "prediction"),
        "row_id",
    )


def train_basic_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune logistic regression with the legacy basic pipeline and return its holdout counts and metrics."""
    splits = load_basic_training_features(spark, data_dir), load_basic_holdout_features(
        spark, data_dir
    )
    (tuned,), prepared = tune_models([LOGISTIC], *splits, _basic_preprocessor())
    metrics_df = compute_binary_metrics(
        select_prediction_pairs(prepared.predict_held_out(tuned.classifier), LOGISTIC),
        by=(),
    )
    return metrics_df.selectExpr(
        f"{tuned.parameters['c']}D AS best_c",
        f"{tuned.cv_f1}D AS cv_f1",
        f"{prepared.size}L AS n_train",
        "n AS n_test",
        "tp + fn AS positives",
        "* EXCEPT (n)",
    )


def grid_search_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression F1 on each of five folds at three regularization strengths."""
    return search_grid(LOGISTIC, load_training_features(spark, data_dir))


def grid_search_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold random forest F1 for nine combinations of depth and tree count."""
    return search_grid("random_forest", load_training_features(spark, data_dir))


def grid_search_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plain boosted model's per-fold F1 for 27 combinations of learning rate, depth and tree count."""
    return search_grid("boosted_plain", load_training_features(spark, data_dir))


def grid_search_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run part of a grid search over shallow random forests, then resume it to completion."""
    train_df = load_training_features(spark, data_dir)
    search_dir = new_scratch_path(spark, "search")
    settings = SearchSettings(grids={"random_forest": SHALLOW_FOREST_GRID})
    continue_search("random_forest", train_df, search_dir, settings, max_fits=2)
    return continue_search("random_forest", train_df, search_dir, settings)


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and refit logistic regression, and return its holdout predictions."""
    (tuned,), prepared = tune_models(
        [LOGISTIC],
        load_training_features(spark, data_dir),
        load_holdout_features(spark, data_dir),
    )
    return prepared.predict_held_out(tuned.classifier).selectExpr(
        "row_id",
        "taken",
        f"{tuned.parameters['c']}D AS best_c",
        "probability",
        "prediction",
    )


def train_compare_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main pipeline: tune all five model families over their full grids, compare them and save the best."""
    return _run_model_comparison(spark, data_dir, SearchSettings()).drop("parameters")


def compare_untuned_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model comparison with default hyperparameters, as a quick baseline for measuring tuning gains."""
    return _run_model_comparison(
        spark, data_dir, SearchSettings(grids=SINGLE_CANDIDATE_GRIDS)
    )


def train_save_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the boosted serving model, and return its responses to valid requests."""
    service_dir = new_scratch_path(spark, "service")
    train_and_save(load_training_features(spark, data_dir), f"{service_dir}/model")
    return answer_backlog(
        spark,
        table_path(data_dir, "score_requests"),
        f"{service_dir}/model",
        service_dir,
    )["answers"]


def score_uploads_trained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every uploaded record with the boosted serving model, using KNN imputation from the training rows."""
    model_path = new_scratch_path(spark, "model")
    output_dir = new_scratch_path(spark, "predictions")
    train_and_save(load_training_features(spark, data_dir), model_path)
    scored_df = load_trained_predictions(
        spark, stage_uploads(spark, data_dir), load_model(spark, model_path), output_dir
    )
    return with_file_id(scored_df).selectExpr(
        "file_id",
        "record_no",
        "taken",
        "n_filled",
        "filled.time_taken_min",
        "probability",
        "prediction",
        "label",
    )


def train_from_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune logistic regression on the feature table built from uploads and return its holdout predictions."""
    features_path = new_scratch_path(spark, "features")
    model_path = new_scratch_path(spark, "model")
    load_features(spark, stage_uploads(spark, data_dir), features_path)
    training_result = train_from_table(spark, features_path, model_path, LOGISTIC)
    if training_result is None:
        fit_columns = "n_train bigint, best_c double, cv_f1 double"
        return create_inline_table(
            spark,
            [],
            f"row_id bigint, taken int, {fit_columns}, probability double, prediction int",
        )
    tuned, n_train = training_result
    fit_columns = (
        f"{n_train}L AS n_train",
        f"{tuned.parameters['c']}D AS best_c",
        f"{tuned.cv_f1}D AS cv_f1",
    )
    scored_df = load_model(spark, model_path).predict(
        load_holdout_features(spark, data_dir)
    )
    return scored_df.selectExpr(
        "row_id", "taken", *fit_columns, "probability", "prediction"
    )


def train_per_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights of one logistic model per distinct set of upload columns, including unknown columns."""
    return train_layouts(
        spark, stage_uploads(spark, data_dir), new_scratch_path(spark, "layout-models")
    )


def retrain_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build datasets, then train, evaluate and serve logistic regression. Return a one-row summary."""
    entries_df = read_table(spark, data_dir, "diary_entries")
    patients_df = read_table(spark, data_dir, "patients")
    summary_df = retrain(
        entries_df,
        patients_df,
        table_path(data_dir, "score_requests"),
        LOGISTIC,
        new_scratch_path(spark, "cycle"),
    )
    return summary_df.selectExpr(
        "train_rows",
        "test_rows",
        "from_json(parameters, 'c double').c AS best_c",
        *METRIC_EXPRS,
        "answered",
        "rejected",
        "predicted_taken",
    )

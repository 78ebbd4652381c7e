"""Model queries on the standard test tables, validated with holdout metrics and consistency checks."""

import numpy as np
import pytest

from dosetrail.ml.classifier import PreparedRows
from dosetrail.ml.families import FAMILY_NAMES
from dosetrail.ml.preprocessing import BasicPreprocessor
from dosetrail.operators.features import FeatureRoles, filter_labelled
from dosetrail.queries import training
from dosetrail.queries.features_sql import STRATIFIED_FOLDS
from dosetrail.queries.files_sql import UPLOAD_SCORES, UPLOADED_FEATURES
from dosetrail.queries.inputs import (
    load_basic_training_features,
    load_training_features,
)
from dosetrail.queries.scoring_sql import VALIDATED_REQUESTS_CTE
from dosetrail.schema import BASIC_FEATURES, CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tests.brute_force import (
    collect_as_matrix,
    filled,
    logistic_objective,
    solve_logistic_weights,
)
from tests.helpers import compute_roc_auc, run_sql


def to_pandas(df):
    return df.toArrow().to_pandas()


def always_positive_f1(positives, total):
    return 2 * positives / (positives + total)


def assert_auc_beats_stress_baseline(scored, data_dir, probability_col="probability"):
    holdout = run_sql(
        "SELECT row_id, taken AS truth, stress_level FROM holdout_days", data_dir
    ).to_pandas()
    assert sorted(scored.row_id) == sorted(holdout.row_id)
    assert scored[probability_col].between(0, 1).all()
    assert (scored.prediction == (scored[probability_col] > 0.5)).all()
    joined = holdout.merge(scored, on="row_id")
    assert (
        compute_roc_auc(joined.truth, joined[probability_col])
        > compute_roc_auc(joined.truth, -joined.stress_level) + 0.1
    )


def assert_valid_search_report(report, num_candidates, data_dir):
    counts_sql = "count(*) FILTER (taken = 1) AS positives, count(*) FILTER (taken = 0) AS negatives"
    folds = run_sql(
        f"SELECT fold, {counts_sql} FROM ({STRATIFIED_FOLDS}) GROUP BY fold", data_dir
    ).to_pandas()
    assert sorted(zip(report.candidate - 1, report.fold)) == list(
        np.ndindex(num_candidates, 5)
    )
    assert len(report.merge(folds)) == len(report)
    assert np.allclose(
        report.f1, 2 * report.tp / (report.tp + report.fp + report.positives)
    )
    assert np.allclose(report.mean_f1, report.groupby("candidate").f1.transform("mean"))
    best = report.sort_values(["mean_f1", "candidate"], ascending=[False, True]).iloc[0]
    assert (report.is_best == (report.candidate == best.candidate)).all()
    assert (
        best.mean_f1
        > always_positive_f1(folds.positives, folds.positives + folds.negatives).mean()
    )


def test_logistic_weights_minimize_objective(spark, medium_dir):
    preprocessor = BasicPreprocessor(FeatureRoles.of(BASIC_FEATURES), zero_fill=True)
    rows = PreparedRows.of(
        preprocessor, load_basic_training_features(spark, medium_dir)
    ).training.collect()
    matrix = np.array([row.features.toArray() for row in rows])
    labels = np.array([row.label for row in rows])
    fits = (
        to_pandas(training.train_logistic(spark, medium_dir))
        .sort_values("slot")
        .groupby("c")
    )
    assert list(fits.groups) == [0.1, 1, 10]
    for c, fit in fits:
        assert list(fit.slot) == list(range(-1, matrix.shape[1])) and set(
            fit.n_train
        ) == {len(rows)}
        (objective,) = set(fit.objective)
        assert objective == pytest.approx(
            logistic_objective(matrix, labels, c, fit.weight.to_numpy()), rel=1e-10
        )
        optimal_weights = solve_logistic_weights(matrix, labels, c)
        assert objective == pytest.approx(
            logistic_objective(matrix, labels, c, optimal_weights), rel=1e-9
        )


@pytest.mark.parametrize(
    "query",
    [
        training.train_random_forest,
        training.train_without_leaks,
        training.train_model,
    ],
    ids=lambda query: query.__name__,
)
def test_predictions_beat_stress_baseline(spark, medium_dir, query):
    assert_auc_beats_stress_baseline(to_pandas(query(spark, medium_dir)), medium_dir)


def test_each_boosted_family_beats_stress_baseline(spark, medium_dir):
    by_family = to_pandas(training.train_boosted_trees(spark, medium_dir)).groupby(
        "model"
    )
    assert set(by_family.groups) == set(training.BOOSTED_FAMILIES)
    for _, scored in by_family:
        assert_auc_beats_stress_baseline(scored, medium_dir)


def test_model_save_and_load_preserves_predictions(spark, medium_dir):
    scored = to_pandas(training.model_save_load(spark, medium_dir))
    assert np.allclose(
        scored.probability_before, scored.probability_after, rtol=0, atol=1e-12
    )
    assert_auc_beats_stress_baseline(scored, medium_dir, "probability_after")


def test_stress_and_sleep_are_among_the_top_features(spark, medium_dir):
    by_family = (
        to_pandas(training.top_feature_importance(spark, medium_dir))
        .sort_values("rank")
        .groupby("model")
    )
    assert set(by_family.groups) == {"random_forest", "boosted_plain"}
    for _, top_features in by_family:
        assert (
            list(top_features["rank"]) == list(range(1, 11))
            and top_features.slot.is_unique
        )
        assert (
            top_features.importance.is_monotonic_decreasing
            and top_features.importance.sum() <= 1
        )
        assert {"num__stress_level", "num__sleep_hours"} <= set(top_features.feature)


def test_basic_features_leak_target(spark, medium_dir):
    (result,) = training.train_basic_recipe(spark, medium_dir).collect()
    assert result.tp + result.fp + result.fn + result.tn == result.n_test
    assert result.best_c in (0.1, 1, 10) and min(result.f1, result.cv_f1) >= 0.97


def test_uploads_are_scored_with_exact_knn_imputation(spark, medium_dir):
    scored = to_pandas(training.score_uploads_trained(spark, medium_dir))
    accepted = run_sql(UPLOAD_SCORES, medium_dir).to_pandas()
    assert sorted(zip(scored.file_id, scored.record_no)) == sorted(
        zip(accepted.file_id, accepted.record_no)
    )
    features = run_sql(UPLOADED_FEATURES, medium_dir).to_pandas()
    joined = features.merge(scored, on=["file_id", "record_no"], suffixes=("", "_out"))
    labelled = joined[joined.taken.isin([0, 1])]
    assert (
        compute_roc_auc(labelled.taken, labelled.probability)
        > compute_roc_auc(labelled.taken, -labelled.stress_level) + 0.1
    )

    _, donors = collect_as_matrix(
        filter_labelled(load_training_features(spark, medium_dir)), NUMERIC_FEATURES
    )
    points = joined[list(NUMERIC_FEATURES)].to_numpy(dtype=float)
    assert (joined.n_filled == np.isnan(points).sum(axis=1)).all()
    assert np.allclose(
        joined.time_taken_min_out,
        filled(donors, points)[:, NUMERIC_FEATURES.index("time_taken_min")],
    )


def test_model_trained_from_feature_table_beats_stress_baseline(spark, medium_dir):
    scored = to_pandas(training.train_from_feature_table(spark, medium_dir))
    assert_auc_beats_stress_baseline(scored, medium_dir)
    assert set(scored.n_train) == {
        run_sql(UPLOADED_FEATURES, medium_dir).to_pandas().taken.isin([0, 1]).sum()
    }


def test_per_layout_weights_match_layout_features(spark, medium_dir):
    weights = to_pandas(training.train_per_layout(spark, medium_dir))
    assert (
        not weights.duplicated(["layout", "feature"]).any()
        and weights.layout.nunique() > 1
    )
    for layout, layout_weights in weights.groupby("layout"):
        non_categorical = {
            name.partition("__")[2] or name
            for name in layout_weights.feature
            if not name.startswith("cat__")
        }
        assert non_categorical == {"intercept", *layout.split(",")} - set(
            CATEGORICAL_FEATURES
        )
        assert (
            0
            < layout_weights.objective.iloc[0]
            < layout_weights.n_train.iloc[0] * np.log(2)
        )


def test_retrain_and_serve_accounts_for_every_entry_and_request(spark, medium_dir):
    (result,) = training.retrain_and_serve(spark, medium_dir).collect()
    entries = run_sql(
        "SELECT DISTINCT entry_id, taken FROM diary_entries JOIN patients USING (patient_id)",
        medium_dir,
    )
    taken = entries.to_pandas().taken
    is_valid = (
        run_sql(f"{VALIDATED_REQUESTS_CTE} SELECT valid FROM checked", medium_dir)
        .to_pandas()
        .valid
    )
    assert (result.train_rows, result.train_rows + result.test_rows) == (
        len(taken) * 4 // 5,
        len(taken),
    )
    assert (result.answered, result.rejected) == (is_valid.sum(), (~is_valid).sum())
    assert 0 < result.predicted_taken < result.answered
    assert result.f1 > always_positive_f1((taken == 1).sum(), taken.isin([0, 1]).sum())


def test_logistic_grid_search(spark, medium_dir):
    assert_valid_search_report(
        to_pandas(training.grid_search_logistic(spark, medium_dir)), 3, medium_dir
    )


def test_grid_search_resumes_from_previous_run(spark, medium_dir):
    report = to_pandas(training.grid_search_resume(spark, medium_dir))
    assert_valid_search_report(report, 6, medium_dir)
    assert set(report.run) == {1, 2}


def test_random_forest_grid_search(spark, medium_dir):
    assert_valid_search_report(
        to_pandas(training.grid_search_forest(spark, medium_dir)), 9, medium_dir
    )


def test_boosted_trees_grid_search(spark, medium_dir):
    assert_valid_search_report(
        to_pandas(training.grid_search_boosted(spark, medium_dir)), 27, medium_dir
    )


@pytest.mark.parametrize(
    ("query", "candidates"),
    [
        pytest.param(training.compare_untuned_models, [1] * 5, id="untuned"),
        pytest.param(training.train_compare_save, [3, 9, 27, 27, 27], id="tuned"),
    ],
)
def test_every_family_beats_always_positive_baseline(
    spark, medium_dir, query, candidates
):
    models = to_pandas(query(spark, medium_dir)).sort_values(
        "position", ignore_index=True
    )
    assert list(zip(models.model, models.candidates)) == list(
        zip(FAMILY_NAMES, candidates)
    )
    assert (models.tp + models.fp + models.fn + models.tn == models.n_test).all()
    assert (models.f1 > always_positive_f1(models.positives, models.n_test)).all()
    assert list(models.index[models.is_best]) == [models.f1.idxmax()]

"""Tests for learners, hyperparameter search and training jobs on small synthetic datasets with a known signal."""

import json

import numpy as np
import pytest
from dosetrail.functions.sql import with_expressions
from dosetrail.ml.classifier import Classifier, PreparedRows, apply_models
from dosetrail.ml.families import FAMILIES, FAMILY_NAMES, get_family
from dosetrail.ml.preprocessing import BasicPreprocessor
from dosetrail.ml.search import (
    CrossValidation,
    FoldScore,
    SearchSettings,
    get_pending_fits,
    rank_candidates,
    build_score_table,
)
from dosetrail.operators.features import FeatureRoles, derive_features
from dosetrail.operators.splits import assign_folds
from dosetrail.plans.training import (
    compare_and_save,
    default_preprocessor,
    fit_logistic_weights,
    tune_models,
)
from dosetrail.queries.training import train_without_leaks
from dosetrail.schema import LEAKING_FEATURES
from dosetrail.workspace import create_inline_table
from tests.brute_force import collect_as_matrix, solve_logistic_weights
from tests.helpers import compute_roc_auc, column, make_table, collect_sorted_tuples

NUMERIC_FEATURES = ("noise", "signal", "more_noise")
SCALING_PREPROCESSOR = BasicPreprocessor(FeatureRoles(NUMERIC_FEATURES), zero_fill=True)


def make_synthetic_training_data(spark, num_rows, seed):
    """Generate rows whose label is a noisy function of ``signal``. The last two rows have no valid label."""
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(num_rows, 3))
    labels = [
        *(values[:-2, 1] + rng.normal(scale=0.4, size=num_rows - 2) > -0.7)
        .astype(int)
        .tolist(),
        None,
        9,
    ]
    records = [
        (key, label, *features)
        for key, (label, features) in enumerate(zip(labels, values.tolist()))
    ]
    return create_inline_table(
        spark,
        records,
        "row_id long, taken int, noise double, signal double, more_noise double",
    )


def make_stress_driven_days(spark, num_rows):
    """Generate raw patient days where high stress alone determines a missed dose."""
    ages = [40 + n % 7 if n % 11 else None for n in range(num_rows)]
    days = [
        {"stress_level": 1 + n % 9, "taken": int(n % 9 < 6), "age": age}
        for n, age in enumerate(ages)
    ]
    return make_table(spark, "patient_days", days)


@pytest.fixture(scope="module")
def prepared(spark):
    return PreparedRows.of(
        SCALING_PREPROCESSOR,
        make_synthetic_training_data(spark, 402, 1),
        make_synthetic_training_data(spark, 202, 2),
    )


def predict_held_out_probabilities(prepared, model):
    return column(
        prepared.predict_held_out(Classifier(prepared.preprocessing, model)),
        "probability",
    )


def test_default_grid_sizes_and_candidate_ids():
    assert [len(family.candidates()) for family in FAMILIES] == [3, 9, 27, 27, 27]
    assert get_family("random_forest").candidates()[2] == {
        "max_depth": None,
        "trees": 100,
    }
    assert get_family("boosted_plain").candidates()[4] == {
        "learning_rate": 0.01,
        "max_depth": 5,
        "rounds": 50,
    }
    assert get_family("boosted_subsampled").candidates()[4] == {
        "learning_rate": 0.01,
        "max_depth": 3,
        "rounds": 100,
    }


def test_tree_family_candidates_share_one_fit_per_fold():
    assert [len(get_pending_fits(family, SearchSettings())) for family in FAMILIES] == [
        15,
        5,
        5,
        5,
        5,
    ]
    completed = {
        (candidate_id, fold) for candidate_id in range(1, 10) for fold in range(5)
    } - {(4, 2), (6, 2)}
    (fit,) = get_pending_fits(get_family("random_forest"), SearchSettings(), completed)
    assert (fit.fold, list(fit.candidates)) == (2, [4, 6])


def test_invalid_arguments_raise_before_fitting(spark):
    unreadable_df = spark.range(1).selectExpr(
        "id AS row_id", "int(raise_error('was read')) AS taken"
    )
    with pytest.raises(ValueError, match="Unknown model family"):
        tune_models(["logistic_regression", "perceptron"], unreadable_df)
    with pytest.raises(ValueError, match="exactly: c"):
        tune_models(
            ["logistic_regression"],
            unreadable_df,
            settings=SearchSettings(grids={"logistic_regression": {}}),
        )
    with pytest.raises(ValueError, match="pulse"):
        default_preprocessor(unreadable_df, exclude=["pulse"])


def test_ranking_breaks_ties_by_lowest_candidate_id(spark):
    true_positives = {1: (0, 0), 2: (3, 4), 3: (3, 4)}
    scores = [
        FoldScore("m", candidate_id, fold, 4, 1, true_positives[candidate_id][fold], 0)
        for candidate_id in true_positives
        for fold in (0, 1)
    ]
    ranked_df = (
        rank_candidates(build_score_table(spark, scores))
        .select("candidate", "mean_f1", "is_best")
        .distinct()
    )
    assert collect_sorted_tuples(ranked_df) == [
        (1, 0, False),
        (2, (6 / 7 + 1) / 2, True),
        (3, (6 / 7 + 1) / 2, False),
    ]


@pytest.mark.parametrize("family", FAMILIES[1:], ids=FAMILY_NAMES[1:])
def test_tree_models_learn_the_synthetic_signal(spark, prepared, family):
    classifier = prepared.fit(
        family, **{"rounds" if "rounds" in family.grid else "trees": 10}
    )
    scored_df = prepared.predict_held_out(classifier)
    assert (
        compute_roc_auc(column(scored_df, "taken"), column(scored_df, "probability"))
        > 0.9
    )
    top_features_df = classifier.top_features(spark)
    assert column(top_features_df, "feature")[0] == "num__signal"
    assert sum(column(top_features_df, "importance")) == pytest.approx(1)


def test_linear_model_has_no_feature_importances(spark, prepared):
    assert (
        prepared.fit(get_family("logistic_regression")).top_features(spark).count() == 0
    )


@pytest.mark.parametrize(
    ("name", "grid"),
    [
        (
            "boosted_subsampled",
            {"max_depth": [2, 3], "rounds": [3, 6], "learning_rate": [0.1]},
        ),
        ("random_forest", {"max_depth": [2, None], "trees": [3, 30]}),
    ],
)
def test_shared_fit_matches_individual_candidate_fits(prepared, name, grid):
    family = get_family(name)
    candidates = list(family.candidates(grid).values())
    shared_predictions_df = apply_models(
        prepared.fit_all(family, candidates), prepared.held_out
    )
    expected = [
        predict_held_out_probabilities(
            prepared, prepared.fit(family, **candidate).model
        )
        for candidate in candidates
    ]
    assert [
        column(shared_predictions_df.filter(f"place = {model_index}"), "probability")
        for model_index in range(4)
    ] == expected
    assert len(set(map(tuple, expected))) == 4


def test_fit_is_independent_of_partitioning_and_held_out_rows(spark, prepared):
    forest = get_family("random_forest")
    repartitioned = PreparedRows.of(
        SCALING_PREPROCESSOR, make_synthetic_training_data(spark, 402, 1).repartition(7)
    )
    expected = predict_held_out_probabilities(
        prepared, prepared.fit(forest, trees=5).model
    )
    assert predict_held_out_probabilities(
        prepared, repartitioned.fit(forest, trees=5).model
    ) == pytest.approx(expected)


def test_cross_validation_matches_reference_implementation(spark):
    df = make_synthetic_training_data(spark, 242, 3).withColumnRenamed(
        "taken", "outcome"
    )
    settings = SearchSettings(
        target="outcome", folds=3, grids={"logistic_regression": {"c": [0.01, 5]}}
    )
    scores = CrossValidation(df, SCALING_PREPROCESSOR, settings).run(
        get_pending_fits(FAMILIES[0], settings)
    )

    _, rows = collect_as_matrix(
        assign_folds(df, "row_id", "outcome", 3), ["fold", "outcome", *NUMERIC_FEATURES]
    )
    expected = []
    for candidate_id, c in enumerate([0.01, 5], 1):
        for fold in range(3):
            is_validation = rows[:, 0] == fold
            labels = rows[:, 1]
            scaled = (rows[:, 2:] - rows[~is_validation, 2:].mean(axis=0)) / rows[
                ~is_validation, 2:
            ].std(axis=0)
            weights = solve_logistic_weights(
                scaled[~is_validation], labels[~is_validation], c
            )
            predicted, actual = (
                weights[0] + scaled[is_validation] @ weights[1:] > 0,
                labels[is_validation] == 1,
            )
            counts = [
                mask.sum()
                for mask in (actual, ~actual, predicted & actual, predicted & ~actual)
            ]
            expected.append(("logistic_regression", candidate_id, fold, *counts))
    assert sorted(scores) == expected


def test_single_class_input_produces_no_weights(spark):
    assert (
        fit_logistic_weights(
            make_synthetic_training_data(spark, 20, 1).filter("taken != 0"),
            SCALING_PREPROCESSOR,
            [1.0],
        ).count()
        == 0
    )


def test_preprocessor_omits_excluded_features(spark):
    names = default_preprocessor(
        derive_features(make_stress_driven_days(spark, 1)), exclude=LEAKING_FEATURES
    ).roles.names
    assert len(names) == 28
    assert not [
        name
        for name in names
        if name.startswith("bp_") or name in ("time_taken_min", "time_deviation")
    ]


def test_leakage_free_model_ignores_dose_times_and_blood_pressure(spark, tmp_path):
    days_df = make_stress_driven_days(spark, 45)
    leakage_exprs = {
        "time_taken": "IF(taken = 1, '08:01', NULL)",
        "blood_pressure_systolic": "170 - 50 * taken",
    }
    leakage_exprs["blood_pressure_diastolic"] = "int(row_id)"

    def train_and_predict(data_dir, df):
        for table_name in ("patient_days", "holdout_days"):
            df.write.parquet(f"{data_dir}/{table_name}.parquet")
        return column(train_without_leaks(spark, str(data_dir)), "probability")

    assert train_and_predict(tmp_path / "plain", days_df) == train_and_predict(
        tmp_path / "leaky", with_expressions(days_df, leakage_exprs)
    )


def test_comparison_rejects_inputs_missing_target_or_time_column(spark, tmp_path):
    days_df = make_stress_driven_days(spark, 9)
    for splits in [
        (days_df.drop("taken"), days_df),
        (days_df, days_df.drop("taken")),
        (days_df, days_df.drop("time_taken")),
    ]:
        with pytest.raises(ValueError, match="lacks required columns"):
            compare_and_save(*splits, str(tmp_path))


def test_nothing_is_saved_when_no_model_has_positive_f1(spark, tmp_path):
    days_df = make_stress_driven_days(spark, 36)
    settings = SearchSettings(folds=2, grids={"logistic_regression": {"c": [1]}})
    with pytest.raises(ValueError, match="F1 above 0"):
        compare_and_save(
            days_df,
            days_df.filter("taken = 0"),
            str(tmp_path),
            ["logistic_regression"],
            settings,
        )
    assert not list(tmp_path.iterdir())

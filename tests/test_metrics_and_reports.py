"""Metrics and reports checked against hand-computed results, and error bounds of approximate aggregations."""

from datetime import datetime

import numpy as np
import pytest

from dosetrail.operators import adherence, metrics, profiling
from dosetrail.operators.features import FeatureRoles, derive_features
from dosetrail.queries.inputs import load_training_features
from dosetrail.queries.reports import dose_delay_quantiles
from dosetrail.workspace import create_inline_table
from tests.helpers import assert_same_rows, make_table, collect_sorted_tuples


def make_predictions_df(spark, **models):
    rows = [
        (name, *pair)
        for name, counts in models.items()
        for pair, count in counts.items()
        for _ in range(count)
    ]
    return create_inline_table(
        spark, rows, "model_name string, actual int, predicted int"
    )


def make_patient_day_features(spark, rows):
    return derive_features(make_table(spark, "patient_days", rows))


def test_binary_metrics(spark):
    predictions_df = make_predictions_df(
        spark,
        fair={(1, 1): 6, (1, 0): 1, (0, 1): 2, (0, 0): 1},
        silent={(1, 0): 1, (1, 7): 1, (0, 7): 2},
    )
    assert collect_sorted_tuples(metrics.compute_binary_metrics(predictions_df)) == [
        ("fair", 10, 6, 2, 1, 1, 0.7, 0.75, 6 / 7, 0.8),
        ("silent", 4, 0, 0, 2, 0, 0, 0, 0, 0),
    ]


def test_best_model_breaks_ties_by_position_and_requires_positive_f1(spark):
    scores_df = create_inline_table(
        spark, [(3, 0.9), (2, 0.9), (1, 0.8), (0, 0.0)], "position int, f1 double"
    )
    assert collect_sorted_tuples(
        metrics.select_best_model(scores_df, ["position"])
    ) == [(2, 0.9)]
    assert (
        metrics.select_best_model(scores_df.where("f1 = 0"), ["position"]).count() == 0
    )


def test_reports_include_unexpected_codes_as_classes(spark):
    predictions_df = make_predictions_df(spark, m={(1, 1): 3, (1, 7): 1})
    assert collect_sorted_tuples(
        metrics.build_confusion_matrix(predictions_df).drop("model_name")
    ) == [(1, 1, 3), (1, 7, 1), (7, 1, 0), (7, 7, 0)]
    expected = [
        ("1", 1.0, 0.75, 6 / 7, 4),
        ("7", 0.0, 0.0, 0.0, 0),
        ("accuracy", None, None, 0.75, 4),
        ("macro avg", 0.5, 0.375, 3 / 7, 4),
        ("weighted avg", 1.0, 0.75, 6 / 7, 4),
    ]
    assert_same_rows(
        collect_sorted_tuples(
            metrics.build_classification_report(predictions_df).drop("model_name")
        ),
        expected,
    )


def test_pairwise_comparison_uses_latest_prediction_per_model(spark):
    log_rows = [
        {
            "row_id": 1,
            "model_name": "a",
            "predicted": 1,
            "scored_at": datetime(2026, 2, 1),
        },
        {"row_id": 1, "model_name": "a", "predicted": 0},
        {"row_id": 1, "model_name": "B", "predicted": 1},
        {"row_id": 1, "model_name": "B", "predicted": 0},
        {
            "row_id": 1,
            "model_name": "B",
            "predicted": None,
            "scored_at": datetime(2026, 3, 1),
        },
        {"row_id": 2, "model_name": "alone", "predicted": 1},
    ]
    predictions_df = metrics.join_predictions_to_labels(
        make_table(spark, "prediction_log", log_rows),
        make_patient_day_features(spark, [{}, {}]),
    )
    assert collect_sorted_tuples(metrics.compare_models_pairwise(predictions_df)) == [
        ("B", "a", 1, 0, 0, 0, 1, 0)
    ]


def test_median_dose_time_uses_lower_median_across_midnight(spark):
    rows = [
        {"scheduled_time": "23:30", "time_taken": clock}
        for clock in ("23:20", "00:10", "00:20", "01:00")
    ]
    patients_df = make_table(spark, "patients", [{"scheduled_time": "23:45"}, {}])
    assert collect_sorted_tuples(
        adherence.compute_median_dose_times(
            make_patient_day_features(spark, rows), patients_df
        )
    ) == [(1, 4, 40, "00:25")]


def test_medication_join_truncates_fractional_strengths(spark):
    strengths = [12.5, 12.9, float("nan"), 1e300]
    medications_df = make_table(
        spark, "medications", [{"strength_mg": strength} for strength in strengths]
    )
    summary_df = adherence.summarize_adherence_by_medication(
        make_patient_day_features(
            spark, [{"dose_mg": dose} for dose in (12, 13, 0, None)]
        ),
        medications_df,
    )
    expected = [(0, False, 1), (12, True, 1), (13, False, 1), (None, False, 1)]
    assert (
        collect_sorted_tuples(summary_df.select("dose_mg", "listed", "days"))
        == expected
    )


def test_class_separation_counts_ties_as_half(spark):
    rows = [
        (1, 2.0, 5.0, 1.0),
        (1, 1.00000001, 5.0, 1.0),
        (0, 1.0, 5.0, None),
        (0, 3.0, 5.0, None),
        (9, 0.0, 0.0, 0.0),
    ]
    df = create_inline_table(
        spark, rows, "taken int, a double, constant double, leak double"
    )
    assert collect_sorted_tuples(
        profiling.compute_class_separation(df, ["a", "constant", "leak"])
    ) == [
        ("a", 0, 0, 1.5 / 4),
        ("constant", 0, 0, 0.5),
        ("leak", 0, 1, None),
    ]


def test_out_of_fold_statistics_exclude_held_out_fold(spark):
    df = create_inline_table(
        spark,
        [(0, 0.1, 9.0)] * 3 + [(1, 5.0, None), (1, 7.0, None)],
        "fold int, a double, b double",
    )
    assert collect_sorted_tuples(
        profiling.compute_out_of_fold_statistics(df, ["a", "b"], 2)
    ) == [
        (0, "a", 2, 6, 1, 6, 1),
        (0, "b", 0, None, None, None, None),
        (1, "a", 3, 0.1, 0, 0.1, 0),
        (1, "b", 3, 9, 0, 9, 0),
    ]


def test_profile_of_empty_table_has_one_row_per_feature(spark):
    profile_df = profiling.profile_features(
        {"test": make_patient_day_features(spark, [])},
        FeatureRoles(("age",), ("occupation",)),
    )
    assert collect_sorted_tuples(profile_df) == [
        ("test", name, 0, 0, 0, None, None, None) for name in ("age", "occupation")
    ]


def assert_near_quantile(values, quantile, estimate):
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_approximate_delay_statistics_are_within_error_bounds(spark, medium_dir):
    doses_df = load_training_features(spark, medium_dir).where(
        "taken = 1 AND time_deviation IS NOT NULL"
    )
    by_medication = (
        doses_df.toArrow()
        .to_pandas()
        .fillna({"medication_name": "missing"})
        .groupby("medication_name")
    )
    rows = dose_delay_quantiles(spark, medium_dir).collect()
    assert len(rows) == by_medication.ngroups
    for row in rows:
        medication_doses = by_medication.get_group(row.medication_name)
        assert row.doses == len(medication_doses)
        assert row.patients == pytest.approx(
            medication_doses.patient_id.nunique(), rel=0.05, abs=2
        )
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert_near_quantile(
                np.asarray(medication_doses.time_deviation), quantile, estimate
            )


def test_patient_count_excludes_null_patient_ids(spark):
    quantiles_df = adherence.estimate_delay_quantiles(
        make_patient_day_features(spark, [{"patient_id": None}])
    )
    assert collect_sorted_tuples(quantiles_df) == [("Quenzapril", 1, 0, 20, 20, 20)]

"""End-to-end query tests on small tables with hand-computed expected results."""

import math
from datetime import date

import pytest

from dosetrail.queries import evaluation, files, reports, scoring
from dosetrail.schema import CATEGORICAL_FEATURES
from tests.helpers import (
    DEFAULT_ROW,
    assert_same_rows,
    make_csv_text,
    make_table,
    make_request_body,
    collect_sorted_tuples,
    write_linear_model,
)

STAGE_1 = "hypertension_stage_1"
MONDAY = date(2026, 1, 5)
TUESDAY = date(2026, 1, 6)

# The default row is a senior patient who took the dose 20 minutes late, with a blood pressure of 140/80.
DAYS = [
    {},
    {"taken": 0, "time_taken": "None", "blood_pressure_diastolic": 95},
    {"taken": 9, "time_taken": "07:50", "obs_date": TUESDAY},
    {"taken": 1, "time_taken": "08:50", "gender": None, "patient_id": 99},
    {
        "taken": None,
        "time_taken": None,
        "age": None,
        "blood_pressure_systolic": 120,
        "patient_id": 2,
    },
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given table rows, using a model with margin ``5 - stress_level``."""

    def run_query(query, **tables):
        write_linear_model(spark, tmp_path / "model_terms.parquet")
        for name, rows in tables.items():
            make_table(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
        return query(spark, str(tmp_path))

    return run_query


def test_adherence_by_band(run):
    expected = [
        (STAGE_1, "senior", 4, 3, 2 / 3, (20 - 10 + 50) / 3),
        ("normal", "missing", 1, 0, None, None),
    ]
    assert (
        collect_sorted_tuples(run(reports.adherence_by_band, patient_days=DAYS))
        == expected
    )


def test_adherence_by_factor(run):
    adherence_df = run(reports.adherence_by_factor, patient_days=DAYS)
    assert collect_sorted_tuples(adherence_df.filter("factor = 'gender'")) == [
        ("gender", "1", 2, 0.5, 0.5),
        ("gender", "missing", 1, 1, 0),
    ]
    assert [
        days
        for _, days in collect_sorted_tuples(adherence_df.groupBy("factor").sum("days"))
    ] == [3] * 19


def test_patient_adherence(run):
    holdout_rows = [{"taken": 0, "obs_date": None}]
    summary_df = run(
        reports.patient_adherence,
        patient_days=DAYS,
        holdout_days=holdout_rows,
        patients=[{}, {}, {}],
    )
    assert collect_sorted_tuples(summary_df) == [
        (1, 4, 1, 2, 1, 1 / 3, (20 - 10 + 20) / 3, MONDAY),
        (2, 1, 0, 0, 0, None, None, None),
        (3, 0, 0, 0, 0, None, None, None),
    ]


def test_missed_dose_risk_top(run):
    entries = [
        {"patient_id": patient_id, "stress_level": 9 if patient_id > 10 else 5}
        for patient_id in range(1, 13)
    ]
    entries += [
        {"patient_id": 11, "stress_level": 1},
        {"patient_id": 99, "stress_level": 9},
        {"obs_date": TUESDAY},
    ]
    expected = [
        (MONDAY, 1, 12, 12, 1 / (1 + math.exp(-4))),
        (TUESDAY, 1, 1, 15, 1 / (1 + math.exp(2))),
    ]
    expected += [
        (MONDAY, patient_id + 1, patient_id, patient_id, 0.5)
        for patient_id in range(1, 10)
    ]
    assert_same_rows(
        collect_sorted_tuples(
            run(reports.missed_dose_risk_top, diary_entries=entries, patients=[{}] * 12)
        ),
        expected,
    )


def test_metrics_by_cohort(run):
    holdout_rows = [{}, {"taken": 0}, {"age": None}, {"taken": 9}]
    predictions = [
        {"model_name": "m", "row_id": row_id, "predicted": predicted}
        for row_id, predicted in enumerate([1, 0, 0, 1], 1)
    ]
    expected = [
        ("m", age_group, bp_category, *metrics)
        for age_group, metrics in [
            ("senior", (2, 1.0, 1.0, 1.0, 1.0, 2 / 3)),
            ("missing", (1, 0.0, 0.0, 0.0, 0.0, 1.0)),
            ("all", (3, 2 / 3, 1.0, 0.5, 2 / 3, 0.8)),
        ]
        for bp_category in (STAGE_1, "all")
    ]
    assert_same_rows(
        collect_sorted_tuples(
            run(
                evaluation.metrics_by_cohort,
                holdout_days=holdout_rows,
                prediction_log=predictions,
            )
        ),
        expected,
    )


def test_unseen_categories(run):
    defaults = {name: DEFAULT_ROW.get(name) for name in CATEGORICAL_FEATURES}
    defaults = {
        name: f'"{value}"'
        for name, value in (
            defaults | {"bp_category": STAGE_1, "age_group": "senior"}
        ).items()
    }
    overrides = [{}, {"occupation": '"N/A"'}, {"occupation": '"Pilot"', "age": "null"}]
    requests = [
        {"body": make_request_body(**defaults | override)} for override in overrides
    ]
    holdout_rows = [{}, {}, {}, {"occupation": "clerical"}]
    unseen_df = run(
        scoring.unseen_categories,
        patient_days=[{}],
        holdout_days=holdout_rows,
        score_requests=requests,
    )
    expected = [
        ("requests", "occupation", "missing", 1, 0.5),
        ("test", "occupation", "clerical", 1, 0.25),
    ]
    assert collect_sorted_tuples(unseen_df) == expected


def test_score_upload_files(run):
    contents = [
        make_csv_text([{"stress_level": 9}, {"stress_level": "NA"}]),
        make_csv_text([{}], "taken"),
        make_csv_text([{}], "age"),
    ]
    scored_df = run(
        files.score_upload_files,
        upload_files=[{"content": content} for content in contents],
    )
    assert collect_sorted_tuples(scored_df) == [
        (1, 1, -4, 0, "Normal"),
        (1, 2, 0, 0, "Normal"),
        (2, 1, 2, 1, "Elevated"),
    ]


def test_build_feature_table_basic(run):
    missing_time_rows = [{"time_taken": "None", "taken": taken} for taken in (1, 0, "")]
    contents = [
        make_csv_text([{}, *missing_time_rows]),
        make_csv_text(missing_time_rows[1:2], "taken"),
        make_csv_text([{}], "blood_pressure_diastolic"),
    ]
    features_df = run(
        files.build_feature_table_basic,
        upload_files=[{"content": content} for content in contents],
    )
    expected = [
        (1, 1, 500, 1),
        (1, 2, 480, 1),
        (1, 3, 0, 0),
        (1, 4, 0, None),
        (2, 1, 480, None),
    ]
    assert (
        collect_sorted_tuples(
            features_df.select("file_id", "record_no", "time_taken_min", "taken")
        )
        == expected
    )

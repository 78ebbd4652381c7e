"""Scalar SQL functions and derivation of the full and basic feature sets."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dosetrail.functions.clock import clock_to_minutes, wrap_minute_offset, shift_clock
from dosetrail.functions.labels import DOSE_LABELS, class_label
from dosetrail.functions.sql import literal, quoted
from dosetrail.operators.features import (
    FeatureRoles,
    add_late_night_check,
    derive_basic_features,
    derive_features,
)
from dosetrail.schema import (
    BASIC_FEATURES,
    FEATURES,
    MISSING_MARKERS,
    PRESSURE_FEATURES,
)
from dosetrail.workspace import create_inline_table
from tests.helpers import column, make_table


def evaluate(spark, expression, schema, inputs):
    df = create_inline_table(
        spark,
        [(row_id, *values) for row_id, values in enumerate(inputs)],
        f"id int, {schema}",
    )
    return column(df.selectExpr("id", f"{expression} AS result"), "result")


def collect_derived_features(spark, rows, *columns, recipe=derive_features):
    features_df = recipe(make_table(spark, "patient_days", rows))
    return [
        tuple(row) for row in features_df.orderBy("row_id").select(*columns).collect()
    ]


def test_clock_to_minutes_parses_only_valid_times(spark):
    valid = {"09:30": 570, "00:00": 0, "23:59": 1439, "9:5": 545}
    invalid = [
        "24:00",
        "12:60",
        "009:30",
        "0930",
        "09:30:00",
        "None",
        "",
        " 09:30",
        "09:30\n",
        "０９：３０",
        None,
    ]
    minutes = evaluate(
        spark,
        clock_to_minutes("clock"),
        "clock string",
        [(text,) for text in [*valid, *invalid]],
    )
    assert minutes == [*valid.values(), *[None] * len(invalid)]


def test_shift_clock_wraps_at_midnight(spark):
    cases = {
        ("00:00", -15): "23:45",
        ("23:30", 45): "00:15",
        ("8:0", 0): "08:00",
        ("8:0", -3 * 1440 + 5): "08:05",
        ("23:59", 2**31 - 1): "02:06",
        (None, 5): None,
        ("25:00", 5): None,
        ("08:00", None): None,
    }
    assert evaluate(
        spark, shift_clock("clock", "step"), "clock string, step int", cases
    ) == list(cases.values())


def test_wrap_minute_offset_returns_shortest_signed_offset(spark):
    offsets = [(-1400.0,), (719.0,), (720.0,), (-720.0,), (-721.0,)]
    assert evaluate(spark, wrap_minute_offset("x"), "x double", offsets) == [
        40,
        719,
        -720,
        -720,
        719,
    ]


def test_class_label_maps_codes_to_labels(spark):
    codes = [(0,), (1,), (3,), (7,), (None,)]
    stages = ["Normal", "Elevated", "Hypertension Stage 2", "Unknown", "Unknown"]
    assert evaluate(spark, class_label("code"), "code int", codes) == stages
    assert evaluate(spark, class_label("code", DOSE_LABELS), "code int", codes[:3]) == [
        "missed",
        "taken",
        "Unknown",
    ]


@settings(max_examples=5, deadline=None)
@given(
    values=st.lists(st.text() | st.floats(allow_nan=False), min_size=20, max_size=40)
)
def test_literals_round_trip_through_sql(spark, values):
    values = [
        *values,
        "it's",
        "a\\",
        "\\n",
        "${env:HOME}",
        "100%_",
        "--",
        "/*",
        math.inf,
        5e-324,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_derive_features_handles_special_characters_in_column_names(spark):
    days_df = make_table(spark, "patient_days", [{}]).selectExpr(
        "*", f"'NA' AS {quoted('a.b `c`')}"
    )
    assert derive_features(days_df).first()["a.b `c`"] is None


def test_timing_features_do_not_wrap_at_midnight(spark):
    rows = [
        {"scheduled_time": "23:30", "time_taken": "00:10"},
        {"bed_time": "00:05", "time_taken": "None"},
    ]
    assert collect_derived_features(
        spark, rows, "time_deviation", "time_before_bed"
    ) == [(-1400, -60), (None, -475)]


def test_morning_and_evening_flag_boundaries(spark):
    rows = [
        {"scheduled_time": clock}
        for clock in ("11:59", "12:00", "17:59", "18:00", None)
    ]
    assert collect_derived_features(
        spark, rows, "is_morning_med", "is_evening_med"
    ) == [(1, 0), (0, 0), (0, 0), (0, 1), (0, 0)]


def test_blood_pressure_categories_include_upper_bound(spark):
    rows = [
        {"blood_pressure_systolic": value}
        for value in (None, 0, 120, 121, 140, 180, 181)
    ]
    stages = ["hypertension_stage_1", "hypertension_stage_2", "hypertensive_crisis"]
    assert [
        category for (category,) in collect_derived_features(spark, rows, "bp_category")
    ] == [None, None, "normal", "elevated", *stages]


def test_blood_pressure_features_and_abnormal_flag(spark):
    readings = [
        (140, 80),
        (141, 90),
        (140, 92),
        (None, 95),
        (None, 80),
        (2**31 - 1, -2),
    ]
    rows = [
        {"blood_pressure_systolic": systolic, "blood_pressure_diastolic": diastolic}
        for systolic, diastolic in readings
    ]
    assert collect_derived_features(
        spark, rows, "bp_pulse_pressure", "bp_mean_arterial", "bp_abnormal"
    ) == [
        (60, 100, 0),
        (51, 107, 1),
        (48, 108, 1),
        (None, None, 1),
        (None, None, 0),
        (None, (2**31 + 1) / 3 - 2, 1),
    ]


def test_age_groups_and_elderly_flag(spark):
    rows = [{"age": age} for age in (None, 0, 18, 65, 66, 81)]
    expected = [
        (None, 0),
        (None, 0),
        ("child", 0),
        ("senior", 1),
        ("elderly", 1),
        ("super_elderly", 1),
    ]
    assert collect_derived_features(spark, rows, "age_group", "is_elderly") == expected


def test_late_night_flag_boundaries(spark):
    rows = [
        {"bed_time": clock, "late_night": 1}
        for clock in ("22:59", "23:00", "03:59", "04:00", "late")
    ]
    flags = collect_derived_features(
        spark, rows, "late_by_clock", "agrees", recipe=add_late_night_check
    )
    assert flags == [(0, False), (1, True), (1, True), (0, False), (0, None)]


def test_exact_missing_markers_and_non_finite_numbers_become_null(spark):
    non_markers = ["none", " None", "NA ", "missing"]
    occupations = collect_derived_features(
        spark,
        [{"occupation": text} for text in [*MISSING_MARKERS, *non_markers]],
        "occupation",
    )
    assert [text for (text,) in occupations] == [None] * len(
        MISSING_MARKERS
    ) + non_markers
    numeric_rows = [
        {"sleep_hours": value} for value in (math.nan, math.inf, -math.inf, 0.0)
    ]
    assert collect_derived_features(spark, numeric_rows, "sleep_hours") == [
        (None,),
        (None,),
        (None,),
        (0,),
    ]


def test_derived_features_have_expected_roles(spark):
    roles = FeatureRoles.of(
        derive_features(make_table(spark, "patient_days", [])).columns
    )
    assert roles == FeatureRoles.of(FEATURES)
    assert [len(roles.numeric), len(roles.categorical), len(roles.binary)] == [25, 7, 4]


def test_time_columns_are_always_required_and_target_only_for_training(spark):
    days_df = make_table(spark, "patient_days", [{}])
    with pytest.raises(ValueError, match="bed_time"):
        derive_features(days_df.drop("bed_time"))
    with pytest.raises(ValueError, match="taken"):
        derive_features(days_df.drop("taken"), training=True)
    assert derive_features(days_df.drop("taken")).count() == 1


def test_blood_pressure_and_age_columns_are_optional(spark):
    days_df = make_table(spark, "patient_days", [{}])
    output_columns = set(
        derive_features(days_df.drop("blood_pressure_systolic", "age")).columns
    )
    assert "blood_pressure_diastolic" in output_columns
    assert not output_columns & {*PRESSURE_FEATURES, "age_group", "is_elderly"}
    assert (
        "blood_pressure_systolic"
        not in derive_features(days_df.drop("blood_pressure_diastolic")).columns
    )


def test_basic_features_impute_all_missing_dose_times(spark):
    rows = [{"time_taken": "None", "taken": taken} for taken in (1, 0, None, 9)]
    rows += [{"time_taken": None, "scheduled_time": "noon"}, {"taken": 0}]
    days_df = make_table(spark, "patient_days", rows)
    assert column(derive_basic_features(days_df), "time_taken_min") == [
        480,
        0,
        0,
        0,
        0,
        500,
    ]
    assert column(derive_basic_features(days_df.drop("taken")), "time_taken_min") == [
        480,
        480,
        480,
        480,
        0,
        500,
    ]
    assert set(FeatureRoles.of(derive_basic_features(days_df).columns).names) == set(
        BASIC_FEATURES
    )

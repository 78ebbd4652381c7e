"""DuckDB SQL equivalents of the feature engineering and fold assignment queries."""

from collections.abc import Iterable

from dosetrail.schema import (
    PASSTHROUGH_FEATURES,
    CATEGORICAL_FEATURES,
    FEATURES,
    MISSING_MARKERS,
    RAW_COLUMNS,
)

MISSING_MARKER_LIST = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
FEATURE_LIST = ", ".join(FEATURES)


def time_to_minutes_sql(time_col: str) -> str:
    """Build an expression that converts an HH:MM time to minutes since midnight, or null if invalid."""
    hour, minute = (
        f"try_cast(split_part({time_col}, ':', {part}) AS int)" for part in (1, 2)
    )
    is_valid = f"regexp_full_match({time_col}, '[0-9][0-9]?:[0-9][0-9]?') AND {hour} < 24 AND {minute} < 60"
    return f"(CASE WHEN {is_valid} THEN {hour} * 60 + {minute} END)::double"


def shift_time_sql(time_col: str, offset: str) -> str:
    """Build an expression that shifts an HH:MM time by a signed offset in minutes."""
    shifted_ts = f"timestamp '2000-01-01' + to_minutes({time_to_minutes_sql(time_col)}::bigint + {offset})"
    return f"strftime({shifted_ts}, '%H:%M')"


def normalize_missing_sql(table: str) -> str:
    """Build a subquery that replaces missing-value markers, NaN and infinities in raw columns with null."""
    valid_predicates = {
        "string": "{} NOT IN (" + MISSING_MARKER_LIST + ")",
        "double": "isfinite({})",
    }
    columns = [
        f"CASE WHEN {valid_predicates[dtype].format(name)} THEN {name} END AS {name}"
        for name, dtype in RAW_COLUMNS.items()
        if dtype in valid_predicates
    ]
    return f"(SELECT * REPLACE ({', '.join(columns)}) FROM {table})"


DERIVED_FEATURE_EXPRS = """
    time_taken_min - scheduled_time_min AS time_deviation,
    bed_time_min - scheduled_time_min AS time_before_bed,
    coalesce(scheduled_time_min < 720, false)::int AS is_morning_med,
    coalesce(scheduled_time_min >= 1080, false)::int AS is_evening_med,
    bp_systolic - bp_diastolic AS bp_pulse_pressure,
    bp_diastolic + (bp_systolic - bp_diastolic) / 3 AS bp_mean_arterial,
    CASE WHEN bp_systolic > 180 THEN 'hypertensive_crisis' WHEN bp_systolic > 140 THEN 'hypertension_stage_2'
         WHEN bp_systolic > 130 THEN 'hypertension_stage_1' WHEN bp_systolic > 120 THEN 'elevated'
         WHEN bp_systolic > 0 THEN 'normal' END AS bp_category,
    coalesce(bp_systolic > 140 OR bp_diastolic > 90, false)::int AS bp_abnormal,
    CASE WHEN age > 80 THEN 'super_elderly' WHEN age > 65 THEN 'elderly' WHEN age > 50 THEN 'senior'
         WHEN age > 30 THEN 'middle_aged' WHEN age > 22 THEN 'adult' WHEN age > 18 THEN 'young_adult'
         WHEN age > 0 THEN 'child' END AS age_group,
    coalesce(age >= 65, false)::int AS is_elderly"""


def derive_features_sql(table: str) -> str:
    """Build a subquery that adds the full feature set to raw rows."""
    return f"""(SELECT *, {DERIVED_FEATURE_EXPRS} FROM (
        SELECT *, {time_to_minutes_sql("scheduled_time")} AS scheduled_time_min, {time_to_minutes_sql("time_taken")} AS time_taken_min,
            {time_to_minutes_sql("bed_time")} AS bed_time_min,
            blood_pressure_systolic AS bp_systolic, blood_pressure_diastolic AS bp_diastolic
        FROM {normalize_missing_sql(table)}))"""


def derive_basic_features_sql(
    table: str, key_cols: str = "row_id", taken_predicate: str = "taken = 1"
) -> str:
    """Build a subquery that returns the key columns, basic (legacy) features and target from raw rows."""
    return f"""(SELECT {key_cols}, {", ".join(PASSTHROUGH_FEATURES)}, {time_to_minutes_sql("scheduled_time")} AS scheduled_time_min,
        coalesce({time_to_minutes_sql("time_taken")}, if({taken_predicate}, scheduled_time_min, NULL), 0) AS time_taken_min,
        {time_to_minutes_sql("bed_time")} AS bed_time_min, taken
        FROM {normalize_missing_sql(table)})"""


def cells(
    table: str, features: Iterable[str], dtype: str, id_cols: str = "row_id"
) -> str:
    """Build a subquery that unpivots the given features into ``feature`` and ``value`` columns."""
    names = ", ".join(f"'{name}'" for name in features)
    values = ", ".join(f"{name}::{dtype}" for name in features)
    return f"(SELECT {id_cols}, unnest([{names}]) AS feature, unnest([{values}]) AS value FROM {table})"


def unpivot_categories_sql(table: str, id_cols: str = "row_id") -> str:
    """Build a subquery that unpivots the categorical features and fills nulls with 'missing'."""
    unpivoted = cells(table, CATEGORICAL_FEATURES, "varchar", id_cols)
    return f"(SELECT * REPLACE (coalesce(value, 'missing') AS value) FROM {unpivoted})"


TRAINING = derive_features_sql("patient_days")
HOLDOUT = derive_features_sql("holdout_days")

ENGINEERED_FEATURES = f"SELECT row_id, {FEATURE_LIST}, taken FROM {TRAINING}"

BASIC_ENGINEERED_FEATURES = f"SELECT * FROM {derive_basic_features_sql('patient_days')}"

DOSE_TIMING = f"""
SELECT row_id, scheduled_time_min, time_taken_min, bed_time_min, time_deviation, time_before_bed,
    is_morning_med, is_evening_med
FROM {TRAINING}"""

BLOOD_PRESSURE = f"""
SELECT row_id, bp_systolic, bp_diastolic, bp_pulse_pressure, bp_mean_arterial, bp_category, bp_abnormal
FROM {TRAINING}"""

AGE_GROUPS = f"SELECT row_id, age_group, is_elderly FROM {TRAINING}"

LATE_NIGHTS = f"""
SELECT row_id, coalesce(late, 0) AS late_by_clock, late_night = late AS agrees
FROM (SELECT *, ({time_to_minutes_sql("bed_time")} NOT BETWEEN 240 AND 1379)::int AS late FROM patient_days)"""

REMINDER_TIMES = f"""
SELECT patient_id, {shift_time_sql("scheduled_time", "reminder_offset_min")} AS reminder_time FROM patients"""

STRATIFIED_FOLDS = """
WITH known AS (
    SELECT row_id, taken, min(row_id) OVER (PARTITION BY taken) AS first_id
    FROM patient_days WHERE taken IN (0, 1)),
dealt AS (
    SELECT row_id, taken, (row_number() OVER (ORDER BY first_id, row_id) - 1) % 5 AS fold,
        row_number() OVER (PARTITION BY taken ORDER BY row_id) AS place
    FROM known),
seats AS (SELECT taken, fold, row_number() OVER (PARTITION BY taken ORDER BY fold) AS place FROM dealt)
SELECT row_id, taken, seats.fold::int AS fold FROM dealt JOIN seats USING (taken, place)"""

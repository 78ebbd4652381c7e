"""Names, types and roles of the columns that describe a patient-day."""

TARGET = "taken"

# Strings treated as missing values. They are matched exactly, without trimming.
MISSING_MARKERS = (
    "",
    "None",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Placeholder for missing categorical values.
MISSING_CATEGORY = "missing"

# Patient profile attributes, followed by the values the patient reports each day.
PATIENT_PROFILE_COLUMNS = {
    "age": "int",
    "gender": "int",
    "occupation": "string",
    "income_level": "string",
    "living_status": "string",
    "years_with_hypertension": "int",
    "comorbidities": "string",
    "medication_name": "string",
    "dose_mg": "int",
    "scheduled_time": "string",
    "salty_food_often": "int",
    "smoking_status": "int",
    "alcohol_habit": "int",
    "caffeine_habit": "int",
    "late_sleep_habit": "int",
}
DAILY_COLUMNS = {
    "taken": "int",
    "time_taken": "string",
    "blood_pressure_systolic": "int",
    "blood_pressure_diastolic": "int",
    "stress_level": "int",
    "bed_time": "string",
    "late_night": "int",
    "sleep_hours": "double",
    "sodium_intake_g": "double",
    "exercise_minutes": "int",
    "caffeine_mg": "int",
    "alcohol_ml": "int",
}
RAW_COLUMNS = PATIENT_PROFILE_COLUMNS | DAILY_COLUMNS

TIME_COLUMNS = ("scheduled_time", "time_taken", "bed_time")
PRESSURE_COLUMNS = ("blood_pressure_systolic", "blood_pressure_diastolic")
REPORTED_FLAGS = (
    "gender",
    "salty_food_often",
    "smoking_status",
    "alcohol_habit",
    "caffeine_habit",
    "late_sleep_habit",
    "late_night",
)

# Identifier, date and timestamp columns. They are never used as features.
METADATA_COLUMNS = (
    "row_id",
    "entry_id",
    "request_id",
    "patient_id",
    "file",
    "file_id",
    "record_no",
    "obs_date",
    "received_at",
)

# Raw columns used as features unchanged, followed by the derived features.
PASSTHROUGH_FEATURES = {
    name: dtype
    for name, dtype in RAW_COLUMNS.items()
    if name not in (TARGET, *TIME_COLUMNS, *PRESSURE_COLUMNS)
}
MINUTE_FEATURES = {f"{time_col}_min": "double" for time_col in TIME_COLUMNS}
TIMING_FEATURES = MINUTE_FEATURES | {
    "time_deviation": "double",
    "time_before_bed": "double",
    "is_morning_med": "int",
    "is_evening_med": "int",
}
PRESSURE_FEATURES = {
    "bp_systolic": "int",
    "bp_diastolic": "int",
    "bp_pulse_pressure": "int",
    "bp_mean_arterial": "double",
    "bp_category": "string",
    "bp_abnormal": "int",
}
AGE_FEATURES = {"age_group": "string", "is_elderly": "int"}

FEATURES = PASSTHROUGH_FEATURES | TIMING_FEATURES | PRESSURE_FEATURES | AGE_FEATURES
BASIC_FEATURES = PASSTHROUGH_FEATURES | MINUTE_FEATURES

CATEGORICAL_FEATURES = tuple(
    name for name, dtype in FEATURES.items() if dtype == "string"
)
BINARY_FEATURES = ("is_morning_med", "is_evening_med", "bp_abnormal", "is_elderly")
NUMERIC_FEATURES = tuple(
    name for name in FEATURES if name not in CATEGORICAL_FEATURES + BINARY_FEATURES
)

# Features that leak the target because they are recorded after the dose was due.
LEAKING_FEATURES = ("time_taken_min", "time_deviation", *PRESSURE_FEATURES)


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a name-to-type mapping to a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())

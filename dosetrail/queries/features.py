"""Feature engineering, shuffle, train/test split and fold queries over the training data."""

from pyspark.sql import DataFrame, SparkSession

from dosetrail.functions.clock import shift_clock
from dosetrail.operators.features import (
    add_age_features,
    add_dose_timing,
    add_late_night_check,
    add_pressure_features,
)
from dosetrail.operators.splits import (
    add_shuffle_position,
    assign_folds,
    split_train_test,
)
from dosetrail.queries.inputs import (
    load_basic_training_features,
    load_training_features,
)
from dosetrail.schema import (
    AGE_FEATURES,
    BASIC_FEATURES,
    FEATURES,
    PRESSURE_FEATURES,
    TARGET,
    TIMING_FEATURES,
)
from dosetrail.sources.tables import read_table


def dose_timing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return times in minutes, dose delay, time before bed and morning/evening flags for each patient-day."""
    return add_dose_timing(read_table(spark, data_dir, "patient_days")).select(
        "row_id", *TIMING_FEATURES
    )


def blood_pressure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pulse pressure, mean arterial pressure, category and abnormal flag for each patient-day."""
    patient_days = read_table(spark, data_dir, "patient_days")
    return add_pressure_features(patient_days).select("row_id", *PRESSURE_FEATURES)


def age_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age group and elderly flag for each patient-day."""
    return add_age_features(read_table(spark, data_dir, "patient_days")).select(
        "row_id", *AGE_FEATURES
    )


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 36 features and the target for each patient-day."""
    return load_training_features(spark, data_dir).select("row_id", *FEATURES, TARGET)


def engineer_features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24 basic (legacy) features and the target for each patient-day."""
    return load_basic_training_features(spark, data_dir).select(
        "row_id", *BASIC_FEATURES, TARGET
    )


def late_night_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a late-night flag from each bedtime and compare it with the self-reported flag."""
    patient_days = read_table(spark, data_dir, "patient_days")
    return add_late_night_check(patient_days).select(
        "row_id", "late_by_clock", "agrees"
    )


def clock_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's reminder time by adding their offset to the scheduled time."""
    reminder_expr = shift_clock("scheduled_time", "reminder_offset_min")
    return read_table(spark, data_dir, "patients").selectExpr(
        "patient_id", f"{reminder_expr} AS reminder_time"
    )


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient-day's position in a reproducible random order."""
    return add_shuffle_position(
        read_table(spark, data_dir, "patient_days").select("row_id"), "row_id"
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient-day to train or test using an exact 80/20 split of the seeded shuffle order."""
    split = split_train_test(read_table(spark, data_dir, "patient_days"), "row_id")
    return split.rows.selectExpr("row_id", "side", f"{split.train_rows}L AS n_train")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled patient-day to one of five folds, preserving class proportions."""
    return assign_folds(read_table(spark, data_dir, "patient_days"), "row_id").select(
        "row_id", TARGET, "fold"
    )

"""Adherence reports and feature profiling before model fitting."""

from pyspark.sql import DataFrame, SparkSession

from dosetrail.operators import adherence, profiling
from dosetrail.operators.diary import current_features
from dosetrail.operators.features import FeatureRoles
from dosetrail.operators.splits import FOLDS, assign_folds
from dosetrail.queries.inputs import (
    load_holdout_features,
    load_stored_model,
    load_training_features,
)
from dosetrail.schema import BINARY_FEATURES, FEATURES, NUMERIC_FEATURES
from dosetrail.sources.tables import read_table


def adherence_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adherence rate and mean dose delay by blood pressure category and age group."""
    return adherence.by_band(load_training_features(spark, data_dir))


def adherence_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adherence and abnormal blood pressure rates for each level of every category, habit and flag."""
    return adherence.by_factor(load_training_features(spark, data_dir))


def adherence_by_medication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize adherence and blood pressure by medication and dose, flagging matches in ``medications``."""
    medications = read_table(spark, data_dir, "medications")
    return adherence.summarize_adherence_by_medication(
        load_training_features(spark, data_dir), medications
    )


def patient_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize doses, delays and abnormal readings per registered patient across training and holdout data."""
    patient_days = load_training_features(spark, data_dir).unionByName(
        load_holdout_features(spark, data_dir)
    )
    return adherence.summarize_adherence_by_patient(
        patient_days, read_table(spark, data_dir, "patients")
    )


def usual_dose_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's median dose time for use in personalized reminders."""
    patients = read_table(spark, data_dir, "patients")
    return adherence.compute_median_dose_times(
        load_training_features(spark, data_dir), patients
    )


def dose_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate dose delay quantiles and distinct patient counts per medication."""
    return adherence.estimate_delay_quantiles(load_training_features(spark, data_dir))


def missed_dose_risk_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten patients per diary date, ranked by the stored model's missed-dose risk."""
    entries = read_table(spark, data_dir, "diary_entries")
    patients = read_table(spark, data_dir, "patients")
    return adherence.get_highest_risk_patients(
        load_stored_model(spark, data_dir).predict(current_features(entries, patients))
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's missing count, distinct count, range and mean in the training and holdout data."""
    splits = {
        "train": load_training_features(spark, data_dir),
        "test": load_holdout_features(spark, data_dir),
    }
    return profiling.profile_features(splits, FeatureRoles.of(FEATURES))


def feature_class_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure class separation by each numeric or binary feature and its missingness to detect target leakage."""
    return profiling.compute_class_separation(
        load_training_features(spark, data_dir), NUMERIC_FEATURES + BINARY_FEATURES
    )


def fold_scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute robust and standard scaler statistics per cross-validation fold, using only the other four folds."""
    features_with_folds = assign_folds(
        load_training_features(spark, data_dir), "row_id"
    )
    return profiling.compute_out_of_fold_statistics(
        features_with_folds, NUMERIC_FEATURES, FOLDS
    )

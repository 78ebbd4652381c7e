"""Queries that score with the stored linear model and validate and monitor scoring requests."""

from pyspark.sql import DataFrame, SparkSession

from dosetrail.functions.labels import class_label
from dosetrail.operators import monitoring
from dosetrail.operators.requests import accepted_features, check_requests, typed_fields
from dosetrail.plans.serving import all_outcomes, answer_backlog, evaluate
from dosetrail.queries.inputs import (
    load_score_requests,
    load_holdout_features,
    load_stored_model,
    load_training_features,
)
from dosetrail.sources.tables import read_table, replace_table, table_path
from dosetrail.workspace import new_scratch_path


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's margin and prediction for each patient-day in the holdout data."""
    scored = load_stored_model(spark, data_dir).predict(
        load_holdout_features(spark, data_dir)
    )
    return scored.select("row_id", "margin", "prediction")


def evaluate_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's confusion counts and metrics on the holdout data."""
    holdout_days = read_table(spark, data_dir, "holdout_days")
    return evaluate(
        holdout_days,
        table_path(data_dir, "model_terms"),
        new_scratch_path(spark, "evaluation"),
    )


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation status and invalid fields. The stored table also has the 36 typed fields."""
    requests = typed_fields(
        check_requests(load_score_requests(spark, data_dir))
    ).distinct()
    return replace_table(requests, new_scratch_path(spark, "requests")).select(
        "request_id", "valid", "bad_fields"
    )


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's prediction for each request, or the invalid fields if it was rejected."""
    requests_path = table_path(data_dir, "score_requests")
    model_path = table_path(data_dir, "model_terms")
    return all_outcomes(
        **answer_backlog(
            spark, requests_path, model_path, new_scratch_path(spark, "responses")
        )
    )


def decode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each logged prediction to its display label."""
    predictions = (
        read_table(spark, data_dir, "prediction_log")
        .select("prediction_id", "predicted")
        .distinct()
    )
    return predictions.selectExpr("*", f"{class_label('predicted')} AS label")


def request_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected requests by caller, field and reason."""
    return monitoring.summarize_rejections(
        check_requests(load_score_requests(spark, data_dir))
    )


def request_feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per caller and feature, derived values that differ from the training logic (training-serving skew)."""
    return monitoring.audit_derived_fields(
        accepted_features(load_score_requests(spark, data_dir))
    )


def request_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each numeric feature between the training data and accepted requests."""
    accepted = accepted_features(load_score_requests(spark, data_dir))
    return monitoring.compute_feature_drift(
        load_training_features(spark, data_dir), accepted
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories in holdout data and requests that are absent from training and so encode as all zeros."""
    sources = {
        "test": load_holdout_features(spark, data_dir),
        "requests": accepted_features(load_score_requests(spark, data_dir)),
    }
    return monitoring.find_unseen_categories(
        load_training_features(spark, data_dir), sources
    )

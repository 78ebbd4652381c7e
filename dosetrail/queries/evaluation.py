"""Evaluate the models in the prediction log against the holdout set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from dosetrail.operators import metrics
from dosetrail.queries.inputs import load_holdout_features
from dosetrail.sources.tables import read_table


def _load_prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.join_predictions_to_labels(
        read_table(spark, data_dir, "prediction_log"),
        load_holdout_features(spark, data_dir),
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion counts, accuracy, precision, recall and F1."""
    return metrics.compute_binary_metrics(_load_prediction_pairs(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model with the highest F1, breaking ties by earliest ``scored_at``."""
    predictions_df = read_table(spark, data_dir, "prediction_log")
    first_scored_df = predictions_df.groupBy("model_name").agg(
        expr("min(scored_at) AS first_scored")
    )
    leaderboard_df = model_leaderboard(spark, data_dir).join(
        first_scored_df, "model_name"
    )
    return metrics.select_best_model(
        leaderboard_df, ["first_scored", "model_name"]
    ).select("model_name", "n", "f1")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's per-class precision, recall, F1 and support, plus macro/weighted averages and accuracy."""
    return metrics.build_classification_report(_load_prediction_pairs(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's counts by true and predicted class, including zero counts."""
    return metrics.build_confusion_matrix(_load_prediction_pairs(spark, data_dir))


def metrics_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's metrics by age group and blood pressure category, with subtotals and a naive baseline."""
    cohort_cols = ["age_group", "bp_category"]
    metrics_df = metrics.compute_cohort_metrics(
        _load_prediction_pairs(spark, data_dir), cohort_cols
    )
    return metrics_df.select(
        "model_name", *cohort_cols, "n", *metrics.METRIC_EXPRS, "baseline_f1"
    )


def model_pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prediction agreement and correctness for each pair of models."""
    return metrics.compare_models_pairwise(_load_prediction_pairs(spark, data_dir))

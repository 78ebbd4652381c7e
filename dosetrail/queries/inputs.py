"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from dosetrail.operators.features import derive_basic_features, derive_features
from dosetrail.operators.requests import Predictor
from dosetrail.sources.models import load_model
from dosetrail.sources.tables import read_table, table_path
from dosetrail.sources.uploads import unpack_archive
from dosetrail.workspace import ensure_min_partitions, new_scratch_path


def load_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_features(read_table(spark, data_dir, "patient_days"), training=True)


def load_holdout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_features(read_table(spark, data_dir, "holdout_days"))


def load_basic_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_basic_features(
        read_table(spark, data_dir, "patient_days"), training=True
    )


def load_basic_holdout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_basic_features(read_table(spark, data_dir, "holdout_days"))


def load_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "score_requests"))


def load_stored_model(spark: SparkSession, data_dir: str) -> Predictor:
    return load_model(spark, table_path(data_dir, "model_terms"))


def stage_uploads(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived uploads as CSV files into a new staging directory and return its path."""
    upload_dir = new_scratch_path(spark, "uploads")
    unpack_archive(read_table(spark, data_dir, "upload_files"), upload_dir)
    return upload_dir

"""Queries that read or write directories of CSV files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from dosetrail.plans import ingest
from dosetrail.plans.datasets import SIDES, read_dataset, write_datasets
from dosetrail.queries.inputs import load_stored_model, stage_uploads
from dosetrail.schema import RAW_COLUMNS, to_ddl
from dosetrail.sources.csv_export import read_csv, write_csv
from dosetrail.sources.tables import read_table
from dosetrail.sources.uploads import (
    archived_lines,
    infer_types,
    read_headers,
    split_records,
    with_file_id,
)
from dosetrail.workspace import new_scratch_path


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded records into the 27 typed raw columns, using each file's own header."""
    upload_dir = stage_uploads(spark, data_dir)
    return with_file_id(
        ingest.load_records(spark, upload_dir, new_scratch_path(spark, "records"))
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded file from all of its values."""
    records = split_records(archived_lines(read_table(spark, data_dir, "upload_files")))
    return infer_types(records).withColumnRenamed("file", "file_id")


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the features that can be derived from each upload's header, with their roles."""
    headers = read_headers(archived_lines(read_table(spark, data_dir, "upload_files")))
    return ingest.header_features(headers).withColumnRenamed("file", "file_id")


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training feature table built from labelled uploads."""
    upload_dir = stage_uploads(spark, data_dir)
    return with_file_id(
        ingest.load_features(spark, upload_dir, new_scratch_path(spark, "features"))
    )


def build_feature_table_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the basic (legacy) feature table built from labelled and unlabelled uploads."""
    upload_dir = stage_uploads(spark, data_dir)
    return with_file_id(
        ingest.load_basic_features(
            spark, upload_dir, new_scratch_path(spark, "basic-features")
        )
    )


def score_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score uploaded records with the stored model, skipping files that lack a required input column."""
    model = load_stored_model(spark, data_dir)
    upload_dir = stage_uploads(spark, data_dir)
    return with_file_id(
        ingest.load_predictions(
            spark, upload_dir, model, new_scratch_path(spark, "predictions")
        )
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training data to CSV and read it back."""
    export_dir = new_scratch_path(spark, "export")
    write_csv(
        read_table(spark, data_dir, "patient_days").select("row_id", *RAW_COLUMNS),
        export_dir,
    )
    return read_csv(spark, export_dir, f"row_id bigint, {to_ddl(RAW_COLUMNS)}")


def make_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train and test CSV datasets from diary entries and read them back with the split name in ``side``."""
    output_dir = new_scratch_path(spark, "datasets")
    write_datasets(
        read_table(spark, data_dir, "diary_entries"),
        read_table(spark, data_dir, "patients"),
        output_dir,
    )
    split_dfs = [
        read_dataset(spark, output_dir, split).selectExpr(
            "entry_id", f"'{split}' AS side", *RAW_COLUMNS
        )
        for split in SIDES
    ]
    return reduce(DataFrame.union, split_dfs)

"""The standard tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from dosetrail.schema import DAILY_COLUMNS, PATIENT_PROFILE_COLUMNS, RAW_COLUMNS, to_ddl
from dosetrail.sources.folders import Location
from dosetrail.workspace import create_inline_table

# Timestamps are UTC values stored without a time zone, so derived dates do not depend on the session time zone.
_ENTRY_METADATA_DDL = "patient_id bigint, obs_date date, received_at timestamp_ntz"

HISTORY_SCHEMA = f"row_id bigint, {_ENTRY_METADATA_DDL}, {to_ddl(RAW_COLUMNS)}"
DIARY_SCHEMA = f"entry_id bigint, {_ENTRY_METADATA_DDL}, {to_ddl(DAILY_COLUMNS)}"
REQUEST_SCHEMA = "request_id bigint, patient_id bigint, caller string, sent_at timestamp_ntz, body string"
PREDICTION_SCHEMA = "prediction_id bigint, row_id bigint, model_name string, predicted int, scored_at timestamp_ntz"
TERM_SCHEMA = "term_id bigint, feature string, category string, center double, spread double, weight double"

TABLE_SCHEMAS = {
    "patient_days": HISTORY_SCHEMA,
    "holdout_days": HISTORY_SCHEMA,
    "patients": f"patient_id bigint, {to_ddl(PATIENT_PROFILE_COLUMNS)}, reminder_offset_min int",
    "diary_entries": DIARY_SCHEMA,
    "upload_files": "file_id bigint, file_name string, received_at timestamp_ntz, content string",
    "score_requests": REQUEST_SCHEMA,
    "prediction_log": PREDICTION_SCHEMA,
    "model_terms": TERM_SCHEMA,
    "medications": "product_id bigint, medication_name string, strength_mg double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if not Location(spark, path).exists():
        return create_inline_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return a DataFrame that reads it back."""
    Location(df.sparkSession, path).require_replaceable()
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

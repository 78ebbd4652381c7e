"""Read training and test inputs from Parquet tables or CSV files."""

from pyspark.sql import DataFrame, SparkSession

from dosetrail.functions.sql import quoted, with_expressions
from dosetrail.schema import RAW_COLUMNS
from dosetrail.sources.folders import Location
from dosetrail.sources.uploads import from_text
from dosetrail.workspace import materialize


def read_patient_days(
    spark: SparkSession, path: str, key_col: str = "row_id"
) -> DataFrame:
    """Read raw patient-days from a Parquet table, a CSV file, or a directory of CSV files with the same header.

    Unknown CSV columns are parsed as doubles. If the CSV lacks ``key_col``, ``entry_id`` is used as the key;
    if that is also missing, row IDs are generated in file order. Large files are split across tasks unless
    a quoted field contains a line break, which requires multiline mode and makes the files non-splittable.
    """
    if not Location(spark, path).count("*.csv"):
        return spark.read.parquet(path)

    unbalanced_quotes_df = spark.read.text(path).filter(
        """regexp_count(value, '"') % 2 = 1"""
    )
    raw_df = spark.read.csv(
        path,
        header=True,
        multiLine=not unbalanced_quotes_df.isEmpty(),
        escape='"',
        enforceSchema=False,
    )
    column_types = {
        name: RAW_COLUMNS.get(name, "double")
        for name in raw_df.columns
        if name not in (key_col, "entry_id")
    }
    if key_col not in raw_df.columns:
        raw_df = (
            raw_df.withColumnRenamed("entry_id", key_col)
            if "entry_id" in raw_df.columns
            else _add_row_ids(raw_df, key_col)
        )
    return with_expressions(
        from_text(raw_df, column_types), {key_col: f"bigint({quoted(key_col)})"}
    )


def _add_row_ids(raw_df: DataFrame, key_col: str) -> DataFrame:
    with_position_df = raw_df.selectExpr(
        "*", "struct(_metadata.file_path, monotonically_increasing_id()) AS _place"
    )
    sorted_df = with_position_df.orderBy("_place").drop("_place")
    return materialize(
        sorted_df.selectExpr(f"monotonically_increasing_id() AS {quoted(key_col)}", "*")
    )

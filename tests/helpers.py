"""Table assertions and test data builders. All patients and readings are synthetic."""

import math
from contextlib import contextmanager
from datetime import date, datetime

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dosetrail.schema import FEATURES, RAW_COLUMNS
from dosetrail.sources.tables import TABLE_SCHEMAS, table_path
from dosetrail.workspace import create_inline_table

DEFAULT_ROW = {
    "patient_id": 1,
    "obs_date": date(2026, 1, 5),
    "received_at": datetime(2026, 1, 6, 8),
    "sent_at": datetime(2026, 1, 6, 8),
    "scored_at": datetime(2026, 1, 6, 8),
    "age": 61,
    "gender": 1,
    "occupation": "Clerical",
    "income_level": "Middle",
    "living_status": "Solo",
    "years_with_hypertension": 4,
    "comorbidities": "None",
    "medication_name": "Quenzapril",
    "dose_mg": 10,
    "scheduled_time": "08:00",
    "salty_food_often": 0,
    "smoking_status": 0,
    "alcohol_habit": 1,
    "caffeine_habit": 1,
    "late_sleep_habit": 0,
    "taken": 1,
    "time_taken": "08:20",
    "blood_pressure_systolic": 140,
    "blood_pressure_diastolic": 80,
    "stress_level": 3,
    "bed_time": "22:30",
    "late_night": 0,
    "sleep_hours": 7.5,
    "sodium_intake_g": 3.25,
    "exercise_minutes": 30,
    "caffeine_mg": 90,
    "alcohol_ml": 0,
}


def make_table(spark, name, rows):
    """Build a standard table from per-row overrides of ``DEFAULT_ROW``. Keys default to 1-based row numbers."""
    schema = TABLE_SCHEMAS[name]
    key_column, *_ = columns = StructType.fromDDL(schema).names
    records = [
        DEFAULT_ROW | {key_column: row_number} | row
        for row_number, row in enumerate(rows, 1)
    ]
    return create_inline_table(
        spark, [[row.get(column) for column in columns] for row in records], schema
    )


def column(df, name, order_by=None):
    """Collect a column's values, sorted by ``order_by`` (the first column by default)."""
    return [row[name] for row in df.orderBy(order_by or df.columns[0]).collect()]


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()), key=_sort_key)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for left, right in zip(actual_row, expected_row, strict=True):
            if isinstance(left, float) and isinstance(right, float):
                assert math.isclose(
                    left, right, rel_tol=tolerance, abs_tol=tolerance
                ), (actual_row, expected_row)
            else:
                assert left == right, (actual_row, expected_row)


def assert_same_table(actual, expected, tolerance=1e-9):
    """Assert that two DataFrames or Arrow tables have the same column names, types and rows."""
    tables = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    ]
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert actual_schema == expected_schema, (actual_schema, expected_schema)
    assert_same_rows(*map(_rows, tables), tolerance)


def _rows(table: pa.Table):
    return list(zip(*(values.to_pylist() for values in table.columns)))


def compute_roc_auc(labels, scores):
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.nanmean((np.sign(differences) + 1) / 2))


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def make_request_body(**overrides):
    """Build a JSON request from valid defaults. Each override is raw JSON text, or None to omit the field."""
    fields = {
        name: '"text"' if dtype == "string" else "1" for name, dtype in FEATURES.items()
    } | overrides
    return (
        "{"
        + ", ".join(
            f'"{name}": {value}' for name, value in fields.items() if value is not None
        )
        + "}"
    )


def make_csv_text(rows, *excluded_columns):
    """Build a CSV upload of all raw columns except ``excluded_columns``, from per-row overrides of ``DEFAULT_ROW``."""
    names = [name for name in RAW_COLUMNS if name not in excluded_columns]
    return "\n".join(
        [
            ",".join(names),
            *(
                ",".join(str((DEFAULT_ROW | row)[name]) for name in names)
                for row in rows
            ),
        ]
    )


def write_linear_model(spark, path):
    """Write a linear model whose margin is ``5 - stress_level`` and return its path."""
    term = {"feature": "stress_level", "center": 5.0, "spread": 1.0, "weight": -1.0}
    make_table(spark, "model_terms", [term]).write.parquet(str(path))
    return str(path)

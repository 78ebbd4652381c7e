"""Tests for parsing each CSV upload by its header and for lossless CSV round trips.

All malformed files are synthetic.
"""

import csv
import math

import pytest
from dosetrail.queries.features_sql import normalize_missing_sql
from dosetrail.queries.files import make_datasets
from dosetrail.schema import RAW_COLUMNS
from tests.helpers import assert_same_table, column, run_sql

TIME_COLUMNS_HEADER = "scheduled_time,time_taken,bed_time"


@pytest.fixture
def folder_of(tmp_path):
    def write_files(**files):
        upload_dir = tmp_path / "in box"
        upload_dir.mkdir(exist_ok=True)
        for name, content in files.items():
            (upload_dir / name).write_bytes(content.encode())
        return str(upload_dir)

    return write_files


def test_datasets_contain_each_registered_patient_entry_once(spark, medium_dir):
    datasets_df = make_datasets(spark, medium_dir)
    joined_sql = normalize_missing_sql(
        "(SELECT DISTINCT * FROM diary_entries JOIN patients USING (patient_id))"
    )
    expected = run_sql(
        f"SELECT entry_id, {', '.join(RAW_COLUMNS)} FROM {joined_sql}", medium_dir
    )
    assert_same_table(datasets_df.drop("side"), expected)
    assert datasets_df.filter("side = 'train'").count() == len(expected) * 4 // 5

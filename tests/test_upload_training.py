"""Tests for the CSV upload training and scoring pipeline."""

import pytest
from dosetrail.plans.upload_training import add_record_ids
from dosetrail.workspace import create_inline_table
from tests.helpers import column


def write_folder(path, **contents):
    path.mkdir()
    for name, content in contents.items():
        (path / f"{name}.csv").write_text(content)
    return str(path)


def test_record_ids_are_ordered_by_file_number_then_record_number(spark):
    records = [
        ("10.csv", 1),
        ("9.csv", 10),
        ("9.csv", 2),
        ("5000000000.csv", 1),
        ("a.csv", 3),
    ]
    result_df = add_record_ids(
        create_inline_table(spark, records, "file string, record_no int"), "key"
    )
    assert [tuple(row[:2]) for row in result_df.orderBy("key").collect()] == [
        records[i] for i in (4, 2, 1, 0, 3)
    ]
    assert column(result_df, "key", "key") == [1, 2, 3, 4, 5]

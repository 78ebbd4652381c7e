"""Tests for exact deduplication."""

import hashlib

import pytest
from pyspark.sql.functions import length

from dosetrail.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.helpers import assert_same_rows, collect_sorted_tuples
from tests.llm.helpers import (
    make_documents,
    has_python_operator,
    make_random_text,
    add_conflicting_columns,
)

LONG_TEXT = make_random_text(0, 300_000)
ROWS = [
    (1, "ab"),
    (2, "ab"),
    (3, "Ab"),
    (4, "ab "),
    (5, None),
    (6, ""),
    (7, LONG_TEXT),
    (8, LONG_TEXT),
    (9, LONG_TEXT[:-1] + "!"),
]
ROWS += [(10, "twice"), (10, "twice"), (None, "twice"), (None, "no id")]


@pytest.mark.parametrize("digest", [sha256, length], ids=["sha256", "colliding"])
def test_groups_only_identical_texts(spark, digest):
    result_df = find_exact_duplicates(
        add_conflicting_columns(make_documents(spark, ROWS)), digest=digest
    )
    expected = [
        (1, 2, 2),
        (2, 2, 2),
        (3, 3, 1),
        (4, 4, 1),
        (5, 6, 2),
        (6, 6, 2),
        (7, 8, 2),
        (8, 8, 2),
        (9, 9, 1),
    ]
    expected += [(10, 10, 3), (10, 10, 3), (None, 10, 3), (None, None, 1)]
    assert_same_rows(
        collect_sorted_tuples(result_df.drop("digest")),
        [(*row, row[0] == row[1]) for row in expected],
    )


@pytest.mark.parametrize("digest", [sha256, length], ids=["sha256", "colliding"])
def test_keeps_one_unchanged_row_per_text(spark, digest):
    docs = add_conflicting_columns(make_documents(spark, [*ROWS, (11, None)]))
    deduped_df = drop_exact_duplicates(docs, digest=digest)
    assert deduped_df.dtypes == docs.dtypes and not has_python_operator(deduped_df)
    expected = [
        ROWS[1],
        ROWS[2],
        ROWS[3],
        ROWS[7],
        ROWS[8],
        ROWS[9],
        ROWS[12],
        (11, None),
    ]
    assert_same_rows(
        collect_sorted_tuples(deduped_df.select("doc_id", "text", "digest")),
        [(*row, "mine") for row in expected],
    )


def test_deduplicates_hot_key_across_salts(spark):
    docs = spark.range(0, 30_000, 1, 12).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', string(id)) AS text"
    )
    groups = (
        find_exact_duplicates(docs, salts=5)
        .filter("group_size > 1")
        .groupBy("keep_id", "group_size", "digest")
    )
    assert collect_sorted_tuples(groups.count()) == [
        (29_997, 10_000, hashlib.sha256(b"hot").hexdigest(), 10_000)
    ]
    assert drop_exact_duplicates(docs, salts=5).count() == 20_001


def test_scans_input_once(spark, tmp_path):
    make_documents(spark, ["a", "a", "b"]).write.parquet(str(tmp_path / "docs"))
    deduped_df = drop_exact_duplicates(spark.read.parquet(str(tmp_path / "docs")))
    assert len(deduped_df.collect()) == 2
    assert (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
        .count("FileScan")
        == 1
    )


def test_empty_table(spark):
    docs = make_documents(spark, [])
    assert (
        find_exact_duplicates(docs).count() == drop_exact_duplicates(docs).count() == 0
    )

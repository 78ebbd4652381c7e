"""Helpers for building and inspecting small test corpora. All texts are synthetic."""

import random
from itertools import product

from dosetrail.workspace import create_inline_table

WORDS = ["".join(parts) for parts in product("bdfgklmnprst", "aeiou", "lmnrs", "aeiou")]

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "digest",
    "content",
    "salt",
    "row",
    "rank",
    "node",
    "count",
    "key",
    "score",
    "size",
    "_rows",
    "a.b",
)


def make_random_text(seed, num_words):
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


def make_documents(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text)`` pairs or plain texts, which use their 0-based index as ID."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_inline_table(spark, rows, "doc_id bigint, text string").coalesce(3)


def add_conflicting_columns(docs, *extra_columns):
    return docs.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_columns)),
        "map('k', 1) AS extras",
    )


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


def collect_sorted_ids(df):
    return sorted(
        (row.doc_id for row in df.collect()),
        key=lambda doc_id: (doc_id is None, doc_id),
    )


def has_python_operator(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Arrow", "Pandas"))

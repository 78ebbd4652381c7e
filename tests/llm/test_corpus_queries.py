"""Tests for the named corpus queries and the corpus pipeline, using the standard tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from dosetrail.llm import queries, queries_sql
from dosetrail.llm.queries import read_corpus
from dosetrail.workspace import create_inline_table
from tests.helpers import assert_same_table
from tests.llm.helpers import (
    collect_by_id,
    collect_sorted_ids,
    make_random_text,
    add_conflicting_columns,
)
from tests.llm.test_byte_pairs import REFERENCE_ENCODE

REFERENCE_SQL = {
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES,
}


@pytest.fixture(scope="module")
def docs(spark, medium_dir):
    return collect_by_id(read_corpus(spark, medium_dir))


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, small_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{small_dir}/{name}.parquet'"
            )
        assert_same_table(
            query(spark, small_dir),
            connection.sql(REFERENCE_SQL[query]).to_arrow_table(),
        )


def test_shard_assignment(spark, medium_dir, docs):
    assignments = queries.shard_assignment(spark, medium_dir).collect()
    texts = {doc_id: row.text.encode() for doc_id, row in docs.items()}
    expected = {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row.doc_id: row[1:3] for row in assignments} == expected
    shards = [[row for row in assignments if row.shard == shard] for shard in range(40)]
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows))) for rows in shards
    )
    shard_sizes = [sum(row["size"] for row in rows) for rows in shards]
    assert max(shard_sizes) < 1.01 * min(shard_sizes)


def test_url_verdicts(spark, medium_dir):
    verdicts = queries.url_verdicts(spark, medium_dir).collect()
    assert (
        len({row.page_id for row in verdicts})
        == len(verdicts)
        == read_corpus(spark, medium_dir, "pages").count()
    )
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    for row in verdicts:
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.bad_share_bound > 0.5 else "allow"
        )
        assert 0 <= row.bad_share_bound < row.bad_share < 1


def test_predicted_languages(spark, medium_dir, docs):
    predictions = collect_by_id(queries.predicted_languages(spark, medium_dir))
    assert {doc_id: row.held_out for doc_id, row in predictions.items()} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in docs
    }
    assert (
        np.mean(
            [
                row.lang_pred == docs[doc_id].lang
                for doc_id, row in predictions.items()
                if row.held_out
            ]
        )
        > 0.98
    )


def test_token_round_trip(spark, medium_dir, docs):
    results = collect_by_id(queries.token_round_trip(spark, medium_dir))
    for doc_id, row in docs.items():
        token_ids = np.array(REFERENCE_ENCODE(row.text), "<u4")
        assert results[doc_id][1:] == (
            len(token_ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (token_ids, row.text.encode())
            ),
        )


def test_quality_scores(spark, medium_dir, docs):
    scores = collect_by_id(queries.quality_scores(spark, medium_dir))
    labels = collect_by_id(read_corpus(spark, medium_dir, "labels"))
    assert scores.keys() == docs.keys()
    held_out = [
        (scores[doc_id], label)
        for doc_id, label in labels.items()
        if scores[doc_id].held_out
    ]
    assert (
        np.mean(
            [(row.quality_score >= 0.5) == label.quality for row, label in held_out]
        )
        > 0.93
    )
    assert (
        np.mean([(row.toxic_score > 0.5) == label.toxic for row, label in held_out])
        > 0.93
    )


def run_pipeline(spark, data_dir, rows, items):
    docs = add_conflicting_columns(
        create_inline_table(spark, rows, "doc_id bigint, text string, lang string"),
        "lang_pred",
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_inline_table(
        spark, enumerate(items), "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(data_dir))


def test_pipeline_applies_every_stage(spark, tmp_path):
    rows = [(1, None, "aa"), (2, "", None), (3, "12 34", "aa")]
    rows += [
        (4, make_random_text(4, 80), "aa"),
        (5, make_random_text(4, 80), None),
        (5, make_random_text(4, 80), None),
    ]
    rows += [(6, make_random_text(6, 80), "aa"), (7, make_random_text(6, 81), "aa")]
    rows += [
        (8, f"{make_random_text(8, 80)} {make_random_text(0, 10)}", "aa"),
        (9, f"{make_random_text(9, 80)} {make_random_text(0, 9)}", "aa"),
    ]
    rows += [
        (10, make_random_text(10, 200_000), "aa"),
        (None, make_random_text(11, 80), "aa"),
    ]
    tokens_df = run_pipeline(spark, tmp_path, rows, [make_random_text(0, 30), None])
    assert collect_sorted_ids(tokens_df) == [5, 6, 9, 10, None]
    assert collect_by_id(tokens_df)[6].token_ids == REFERENCE_ENCODE(
        make_random_text(6, 80)
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []).collect() == []

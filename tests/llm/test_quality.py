"""Tests for co-training, using synthetic documents whose topic and host each predict quality."""

import random

import numpy as np
import pytest

from dosetrail.llm.logistic import fit_logistic, sigmoid
from dosetrail.llm.quality import CoTrainingSettings, classify_documents
from dosetrail.workspace import create_inline_table
from tests.llm.helpers import (
    collect_by_id,
    make_documents,
    collect_sorted_ids,
    make_random_text,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
PAGE_SCHEMA = "doc_id bigint, url string, html string"


def classify(spark, docs, labels, pages, **settings):
    tables = create_inline_table(spark, labels, LABEL_SCHEMA), create_inline_table(
        spark, pages, PAGE_SCHEMA
    )
    return classify_documents(
        docs, *tables, metadata=(), settings=CoTrainingSettings(**settings)
    )


def test_logistic_regression_converges():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, 4))
    labels = rng.random(500) < sigmoid(features @ [3, -2, 0, 0] + 1)
    weights, intercept = fit_logistic(features, labels, penalty=2.0)
    assert features.T @ (
        sigmoid(features @ weights + intercept) - labels
    ) + 2.0 * weights == pytest.approx(0, abs=0.02)


def test_co_training_generalizes_to_unlabelled_topics_and_hosts(spark):
    # Only the (topic, host) pair (0, 0) is labelled. The mixed pairs link it to (1, 1), which is used for evaluation.
    topic_host_pairs = [(0, 0), (0, 1), (1, 0), (1, 1)]
    rng = random.Random(0)
    rows = [
        (*topic_host_pairs[doc_id // 400], rng.randrange(2)) for doc_id in range(1600)
    ]
    docs = make_documents(
        spark,
        [
            f"{make_random_text(doc_id, 8)} topic{topic}x{label}"
            for doc_id, (topic, _, label) in enumerate(rows)
        ],
    )
    pages = [
        (doc_id, f"https://host{host}x{label}.test/", "<p>")
        for doc_id, (_, host, label) in enumerate(rows)
    ]
    labels = [(doc_id, rows[doc_id][2]) for doc_id in range(400)]

    def compute_mae(rounds):
        scores = collect_by_id(
            classify(spark, docs, labels, pages, rounds=rounds, confidence=0.9)
        )
        return np.mean(
            [
                np.abs(np.array(scores[doc_id][1:]) - rows[doc_id][2])
                for doc_id in range(1200, 1600)
            ],
            axis=0,
        )

    assert compute_mae(rounds=0).min() > 0.4
    assert compute_mae(rounds=1).max() < 0.1


def test_scores_all_edge_case_rows(spark):
    texts = [
        (
            make_random_text(doc_id, 20)
            if doc_id % 2
            else make_random_text(doc_id, 20).upper().replace(" ", "!! ")
        )
        for doc_id in range(200)
    ]
    edge_cases = [
        (300, None),
        (301, ""),
        (302, make_random_text(1, 300_000).upper().replace(" ", "!! ")),
    ]
    edge_cases += [(None, texts[1]), (1, texts[1])]
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(150)),
        (151, None),
        (None, 0),
        (153, 0),
        (153, 1),
        (3, 1),
    ]
    pages = [
        (1, None, None),
        (1, "https://a.test/", "<title>A</title>"),
        (None, "", ""),
    ]
    docs = add_conflicting_columns(
        make_documents(spark, texts + edge_cases),
        "labels",
        "text_view",
        "quality",
        "quality_score",
    )
    scored_df = classify(spark, docs, labels, pages, rounds=1)
    assert collect_sorted_ids(scored_df) == [0, 1, *range(1, 200), 300, 301, 302, None]
    scores = {
        doc_id: row.quality_score for doc_id, row in collect_by_id(scored_df).items()
    }
    assert all(0 <= score <= 1 for score in scores.values())
    assert (
        all((scores[doc_id] > 0.5) == doc_id % 2 for doc_id in range(150, 200))
        and scores[302] < 0.5 < scores[None]
    )


def test_empty_tables(spark):
    assert (
        classify(spark, make_documents(spark, ["text"]), [], []).first().quality_score
        == 0.5
    )
    assert classify(spark, make_documents(spark, []), [(1, 1)], []).collect() == []

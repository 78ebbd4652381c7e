"""Tests for MinHash signatures, connected components and near-duplicate clusters, using brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest

from dosetrail.llm import near_dedup
from dosetrail.llm.components import connected_components
from dosetrail.llm.frames import scratch_tables
from dosetrail.llm.near_dedup import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from dosetrail.llm.shingles import NUM_BINS, compute_minhash
from dosetrail.workspace import create_inline_table
from tests.helpers import assert_same_rows, collect_sorted_tuples
from tests.llm.helpers import (
    WORDS,
    make_documents,
    collect_sorted_ids,
    make_random_text,
    add_conflicting_columns,
)


def connected_component_roots(num_nodes, edges):
    roots = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = (
            roots if low == high else [low if root == high else root for root in roots]
        )
    return roots


def brute_force_clusters(texts, threshold_percent):
    tokenized_texts = [text.encode().lower().split() for text in texts]
    shingle_sets = [
        (
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )
        for tokens in tokenized_texts
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    roots = connected_component_roots(len(texts), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choices(WORDS[:5], k=rng.randrange(3))
    return " ".join(words)


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_minhash_fills_all_bins_and_estimates_jaccard_similarity(size):
    elements = np.random.default_rng(0).integers(
        2**63, size=(60, size), dtype=np.uint64
    )
    left = compute_minhash(list(elements[:, : size * 3 // 4]))
    right = compute_minhash(list(elements[:, size // 4 :]))
    assert left.max() < 2**63 and compute_minhash([elements[0, :1]]).max() < 2**63
    similarities = (left == right).mean(axis=1)
    assert similarities.mean() == pytest.approx(0.5, abs=0.015)
    assert similarities.std() < 1.25 * np.sqrt(0.25 / NUM_BINS)
    assert (np.minimum(left, right) == compute_minhash(list(elements))).all()


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((399, leaf) for leaf in range(100, 399)), (5, 5)]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    with scratch_tables(spark) as store:
        actual = dict(
            connected_components(
                create_inline_table(spark, edges, "x bigint, y bigint"), store
            ).collect()
        )
    assert actual == {
        node: root
        for node, root in enumerate(connected_component_roots(500, edges))
        if node != root
    }


def test_clusters_match_brute_force_near_threshold(spark):
    rng = random.Random(1)
    texts = [
        apply_random_edits(make_random_text(seed, 90), rng.randrange(4), rng)
        for seed in range(4)
        for _ in range(70)
    ]
    texts += [
        f"{make_random_text(9, 60)} {make_random_text(100 + i, rng.randrange(14))}"
        for i in range(80)
    ]
    words = make_random_text(10, 200).split()
    texts += [" ".join(words[start : start + 80]) for start in range(0, 120, 5)]
    texts += ["a b", "A\tb\n", "a b c", "é", "É", "x " * 9, "x " * 30]
    rng.shuffle(texts)
    assert_same_rows(
        collect_sorted_tuples(
            find_near_duplicates(make_documents(spark, texts), SimilaritySettings(85))
        ),
        brute_force_clusters(texts, 85),
    )


def test_large_buckets_avoid_quadratic_comparisons(spark, monkeypatch):
    rng = random.Random(2)
    pair_counts = []
    original_verify = near_dedup._verified
    monkeypatch.setattr(
        near_dedup,
        "_verified",
        lambda *args: pair_counts.append(args[0].count()) or original_verify(*args),
    )
    variants = [
        make_random_text(0, 150),
        *(apply_random_edits(make_random_text(0, 150), 1, rng) for _ in range(999)),
    ]
    shared_prefix_texts = [
        f"{make_random_text(1, 120)} {make_random_text(100 + i, 25)}"
        for i in range(1000)
    ]
    result_df = find_near_duplicates(
        make_documents(
            spark, variants + shared_prefix_texts + [make_random_text(2, 50)] * 1000
        )
    )
    assert collect_sorted_ids(result_df.filter("kept")) == [0, *range(1000, 2001)]
    assert sum(pair_counts) < 10 * 2000


def test_handles_edge_case_rows(spark):
    long_text = make_random_text(0, 300_000)
    short_text = make_random_text(1, 100)
    rows = [
        (1, None),
        (2, None),
        (3, " \n"),
        (4, long_text),
        (5, long_text + " end"),
        (6, long_text[: len(long_text) // 2]),
    ]
    rows += [
        (7, short_text),
        (7, short_text),
        (7, short_text + " end"),
        (None, short_text),
    ]
    rows += [(None, "no id"), (None, "no id"), (5, "same id")]
    docs = add_conflicting_columns(make_documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and collect_sorted_ids(deduped_df) == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        None,
    ]
    assert deduped_df.filter("doc_id = 5").first().text == "same id"


def test_empty_table(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []

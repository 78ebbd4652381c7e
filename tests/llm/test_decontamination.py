"""Tests for suffix arrays and benchmark decontamination, using brute-force references."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dosetrail.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    get_longest_matches,
)
from dosetrail.llm.suffix_array import SuffixArray
from dosetrail.workspace import create_inline_table
from tests.helpers import collect_sorted_tuples
from tests.llm.helpers import (
    collect_by_id,
    make_documents,
    collect_sorted_ids,
    make_random_text,
    add_conflicting_columns,
)


def make_benchmark(spark, rows):
    return create_inline_table(spark, rows, "item_id bigint, text string")


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_matches(text, items, window):
    words, matches = tokenize(text), []
    for item_id, item in ((str(item_id), tokenize(item)) for item_id, item in items):
        ngrams = {
            tuple(item[a:b])
            for a in range(len(item))
            for b in range(a + min(window, len(item)), len(item) + 1)
        }
        spans = [
            (a, b)
            for a in range(len(words))
            for b in range(a + 1, len(words) + 1)
            if tuple(words[a:b]) in ngrams
        ]
        matches += [
            (a, b - a, item_id)
            for a, b in spans
            if sum(c <= a and b <= d for c, d in spans) == 1
        ]
    return sorted(matches)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=200), st.sampled_from([3, 2**40]))
def test_suffixes_are_sorted(symbols, sentinel):
    symbols = [*symbols, *symbols, sentinel]
    assert SuffixArray(np.array(symbols)).order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize(
    "block_bytes", [10**6, 150], ids=["one block", "several blocks"]
)
def test_matches_equal_brute_force_on_repetitive_text(spark, block_bytes):
    rng = random.Random(0)

    def make_text(num_words):
        return "".join(
            rng.choice("aAbéÉ") + rng.choice([" ", ",\n", "_"])
            for _ in range(num_words)
        )

    items = [
        (item_id, make_text(num_words))
        for item_id, num_words in enumerate([0, 2, 3, 4, 5, 9, 14, 20])
    ] + [(8, "a " * 12)]
    texts = [make_text(rng.randrange(40)) for _ in range(120)] + [
        "a " * 30,
        items[7][1] * 2,
    ]
    results = collect_by_id(
        find_contamination(
            make_documents(spark, texts), make_benchmark(spark, items), 4, block_bytes
        )
    )
    for doc_id, doc_text in enumerate(texts):
        matches = brute_force_matches(doc_text, items, 4)
        matched_positions = {
            position
            for start, length, _ in matches
            for position in range(start, start + length)
        }
        row = results[doc_id]
        assert (row.n_words, list(map(tuple, row.matches)), row.n_hit) == (
            len(tokenize(doc_text)),
            matches,
            len(matched_positions),
        )


def test_handles_edge_case_rows(spark):
    item_words = make_random_text(1, 30).split()
    passage = " ".join(item_words[5:17])
    fragments = [" ".join(item_words[:9]), " ".join(item_words[9:18])]
    texts = [
        None,
        "",
        "?!",
        *fragments,
        f"{make_random_text(2, 300_000)} 0 {passage.upper()}",
        (None, passage),
        (9, "x"),
        (9, "x"),
    ]
    docs = add_conflicting_columns(
        make_documents(spark, texts), "matches", "n_hit", "contaminated"
    )
    benchmark_df = make_benchmark(
        spark,
        [
            (7, " ".join(item_words)),
            (7, " ".join(item_words)),
            (8, None),
            (9, ""),
            (None, "never seen"),
        ],
    )
    results = collect_by_id(find_contamination(docs, benchmark_df))
    assert {
        doc_id: row.n_hit for doc_id, row in results.items() if row.contaminated
    } == {5: 12, None: 12}
    assert tuple(results[5].matches[0]) == (300_001, 12, "7")
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.dtypes == docs.dtypes and collect_sorted_ids(clean_df) == [
        0,
        1,
        2,
        3,
        4,
        9,
        9,
    ]


def test_finds_longest_match_per_item_across_shards(spark):
    texts = [
        make_random_text(1, 12),
        f"x y {make_random_text(1, 25)}",
        make_random_text(1, 25),
        f"{make_random_text(2, 10)} {make_random_text(1, 11)}",
    ]
    benchmark_df = make_benchmark(
        spark, [(item_id, make_random_text(item_id, 30)) for item_id in (1, 2, 3)]
    )
    contamination_df = find_contamination(make_documents(spark, texts), benchmark_df)
    assert collect_sorted_tuples(get_longest_matches(contamination_df)) == [
        ("1", 4, 25, 1, 2),
        ("2", 1, 10, 3, 0),
    ]


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert collect_sorted_ids(
        drop_contaminated(
            make_documents(spark, ["a b", None]), make_benchmark(spark, [])
        )
    ) == [0, 1]

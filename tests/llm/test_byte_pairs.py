"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import weakref

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from dosetrail.llm.byte_pairs import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from dosetrail.llm.queries import load_default_vocabulary
from dosetrail.workspace import create_inline_table
from tests.helpers import column
from tests.llm.helpers import make_documents, make_random_text, add_conflicting_columns

VOCABULARY = load_default_vocabulary()
SINGLE_BYTES = {bytes([value]): value for value in range(256)}


def make_reference_encoder(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


REFERENCE_ENCODE = make_reference_encoder(VOCABULARY).encode_ordinary


def encode(vocabulary, text):
    return vocabulary.encode(pa.array([text])).to_pylist()[0]


@settings(max_examples=300, deadline=None)
@given(
    st.text(
        st.characters(codec="utf-8", exclude_categories=["Cn"])
        | st.sampled_from(" \n\t\x1c\x85'stthe10")
    )
)
def test_encoding_matches_tiktoken(text):
    assert encode(VOCABULARY, text) == REFERENCE_ENCODE(text)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=12),
    st.text("ab", max_size=70),
)
def test_merges_match_tiktoken_for_any_rank_order(tokens, text):
    vocabulary = Vocabulary(
        SINGLE_BYTES | {token.encode(): rank for rank, token in enumerate(tokens, 256)}
    )
    assert encode(vocabulary, text) == make_reference_encoder(
        vocabulary
    ).encode_ordinary(text)


@settings(deadline=None)
@given(*[st.text("theinré", max_size=12).map(str.encode)] * 3)
def test_join_is_associative_and_matches_merging_concatenated_bytes(
    first, second, third
):
    a, b, c = map(VOCABULARY.merge, (first, second, third))
    join = VOCABULARY.join
    assert (
        join(join(a, b), c)
        == join(a, join(b, c))
        == VOCABULARY.merge(first + second + third)
    )


def test_edge_case_rows_round_trip(spark):
    texts = [
        None,
        "",
        "<|endoftext|> 日本語 😀\0",
        " " + "a" * 20_001,
        make_random_text(0, 300_000),
        make_random_text(1, 3000).replace(" ", ""),
    ]
    docs = make_documents(spark, [*texts, (None, "twice"), (None, "twice")])
    docs = add_conflicting_columns(docs, "token_ids", "decoded")
    rows = decode_documents(encode_documents(docs, VOCABULARY), VOCABULARY).collect()
    assert (
        len(rows) == 8
        and rows == encode_and_decode(docs, VOCABULARY).drop("packed_ids").collect()
    )
    for row in rows:
        assert (row.token_ids, row.decoded, row.digest) == (
            REFERENCE_ENCODE(row.text or ""),
            (row.text or "").encode(),
            "mine",
        )


def test_decode_handles_unknown_ids_and_empty_input(spark):
    valid_id = VOCABULARY.ranks[b"a"]
    token_id_lists = [[valid_id], None, [], [valid_id, 10**6], [-1], [None]]
    encoded_df = create_inline_table(
        spark, enumerate(token_id_lists), "doc_id bigint, token_ids array<int>"
    )
    assert column(decode_documents(encoded_df, VOCABULARY), "decoded") == [
        b"a",
        b"",
        b"",
        None,
        None,
        None,
    ]
    assert (
        decode_documents(
            encode_documents(make_documents(spark, []), VOCABULARY), VOCABULARY
        ).collect()
        == []
    )


def test_vocabulary_is_freed_without_cyclic_garbage_collection():
    vocabulary = Vocabulary(SINGLE_BYTES)
    encode(vocabulary, "some words")
    vocabulary_ref = weakref.ref(vocabulary)
    del vocabulary
    assert vocabulary_ref() is None


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256"):
        Vocabulary({b"a": 0})

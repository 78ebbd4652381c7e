"""Benchmark decontamination with suffix arrays over the training text.

Each task splits its documents into shards and builds a word-level suffix array for each shard. Every suffix of every
benchmark item is then binary-searched, one word at a time, until it stops matching. This yields the longest exact
matches and their positions. Words are compared by value rather than by hash, and the documents are not shuffled.

Words are runs of digits, letters (A-Z lower-cased) and non-ASCII characters. A match must span at least ``window``
words, or all of a shorter item. Null texts and texts without words never match. Benchmark rows with the same
``item_id`` are treated as one item, and a null id is treated as the empty string. A text that exceeds the shard size
gets its own shard. If the benchmark is empty, no document is flagged.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    sha2,
    size,
    sort_array,
    struct,
)

from dosetrail.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    byte_class,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
    split_words,
)
from dosetrail.llm.frames import (
    valid_utf8_text,
    apply_text_udf,
    text_or_empty,
    temp_column_name,
)
from dosetrail.llm.suffix_array import SuffixArray
from dosetrail.workspace import materialize

WINDOW_SIZE = 10
SHARD_BYTES = 5 << 20
SHARD_ROWS = 100_000
BENCHMARK_BLOCK_BYTES = 16 << 20

WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

OVERLAP_TYPE = "struct<n_words: bigint, matches: array<struct<start: bigint, length: bigint, item_id: string>>>"


class _BenchmarkBlock(NamedTuple):
    """Item ids and tokenized texts for one block of the benchmark."""

    ids: pa.Array
    words: TokenizedTexts


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``matches``, ``n_hit`` (the number of words covered by any match) and ``contaminated``.

    Each match holds its ``start`` in the document and its ``length``, both in words, and the ``item_id``. Matches are
    sorted, and none is contained in another from the same benchmark text. The benchmark is sent to the tasks in blocks
    of about ``block_bytes``; each additional block costs another pass, and its matches are joined back.

    All rows are returned, including those with null or duplicate ids. Existing columns with the output names are
    overwritten.
    """
    search_cols = (
        apply_text_udf(
            partial(_search_shard, items=items, window=window),
            OVERLAP_TYPE,
            SHARD_BYTES,
            SHARD_ROWS,
        )
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    result_col = temp_column_name()
    key_col = temp_column_name()
    extra_col = temp_column_name()
    searched_df = docs.withColumn(result_col, next(search_cols))
    matches = col(result_col)["matches"]

    join_key = struct("doc_id", sha2(text_or_empty(), 256)).alias(key_col)
    extra_match_dfs = [
        materialize(
            docs.select(join_key, search_col["matches"].alias(extra_col))
            .filter(size(extra_col) > 0)
            .distinct()
        )
        for search_col in search_cols
    ]
    if extra_match_dfs:
        merged_df = (
            reduce(DataFrame.union, extra_match_dfs)
            .groupBy(key_col)
            .agg(flatten(collect_list(extra_col)).alias(extra_col))
        )
        searched_df = searched_df.withColumn(key_col, join_key).join(
            merged_df, key_col, "left"
        )
        matches = concat(matches, coalesce(extra_col, array()))

    matched_df = searched_df.withColumns(
        {"n_words": col(result_col)["n_words"], "matches": sort_array(matches)}
    )
    covered_words_sql = """aggregate(
        matches, named_struct('words', 0L, 'reach', 0L),
        (seen, m) -> named_struct(
            'words', seen.words + greatest(m.start + m.length - greatest(m.start, seen.reach), 0L),
            'reach', greatest(m.start + m.length, seen.reach)),
        seen -> seen.words)"""
    summary_cols = {
        "n_hit": expr(covered_words_sql),
        "contaminated": size("matches") > 0,
    }
    return matched_df.withColumns(summary_cols).drop(result_col, key_col, extra_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Drop rows that match the benchmark and return the rest unchanged."""
    packed_df = docs.select("doc_id", "text", struct("*").alias("row"))
    return (
        find_contamination(packed_df, benchmark, window, block_bytes)
        .filter("NOT contaminated")
        .select("row.*")
    )


def get_longest_matches(contamination_df: DataFrame) -> DataFrame:
    """Return ``n_matches`` and the longest match for each item matched by ``find_contamination``.

    The match is reported as ``length``, ``doc_id`` and ``start``. Ties are broken by smallest id (nulls first), then
    by earliest start.
    """
    by_item = contamination_df.selectExpr("doc_id", "inline(matches)").groupBy(
        "item_id"
    )
    longest_df = by_item.agg(
        expr("count(*) AS n_matches"),
        expr("min(struct(-length, length, doc_id, start)) AS best"),
    )
    return longest_df.select(
        "item_id", "n_matches", "best.length", "best.doc_id", "best.start"
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Compute the benchmark's size, then collect it one block at a time. Always yields at least one block."""
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items = benchmark.select(item_id, valid_utf8_text().alias("text")).distinct()
    total_bytes = (
        items.selectExpr(
            "sum(octet_length(item_id) + octet_length(text) + 16)"
        ).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    for block_id in range(num_blocks):
        block = items.filter(
            f"pmod(xxhash64(item_id, text), {num_blocks}) = {block_id}"
        ).toArrow()
        ids, texts = (column.combine_chunks() for column in block.columns)
        yield _BenchmarkBlock(ids, split_words(pc.ascii_lower(texts), WORD_BYTES))


def _search_shard(texts: pa.Array, items: _BenchmarkBlock, window: int) -> pa.Array:
    """Return the word count and benchmark matches for each text."""
    words = split_words(pc.ascii_lower(texts), WORD_BYTES)
    # Terminate each document with a unique sentinel so that matches cannot cross document boundaries.
    index = SuffixArray(
        np.insert(
            words.ids, words.bounds[1:], len(words.vocabulary) + np.arange(len(texts))
        )
    )
    doc_offsets = words.bounds + np.arange(len(texts) + 1)
    shard_word_ids = (
        pc.index_in(items.words.vocabulary, words.vocabulary).fill_null(-1).to_numpy()
    )
    item_idx, starts, lengths = _compute_match_lengths(
        index, shard_word_ids[items.words.ids], items.words.bounds, window
    )

    # Keep only maximal matches: a match that ends where an earlier match of the same item ends is just its suffix.
    by_item = np.lexsort((starts, item_idx))
    maximal = by_item[
        run_start_mask(item_idx[by_item]) | run_start_mask((starts + lengths)[by_item])
    ]
    maximal = maximal[np.argsort(starts[maximal], kind="stable")]
    match_offsets = np.searchsorted(starts[maximal], doc_offsets)
    fields = [
        starts[maximal] - doc_offsets[offsets_to_segment_ids(match_offsets)],
        lengths[maximal],
        items.ids.take(item_idx[maximal]),
    ]
    matches = to_list_array(
        pa.StructArray.from_arrays(fields, ["start", "length", "item_id"]),
        match_offsets,
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.bounds), matches], ["n_words", "matches"]
    )


def _compute_match_lengths(
    index: SuffixArray, word_ids: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the item index, shard position and longest match length wherever a window of an item occurs.

    Each key encodes an (item, suffix array rank) pair. Keys are taken from the ranges that match a full window, and
    each additional word extends the matches in a subrange. Identical ranges are deduplicated per item, so repetitive
    text adds no extra cost.
    """
    num_suffixes = len(index.order)
    min_lengths = np.minimum(np.diff(offsets), window)
    ranges_by_depth = _search_suffixes(index, word_ids, offsets)
    range_starts = [np.empty(0, np.int64)]
    range_widths = [np.empty(0, np.int64)]
    for depth, (start_keys, widths) in zip(range(1, window + 1), ranges_by_depth):
        is_full_window = min_lengths[start_keys // num_suffixes] == depth
        range_starts.append(start_keys[is_full_window])
        range_widths.append(widths[is_full_window])
    keys = np.sort(
        concat_ranges(np.concatenate(range_starts), np.concatenate(range_widths))
    )

    length_deltas = np.zeros(len(keys) + 1, np.int64)
    for start_keys, widths in ranges_by_depth:
        positions = np.searchsorted(keys, start_keys)
        length_deltas[positions] += 1
        length_deltas[positions + widths] -= 1
    item_idx, ranks = np.divmod(keys, num_suffixes)
    return (
        item_idx,
        index.order[ranks],
        min_lengths[item_idx] + np.cumsum(length_deltas[:-1]),
    )


def _search_suffixes(
    index: SuffixArray, word_ids: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Search item suffixes one word at a time, yielding the start keys and widths of the ranges that still match."""
    num_suffixes = len(index.order)
    queries = np.insert(word_ids, offsets[1:], -1)
    item_idx = offsets_to_segment_ids(offsets + np.arange(len(offsets)))
    suffixes = np.flatnonzero(queries >= 0)
    low = np.zeros_like(suffixes)
    high = np.full_like(suffixes, num_suffixes)
    depth = 0
    while len(suffixes):
        low, high = index.narrow(low, high, depth, queries[suffixes + depth])
        has_match = low < high
        suffixes = suffixes[has_match]
        low = low[has_match]
        high = high[has_match]
        depth = depth + 1
        start_keys, unique_idx = np.unique(
            item_idx[suffixes] * num_suffixes + low, return_index=True
        )
        yield start_keys, (high - low)[unique_idx]

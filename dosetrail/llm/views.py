"""The two feature views used for co-training: document text, and document and page metadata.

A view is an array of hashed binary features.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    floor,
    length,
    lit,
    log2,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract,
    size,
    split,
    substring_index,
    try_divide,
    xxhash64,
)

from dosetrail.llm.arrays import (
    to_list_array,
    byte_class,
    distinct,
    offsets_to_segment_ids,
    split_words,
    to_utf8_buffers,
)
from dosetrail.llm.frames import apply_text_udf
from dosetrail.llm.url_filter import extract_host, extract_path

NUM_FEATURES = 1 << 22

WORD_BYTES = byte_class(rb"[a-z0-9\x80-\xFF]")

# Uppercase letters, digits, newlines, periods and commas, and all other ASCII symbols.
COUNTED_BYTE_CLASSES = tuple(
    map(
        byte_class,
        (rb"[A-Z]", rb"[0-9]", rb"\n", rb"[.,]", rb"[^A-Za-z0-9\s.,\x80-\xFF]"),
    )
)

# Thermometer encoding: a ratio activates one feature for each bin edge it exceeds.
RATIO_BIN_EDGES = np.array(
    [0.003, 0.01, 0.02, 0.04, 0.07, 0.1, 0.125, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9]
)


def text_view() -> Column:
    """Build features from the full text's distinct lowercased words and its binned byte- and word-level ratios."""
    return apply_text_udf(_extract_text_features, "array<int>")


def column_view(column_names: Sequence[str]) -> Column:
    """Hash the values of the given columns into features, treating null as its own category."""
    return _hash_features({f"column {name}": col(name) for name in column_names})


def page_view() -> Column:
    """Build features from a page's ``url`` and ``html``: URL components, HTML structure and title statistics."""
    url, html = col("url"), col("html")
    title = regexp_extract(html, r"(?i)<title[^<>]*>([^<]*)", 1)
    title_words = split(title, " ")

    def bin_log2(count: Column) -> Column:
        return floor(log2(count + 1))

    def bin_ratio(numerator: Column, denominator: Column) -> Column:
        return ceil(try_divide(10 * numerator, denominator))

    return _hash_features(
        {
            "host": extract_host(url),
            "section": substring_index(extract_path(url), "/", 2),
            "encrypted": url.startswith("https:"),
            "size": bin_log2(octet_length(html)),
            "paragraphs": bin_log2(regexp_count(html, lit("<p[ >]"))),
            "links": bin_log2(regexp_count(html, lit("<a "))),
            "title capitals": bin_ratio(
                regexp_count(title, lit(r"\p{Lu}")), length(title)
            ),
            "title marks": bin_ratio(
                regexp_count(title, lit(r"[^\p{L}\p{N}\s.,]")), length(title)
            ),
            "title variety": bin_ratio(
                size(array_distinct(title_words)), size(title_words)
            ),
        }
    )


def _hash_features(features: dict[str, Column]) -> Column:
    hashes = [
        pmod(xxhash64(lit(name), value.cast("string")), lit(NUM_FEATURES))
        for name, value in features.items()
    ]
    return array(*hashes).cast("array<int>")


def _extract_text_features(texts: pa.Array) -> pa.Array:
    words, (data, offsets) = split_words(
        pc.ascii_lower(texts), WORD_BYTES
    ), to_utf8_buffers(texts)
    key_offsets = NUM_FEATURES * np.arange(len(texts) + 1)
    keys = key_offsets[offsets_to_segment_ids(words.bounds)] + (
        words.hashes() % NUM_FEATURES
    ).astype(np.int64)
    unique_keys = distinct(keys)
    word_counts = np.diff(words.bounds)

    class_positions = (
        np.flatnonzero(np.frombuffer(data.tobytes().translate(table), bool))
        for table in COUNTED_BYTE_CLASSES
    )
    byte_stats = [
        word_counts,
        *(_count_per_segment(positions, offsets) for positions in class_positions),
    ]
    repeats = np.flatnonzero(keys[1:] == keys[:-1])
    word_stats = [
        np.ones(len(texts)),
        _count_per_segment(unique_keys, key_offsets),
        _count_per_segment(repeats, words.bounds),
    ]
    ratios = np.vstack(
        [
            byte_stats / np.maximum(np.diff(offsets), 1),
            word_stats / np.maximum(word_counts, 1),
        ]
    ).T
    text_ids, bin_ids = np.nonzero(
        (ratios[:, :, None] > RATIO_BIN_EDGES).reshape(len(texts), -1)
    )

    features = distinct(np.concatenate([unique_keys, key_offsets[text_ids] + bin_ids]))
    return to_list_array(
        (features % NUM_FEATURES).astype(np.int32),
        np.searchsorted(features, key_offsets),
    )


def _count_per_segment(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(positions, offsets))

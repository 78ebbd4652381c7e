"""PII detection: regex rules for strictly formatted values, and a conditional random field (CRF) for the rest.

The CRF assigns BIO tags to the tokens of each line, using the text and word shape of neighbouring tokens as features.
Entity types, such as names, addresses or national phone numbers, are learned from a labelled table.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, length, xxhash64

from dosetrail.llm.arrays import (
    TokenizedTexts,
    byte_class,
    offsets_to_segment_ids,
    run_start_mask,
    split_words,
    to_utf8_buffers,
)
from dosetrail.llm.crf import Crf
from dosetrail.llm.frames import bounded_sample, valid_utf8_text
from dosetrail.llm.spans import RegexRule, find_spans

MAX_EXAMPLES = 5000
MAX_EXAMPLE_CHARS = 2000
EPOCHS = 6

WORD_BYTES = byte_class(rb"[A-Za-z0-9.@+_()/\x80-\xFF-]")

# Relative token positions used for the lowercase text, coarse shape and fine shape features, respectively.
CONTEXT_OFFSETS = ((-2, -1, 0, 1, 2), (-2, -1, 0, 1, 2), (-1, 0, 1))
_CONTEXT_RADIUS = 2
_BEYOND_LINE, _UNKNOWN, _FIRST_KNOWN = range(3)
_MIN_COUNT = 3


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_octet(digits: str) -> bool:
    return not digits[:-3].strip("0") and int(digits[-3:]) <= 255


def _is_card(text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


RULES = (
    RegexRule(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        skip="[A-Za-z0-9._%+-]+",
    ),
    RegexRule(
        "ip",
        r"[0-9]+(?:\.[0-9]+){3}",
        lambda match: all(map(_is_octet, match[0].split("."))),
        skip="[0-9]+",
    ),
    RegexRule("card", r"[0-9](?:[\x20-]?[0-9])+", lambda match: _is_card(match[0])),
    RegexRule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= sum(map(str.isdigit, match[0])) <= 15,
    ),
)


class _LineSequences:
    """A tokenized block of texts, with one token sequence per line. Lines without tokens are skipped."""

    def __init__(self, texts: pa.Array):
        self.words: TokenizedTexts = split_words(texts, WORD_BYTES)
        self._data, self._text_starts = to_utf8_buffers(texts)
        self.text_of = offsets_to_segment_ids(self.words.bounds)
        line_ids = (
            np.searchsorted(np.flatnonzero(self._data == ord("\n")), self.words.starts)
            + self.text_of
        )
        self.opens_line = run_start_mask(line_ids)
        self.lengths = np.diff(np.flatnonzero(self.opens_line), append=len(line_ids))
        vocabulary = self.words.vocabulary.cast(pa.string())
        self._bare = pc.utf8_rtrim(vocabulary, ".")
        self.attributes = _extract_word_features(
            self._bare, pc.ends_with(vocabulary, ".")
        )

    def extents(self, token_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens' start and end offsets within their texts, in code points, excluding trailing periods."""
        continuation_bytes = np.flatnonzero(self._data >> 6 == 0b10)
        starts = self.words.starts[token_indices]
        ends = (
            starts
            + pc.binary_length(self._bare).to_numpy()[self.words.ids[token_indices]]
        )
        bases = self._text_starts[self.text_of[token_indices]]
        starts, ends, bases = (
            pos - np.searchsorted(continuation_bytes, pos)
            for pos in (starts, ends, bases)
        )
        return starts - bases, ends - bases

    def features(self, vocabularies: tuple[pa.Array, ...]) -> tuple[np.ndarray, int]:
        """Return the feature ids, one row per attribute and context offset, and the size of the feature space."""
        positions = np.arange(len(self.opens_line)) + _CONTEXT_RADIUS * np.cumsum(
            self.opens_line
        )
        rows, num_features = [], 0
        for values, vocabulary, offsets in zip(
            self.attributes, vocabularies, CONTEXT_OFFSETS
        ):
            codes = (
                pc.add(pc.index_in(values, vocabulary), _FIRST_KNOWN)
                .fill_null(_UNKNOWN)
                .to_numpy()
            )
            padded = np.full(
                len(positions) + _CONTEXT_RADIUS * (len(self.lengths) + 1),
                _BEYOND_LINE,
                np.int32,
            )
            padded[positions] = codes[self.words.ids]
            for offset in offsets:
                rows.append(padded[positions + offset] + num_features)
                num_features += _FIRST_KNOWN + len(vocabulary)
        return np.stack(rows), num_features


@dataclass(frozen=True)
class Tagger:
    """BIO sequence tagger. Tag 0 is O (outside); ``2k + 1`` and ``2k + 2`` are the B and I tags for ``kinds[k]``."""

    kinds: tuple[str, ...]
    known: tuple[pa.Array, ...]
    field: Crf

    def find(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
        lines = _LineSequences(texts)
        if not self.kinds or not len(lines.lengths):
            return
        tags = self.field.decode(lines.features(self.known)[0], lines.lengths)
        kinds = (tags - 1) // 2
        bounds = np.append(
            np.flatnonzero(run_start_mask(kinds) | (tags % 2 == 1) | lines.opens_line),
            len(tags),
        )
        span_runs = np.flatnonzero(tags[bounds[:-1]] % 2)
        begin_idx = bounds[span_runs]
        starts = lines.extents(begin_idx)[0]
        ends = lines.extents(bounds[span_runs + 1] - 1)[1]
        for row, kind, start, end in np.stack(
            [lines.text_of[begin_idx], kinds[begin_idx], starts, ends], 1
        ).tolist():
            if start < end:
                yield row, self.kinds[kind], start, end


def fit_tagger(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_chars: int = MAX_EXAMPLE_CHARS,
    epochs: int = EPOCHS,
) -> Tagger:
    """Train a tagger on a sample of ``max_examples`` rows whose ``text`` has at most ``max_chars`` characters.

    ``spans`` lists the ``kind``, ``start`` and ``end`` of all PII in a text. Rows with null ``spans`` are treated as
    unlabelled, and spans with a null field are ignored. A tagger trained without any spans detects nothing.
    """
    valid_spans = expr(
        "filter(spans, span -> span.kind IS NOT NULL AND span.start < span.end)"
    )
    valid_df = labelled_df.filter("spans IS NOT NULL").select(
        valid_utf8_text().alias("text"), valid_spans.alias("spans")
    )
    sample_key = xxhash64("text", "spans")
    sample_df = bounded_sample(
        valid_df.filter(length("text") <= max_chars), max_examples, sample_key
    )
    examples = sample_df.withColumn("order", sample_key).toArrow().sort_by("order")
    lines = _LineSequences(examples["text"].combine_chunks())
    spans = examples["spans"].to_pylist()
    kinds = tuple(sorted({span["kind"] for text_spans in spans for span in text_spans}))

    tags = np.zeros(len(lines.text_of), np.int64)
    starts, ends = lines.extents(np.arange(len(tags)))
    for text_spans, lo, hi in zip(spans, lines.words.bounds, lines.words.bounds[1:]):
        for span in text_spans:
            span_tokens = lo + np.flatnonzero(
                (starts[lo:hi] < span["end"]) & (ends[lo:hi] > span["start"])
            )
            tags[span_tokens] = 2 * kinds.index(span["kind"]) + 2
            tags[span_tokens[:1]] -= 1

    vocabularies = tuple(
        _get_frequent_values(values.take(lines.words.ids))
        for values in lines.attributes
    )
    features, num_features = lines.features(vocabularies)
    crf = Crf.fit(
        features, lines.lengths, tags, (num_features, 2 * len(kinds) + 1), epochs
    )
    prev_tag, next_tag = np.indices(crf.transitions.shape)
    invalid_transitions = (
        (next_tag > 0)
        & (next_tag % 2 == 0)
        & (prev_tag != next_tag)
        & (prev_tag != next_tag - 1)
    )
    crf.transitions[invalid_transitions] = -np.inf
    return Tagger(kinds, vocabularies, crf)


def find_personal_data(docs_df: DataFrame, tagger: Tagger) -> DataFrame:
    """Add or replace a ``spans`` column with all ``RULES`` matches and any additional spans found by the tagger.

    Null or empty texts have no spans, and long texts are not truncated. Spans with the same start follow rule order.
    Rows are processed independently, regardless of id, so empty input gives empty output.
    """
    return docs_df.withColumn("spans", find_spans(RULES, tagger.find))


def _get_frequent_values(values: pa.Array) -> pa.Array:
    distinct, counts = values.value_counts().flatten()
    return distinct.filter(pc.greater_equal(counts, _MIN_COUNT))


def _extract_word_features(
    words: pa.Array, has_period: pa.Array
) -> tuple[pa.Array, ...]:
    """Return each word's lowercase text, coarse shape and fine shape. Alphabetic words use their case as the shape."""
    case = pc.case_when(
        pc.make_struct(pc.utf8_is_title(words), pc.utf8_is_upper(words)), "Xx", "X", "x"
    )
    is_mixed = pc.invert(pc.utf8_is_alpha(words))
    masked_words = [
        re.sub(r"[^\W\d_]+", "x", word) for word in words.filter(is_mixed).to_pylist()
    ]

    def get_shapes(encode_digits) -> pa.Array:
        mixed_shapes = [
            re.sub("[0-9]+", lambda match: encode_digits(match[0]), word)
            for word in masked_words
        ]
        return pc.replace_with_mask(case, is_mixed, pa.array(mixed_shapes, pa.string()))

    coarse = get_shapes(
        lambda digits: "d" if _is_octet(digits) else "C" if _is_card(digits) else "D"
    )
    fine = pc.binary_join_element_wise(
        get_shapes(lambda digits: str(len(digits))), pc.if_else(has_period, ".", ""), ""
    )
    return pc.utf8_lower(words), coarse, fine

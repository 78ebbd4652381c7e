"""Detect and redact sensitive text spans using regex rules and a model. Offsets are code points, end-exclusive."""

import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    expr,
    greatest,
    lit,
    struct,
    substr,
    when,
)

from dosetrail.llm.frames import apply_text_udf

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, by_rule: boolean>>"
_ARROW_SPAN = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "by_rule": pa.bool_()}
)

# Yields (text index, kind, start, end) for each span in a batch of texts.
SpanFinder = Callable[[pa.Array], Iterable[tuple[int, str, int, int]]]


class RegexRule(NamedTuple):
    """Finds the leftmost non-overlapping matches of ``pattern`` that pass ``accepts``.

    Rejected matches are not retried. ``skip`` matches a run of text in which no match can start unless one starts at
    its first character. Skipping these runs keeps the search linear on adversarial input.
    """

    kind: str
    pattern: str
    accepts: Callable[[re.Match], bool] = bool
    skip: str | None = None

    def find(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
        regex = re.compile(
            f"(?P<whole>{self.pattern})" + (f"|{self.skip}" if self.skip else ""),
            re.ASCII,
        )
        for text_index, text in iter_matching_texts(texts, self.pattern):
            for match in regex.finditer(text):
                if match["whole"] and self.accepts(match):
                    yield text_index, self.kind, *match.span()


def iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield ``(index, text)`` for texts containing a match. Arrow's regex engine prefilters far faster than Python."""
    for text_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist():
        yield text_index, texts[text_index].as_py()


def find_spans(rules: Sequence[RegexRule], model: SpanFinder) -> Column:
    """Return all rule spans plus model spans not contained in a rule span, sorted by start offset, then rule order."""
    return apply_text_udf(
        partial(_find_block_spans, rules=rules, model=model), SPANS_TYPE
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a ``[kind]`` placeholder. Overlapping spans are merged, and null text stays null."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap_text = substr(text, acc["reach"] + 1, span["start"] - acc["reach"])
        segment = when(
            span["start"] >= acc["reach"],
            concat(gap_text, lit("["), span["kind"], lit("]")),
        )
        max_end = greatest(acc["reach"], span["end"])
        return struct(
            concat_ws("", acc["text"], segment).alias("text"), max_end.alias("reach")
        )

    initial = expr("CAST(struct('', 0) AS struct<text: string, reach: bigint>)")
    return aggregate(
        spans,
        initial,
        redact_span,
        lambda acc: concat(acc["text"], substr(text, acc["reach"] + 1)),
    )


def _find_block_spans(
    texts: pa.Array, rules: Sequence[RegexRule], model: SpanFinder
) -> pa.Array:
    text_spans = [[] for _ in range(len(texts))]
    model_spans = {}
    for rule in rules:
        for text_index, *span in rule.find(texts):
            text_spans[text_index].append((*span, True))
    for text_index, *span in model(texts):
        model_spans.setdefault(text_index, []).append((*span, False))
    for text_index, spans in model_spans.items():
        text_spans[text_index] += _drop_contained_spans(spans, text_spans[text_index])
    priority = {rule.kind: index for index, rule in enumerate(rules)}
    ordered = [
        sorted(spans, key=lambda span: (span[1], priority.get(span[0], len(priority))))
        for spans in text_spans
    ]
    return pa.array(ordered, pa.list_(_ARROW_SPAN))


def _drop_contained_spans(spans: list[tuple], other_spans: list[tuple]) -> list[tuple]:
    starts, ends = zip((-1, -1), *sorted(other[1:3] for other in other_spans))
    max_ends = list(accumulate(ends, max))
    return [
        span for span in spans if max_ends[bisect_right(starts, span[1]) - 1] < span[2]
    ]

"""Secret detection: regex rules for well-known formats, and a character-level CNN for all other candidates.

A candidate is any value after ``:`` or ``=``, or any long token that has a digit or is camel case. The CNN scores
the full candidate with its context. Its output is calibrated on held-out findings, which are also used to lower the
decision threshold as far as needed to meet the target recall.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, substr, xxhash64

from dosetrail.llm.char_cnn import CharCnn, Example
from dosetrail.llm.frames import bounded_sample, valid_utf8_text
from dosetrail.llm.logistic import fit_calibration, sigmoid
from dosetrail.llm.spans import RegexRule, find_spans, iter_matching_texts

CONTEXT_CHARS = 24
MAX_FINDINGS = 20_000
MAX_FINDING_CHARS = 1000
EPOCHS = 6
CALIBRATION_SHARE = 0.3
CANDIDATE_BATCH_SIZE = 4096

RULES = (
    RegexRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match["value"]) >= 8,
    ),
    RegexRule("access", "AKIA[A-Z0-9]{12,}"),
    RegexRule("hex", "[0-9a-f]{32,}"),
)

_DIGIT_OR_CAMEL_CASE_PATTERN = "[0-9]|[a-z][A-Z]"
_CANDIDATE_PATTERN = re.compile(
    r"""[:=]\x20*["']?(?P<value>[^\s"'<>,;:=@]{6,}=*)|(?P<token>[A-Za-z0-9+/_.-]{12,})"""
)


@dataclass(frozen=True)
class SecretModel:
    """Calibrated classifier that flags a candidate as a secret if ``sigmoid(slope * margin + shift) >= threshold``."""

    network: CharCnn | None = None
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def probabilities(self, examples: Sequence[Example]) -> np.ndarray:
        return sigmoid(
            self.slope * self.network.margins(examples).astype(np.float64) + self.shift
        )

    def find(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
        if self.network is None:
            return
        matched_texts = dict(
            iter_matching_texts(texts, f"[:=]|{_DIGIT_OR_CAMEL_CASE_PATTERN}")
        )
        candidate_spans = [
            (row, start, end)
            for row, text in matched_texts.items()
            for start, end in candidates(text)
        ]
        for offset in range(0, len(candidate_spans), CANDIDATE_BATCH_SIZE):
            batch = candidate_spans[offset : offset + CANDIDATE_BATCH_SIZE]
            scores = self.probabilities(
                [
                    extract_with_context(matched_texts[row], start, end)
                    for row, start, end in batch
                ]
            )
            for (row, start, end), score in zip(batch, scores):
                if score >= self.threshold:
                    yield row, "secret", start, end


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each candidate secret, excluding trailing periods."""
    for match in _CANDIDATE_PATTERN.finditer(text):
        candidate = match[match.lastgroup].rstrip(".")
        start = match.start(match.lastgroup)
        if candidate and (
            match.lastgroup == "value"
            or re.search(_DIGIT_OR_CAMEL_CASE_PATTERN, candidate)
        ):
            yield start, start + len(candidate)


def extract_with_context(text: str, start: int, end: int) -> Example:
    return (
        text[max(start - CONTEXT_CHARS, 0) : start],
        text[start:end],
        text[end : end + CONTEXT_CHARS],
    )


def fit_secret_model(
    findings_df: DataFrame,
    recall: float = 0.98,
    confidence: float = 0.95,
    max_findings: int = MAX_FINDINGS,
    max_chars: int = MAX_FINDING_CHARS,
    epochs: int = EPOCHS,
) -> SecretModel:
    """Train a secret classifier on findings, where ``is_secret`` labels the span ``text[start:end]``.

    Samples ``max_findings`` findings of up to ``max_chars`` characters. Rows with nulls are dropped and duplicates
    count once. Unless both classes appear in both the training and calibration splits, the model detects nothing.
    """
    start = col("start")
    end = col("end")
    text = valid_utf8_text()
    valid_df = findings_df.dropna(subset=["text", "is_secret"]).filter(
        (start >= 0) & (end - start).between(1, max_chars)
    )
    valid_df = valid_df.select(
        substr(
            text,
            greatest(start - CONTEXT_CHARS, lit(0)) + 1,
            least(start, lit(CONTEXT_CHARS)),
        ).alias("before"),
        substr(text, start + 1, end - start).alias("candidate"),
        substr(text, end + 1, lit(CONTEXT_CHARS)).alias("after"),
        col("is_secret").cast("boolean"),
    )
    sample_df = bounded_sample(valid_df, max_findings, xxhash64(*valid_df.columns))
    rows = sorted(sample_df.select(F.hash(*valid_df.columns), "*").collect())
    examples = [tuple(row[1:4]) for row in rows]
    labels = np.array([row.is_secret for row in rows], bool)
    split = round(CALIBRATION_SHARE * len(rows))
    if len(set(labels[:split])) < 2 or len(set(labels[split:])) < 2:
        return SecretModel()

    network = CharCnn.fit(examples[split:], labels[split:], epochs)
    margins = network.margins(examples[:split]).astype(np.float64)
    (slope,), shift = fit_calibration(margins, labels[:split])
    threshold = recall_threshold(
        sigmoid(slope * margins[labels[:split]] + shift), recall, confidence
    )
    return SecretModel(network, float(slope), shift, min(threshold, 0.5))


def recall_threshold(
    secret_scores: np.ndarray, recall: float, confidence: float
) -> float:
    """Return the highest score that, used as a threshold, achieves the target ``recall`` with the given confidence.

    The number of held-out secrets below the true threshold is binomially distributed. Returns 0 if there are too few
    held-out secrets to reach that confidence.
    """
    n, cdf, threshold = len(secret_scores), 0.0, 0.0
    for misses, score in enumerate(np.sort(secret_scores)):
        log_binom_coeff = (
            math.lgamma(n + 1) - math.lgamma(misses + 1) - math.lgamma(n - misses + 1)
        )
        cdf += math.exp(
            log_binom_coeff
            + misses * math.log(1 - recall)
            + (n - misses) * math.log(recall)
        )
        if cdf > 1 - confidence:
            break
        threshold = float(score)
    return threshold


def find_secrets(docs_df: DataFrame, model: SecretModel) -> DataFrame:
    """Add or replace a ``spans`` column with all ``RULES`` matches and any additional ``secret`` spans from the model.

    Null or empty texts have no spans, and long texts and candidates are not truncated. Spans with the same start
    follow rule order. Rows are processed independently, regardless of id, so empty input gives empty output.
    """
    return docs_df.withColumn("spans", find_spans(RULES, model.find))

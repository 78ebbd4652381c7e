"""Language identification by string-kernel ridge regression.

The kernel counts the distinct character n-grams, of all lengths up to ``MAX_NGRAM_LENGTH``, that two texts share,
normalized so that self-similarity is 1. The Nystroem method approximates the full kernel matrix using the kernel
against a small set of landmark texts. Tasks accumulate the normal equations, which are solved to fit a one-vs-rest
ridge regression per language. Scoring multiplies blocks of binary n-gram vectors by the combined landmark weights.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from dosetrail.llm.arrays import (
    to_list_array,
    iter_blocks,
    distinct,
    flatten_lists,
    offsets_to_segment_ids,
)
from dosetrail.llm.frames import (
    bounded_sample,
    valid_utf8_text,
    apply_text_udf,
    temp_column_name,
    expand_struct,
)

UNDETERMINED = "und"
LETTER = r"\p{L}"

MAX_NGRAM_LENGTH = 4
NUM_LANDMARKS = 256
MAX_TRAINING_ROWS = 20_000
RIDGE_PENALTY = 0.1
MIN_SCORE = 0.4

# Pack a text's index within its block and an n-gram hash into 32 bits, so one sort deduplicates n-grams per text.
NGRAM_HASH_BITS = 22
BLOCK_ROWS = 64
BLOCK_BYTES = 1 << 16
TRAINING_ROWS_PER_TASK = 1000

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class GramMatrix:
    """A matrix indexed by n-gram hash. ``row_of`` maps hashes not found in any landmark to a trailing zero row."""

    row_of: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> "GramMatrix":
        row_of = np.full(1 << NGRAM_HASH_BITS, len(ngrams), np.int32)
        row_of[ngrams] = np.arange(len(ngrams))
        return cls(row_of, np.pad(values, ((0, 1), (0, 0))))

    def __reduce__(self):
        return self.of, (
            np.flatnonzero(self.row_of < len(self.values) - 1),
            self.values[:-1],
        )

    def times_presence(self, texts: pa.Array) -> np.ndarray:
        """Multiply the texts' L2-normalized binary n-gram vectors by this matrix, using only the referenced rows."""
        ngrams, offsets = _extract_ngram_hashes(texts)
        row_idx = self.row_of[ngrams]
        is_used = np.zeros(len(self.values), bool)
        is_used[row_idx] = True
        used_rows = np.flatnonzero(is_used)
        row_to_column = np.empty(len(is_used), np.int64)
        row_to_column[used_rows] = np.arange(len(used_rows))
        presence = np.zeros((len(texts), len(used_rows)), np.float32)
        presence[offsets_to_segment_ids(offsets), row_to_column[row_idx]] = 1
        return presence @ self.values[used_rows] / np.sqrt(np.diff(offsets))[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``weights`` holds the landmark vectors times their coefficients, one column per language."""

    languages: tuple[str, ...]
    weights: GramMatrix

    def predict(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_idx = np.flatnonzero(
            pc.match_substring_regex(texts, LETTER).to_numpy(zero_copy_only=False)
        )
        if self.languages and len(valid_idx):
            raw_scores = self.weights.times_presence(texts.take(valid_idx))
            clipped_scores = np.maximum(raw_scores, 1e-9)
            labels[valid_idx] = np.array(self.languages, object)[
                raw_scores.argmax(axis=1)
            ]
            scores[valid_idx] = np.round(
                clipped_scores.max(axis=1) / clipped_scores.sum(axis=1), 6
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )


def fit_language_model(
    labelled_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    landmarks: int = NUM_LANDMARKS,
    ridge: float = RIDGE_PENALTY,
) -> LanguageModel:
    """Fit a model on the full ``text`` and ``lang`` of up to ``max_rows`` rows, sampled evenly across languages.

    Rows with a null language or no letters are ignored, and duplicate rows count once.
    """
    valid_df = labelled_df.select(
        valid_utf8_text().alias("text"), col("lang").cast("string")
    )
    valid_df = valid_df.filter(col("lang").isNotNull() & col("text").rlike(LETTER))
    sample_df = bounded_sample(valid_df, max_rows, xxhash64("text"), col("lang"))
    language_counts = dict(sample_df.groupBy("lang").count().collect())
    languages = tuple(sorted(language_counts))
    if not languages:
        return LanguageModel((), GramMatrix.of(np.empty(0, int), np.empty((0, 0))))

    landmarks_df = bounded_sample(
        sample_df, landmarks, xxhash64("text", "lang"), col("lang")
    )
    ngrams, presence = _build_landmark_matrix(landmarks_df)
    norms = np.sqrt(presence.sum(axis=0))
    chunks = (
        chunk.astype(np.float64)
        for chunk in np.array_split(presence, 1 + len(presence) // 4096)
    )
    landmark_kernel = sum(chunk.T @ chunk for chunk in chunks) / np.outer(norms, norms)

    num_partitions = -(-sum(language_counts.values()) // TRAINING_ROWS_PER_TASK)
    accumulate = partial(
        _accumulate_normal_equations,
        landmarks=GramMatrix.of(ngrams, presence),
        norms=norms,
        languages=languages,
    )
    partial_sums_df = sample_df.repartition(num_partitions).mapInArrow(
        accumulate, "cell bigint, value double"
    )
    totals = (
        partial_sums_df.groupBy("cell")
        .sum("value")
        .toArrow()
        .sort_by("cell")
        .column(1)
        .to_numpy()
    )
    normal_matrix, rhs = np.hsplit(totals.reshape(len(norms), -1), [len(norms)])

    # Nystroem features are the kernel against the landmarks times the inverse square root of the landmark kernel.
    eigvals, eigvecs = np.linalg.eigh(landmark_kernel)
    inv_sqrt = eigvecs[:, eigvals > 1e-8] / np.sqrt(eigvals[eigvals > 1e-8])
    coefficients = inv_sqrt @ np.linalg.solve(
        inv_sqrt.T @ normal_matrix @ inv_sqrt + ridge * np.eye(inv_sqrt.shape[1]),
        inv_sqrt.T @ rhs,
    )
    weights = np.einsum("gl,lc->gc", presence, coefficients / norms[:, None])
    return LanguageModel(languages, GramMatrix.of(ngrams, weights))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the predicted language's share (0 to 1) of the model's positive outputs.

    Ties are broken alphabetically. Null texts and texts without letters get ``und`` with score 0, as do all texts if
    the model has no languages. Each row is scored independently on its full text, regardless of id, so empty input
    produces empty output. Existing columns with the output names are overwritten.
    """
    prediction = apply_text_udf(
        model.predict,
        "struct<lang_pred: string, score: double>",
        BLOCK_BYTES,
        BLOCK_ROWS,
    )
    return expand_struct(docs, prediction)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    allowed_languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows classified as one of ``allowed_languages`` with a score of at least ``min_score``, unchanged.

    By default, all of the model's languages are allowed. If it has none, the default is to drop only texts without
    letters, since the model has no basis for rejecting others.
    """
    if allowed_languages is None and not model.languages:
        return docs.filter(valid_utf8_text().rlike(LETTER))
    row_col = temp_column_name()
    predictions_df = identify_languages(
        docs.select("text", struct("*").alias(row_col)), model
    )
    is_allowed = col("lang_pred").isin(
        list(model.languages if allowed_languages is None else allowed_languages)
    )
    return predictions_df.filter(is_allowed & (col("score") >= min_score)).select(
        f"{row_col}.*"
    )


def _extract_ngram_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram hashes of each lower-cased, space-padded text, along with per-text offsets."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    text_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << NGRAM_HASH_BITS
    char_prefixes = np.repeat(text_prefixes[:-1], [len(text) for text in padded])
    hashes = np.ones(len(code_points) + 1, np.uint32)
    keys = []
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = ((hashes ^ hashes >> 15)[:-1] + code_points[shift:]) * _HASH_MULTIPLIER
        keys.append(
            (char_prefixes[shift:] | hashes >> (32 - NGRAM_HASH_BITS))[
                char_prefixes[shift:] == char_prefixes[: len(hashes)]
            ]
        )
    unique_keys = distinct(np.concatenate(keys))
    return (unique_keys & (1 << NGRAM_HASH_BITS) - 1).astype(np.int32), np.searchsorted(
        unique_keys, text_prefixes
    )


def _build_landmark_matrix(landmarks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the landmarks' sorted n-gram hashes and a boolean presence matrix of shape (n-grams, landmarks)."""
    ngrams_col = apply_text_udf(
        lambda texts: to_list_array(*_extract_ngram_hashes(texts)),
        "array<int>",
        BLOCK_BYTES,
        BLOCK_ROWS,
    )
    table = (
        landmarks.select(xxhash64("text").alias("order"), ngrams_col.alias("grams"))
        .toArrow()
        .sort_by("order")
    )
    hashes, offsets = flatten_lists(table["grams"].combine_chunks())
    ngrams, row_idx = np.unique(hashes, return_inverse=True)
    presence = np.zeros((len(ngrams), len(table)), bool)
    presence[row_idx, offsets_to_segment_ids(offsets)] = True
    return ngrams, presence


def _accumulate_normal_equations(
    batches: Iterator[pa.RecordBatch],
    landmarks: GramMatrix,
    norms: np.ndarray,
    languages: tuple[str, ...],
) -> Iterator[pa.RecordBatch]:
    """Compute K'[K Y] for one partition, where K is the kernel against the landmarks and Y is the one-hot labels."""
    total = np.zeros((len(norms), len(norms) + len(languages)))
    one_hot = np.eye(len(languages))
    for batch in batches:
        blocks = iter_blocks(batch["text"], BLOCK_BYTES, BLOCK_ROWS)
        kernel = (
            np.vstack([landmarks.times_presence(block) for block in blocks]) / norms
        )
        total += kernel.T @ np.hstack(
            [
                kernel,
                one_hot[pc.index_in(batch["lang"], pa.array(languages)).to_numpy()],
            ]
        )
    yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

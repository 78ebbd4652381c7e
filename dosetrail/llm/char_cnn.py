"""Byte-level CNN that classifies a candidate span using its left and right context.

The three segments share convolution filters. Each is max-pooled separately, so candidates can be any length, and one
hidden layer combines the candidate features with the context features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from dosetrail.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
)
from dosetrail.llm.logistic import sigmoid

KERNEL_SIZE = 5
EMBEDDING_DIM = 12
NUM_FILTERS = 48
HIDDEN_DIM = 32
NUM_SEGMENTS = 3

BATCH_SIZE = 32
LEARNING_RATE = 0.005
WEIGHT_DECAY = 0.1
POSITIONS_PER_CHUNK = 1 << 16

# This byte never occurs in UTF-8, so it can mark segment boundaries.
_PADDING = b"\xff" * (KERNEL_SIZE - 1)

# (left context, candidate, right context)
Example = tuple[str, str, str]


@dataclass(frozen=True)
class CharCnn:
    """CNN model weights. The last row of ``filters``, ``hidden`` and ``output`` is that layer's bias."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[Example], labels: np.ndarray, epochs: int
    ) -> "CharCnn":
        """Minimize log loss with AdamW, using a fixed seed and a learning rate that decays linearly to zero."""
        rng = np.random.default_rng(0)
        model = cls.initial(rng)
        layers = list(vars(model).values())
        first_moments, second_moments = (
            [np.zeros_like(layer) for layer in layers] for _ in range(2)
        )
        n_batches = -(-len(examples) // BATCH_SIZE)
        batches = [
            batch
            for _ in range(epochs)
            for batch in np.array_split(rng.permutation(len(examples)), n_batches)
        ]
        for step, batch in enumerate(batches, 1):
            lr = LEARNING_RATE * (1 - (step - 1) / len(batches))
            gradients = model.gradients([examples[i] for i in batch], labels[batch])
            for layer, gradient, m, v in zip(
                layers, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                layer -= lr * (update + WEIGHT_DECAY * layer)
        return model

    @classmethod
    def initial(cls, rng: np.random.Generator) -> "CharCnn":
        """Initialize random weights.

        Bytes in the same character class get similar embeddings, so patterns learned on some digits generalize to
        the others.
        """
        predicates = (
            bytes.isdigit,
            bytes.islower,
            bytes.isupper,
            bytes.isspace,
            bytes.isascii,
        )
        classes = np.array(
            [
                [predicate(bytes([value])) for predicate in predicates]
                for value in range(256)
            ]
        )
        embedding = classes @ rng.normal(
            0, 0.5, (len(predicates), EMBEDDING_DIM)
        ) + rng.normal(0, 0.3, (256, EMBEDDING_DIM))
        shapes = [
            (KERNEL_SIZE * EMBEDDING_DIM + 1, NUM_FILTERS),
            (NUM_SEGMENTS * NUM_FILTERS + 2, HIDDEN_DIM),
            (HIDDEN_DIM + 1,),
        ]
        layers = [
            embedding,
            *(rng.normal(0, shape[0] ** -0.5, shape) for shape in shapes),
        ]
        return cls(*(layer.astype(np.float32) for layer in layers))

    def margins(self, examples: Sequence[Example]) -> np.ndarray:
        """Return the logit for each example. Long inputs are convolved in chunks of bounded size."""
        windows, offsets = _windows(examples)
        segment_ids = offsets_to_segment_ids(offsets)
        pooled = np.zeros((len(offsets) - 1, NUM_FILTERS), self.filters.dtype)
        for start in range(0, len(windows), POSITIONS_PER_CHUNK):
            chunk = slice(start, start + POSITIONS_PER_CHUNK)
            segment_starts = np.flatnonzero(run_start_mask(segment_ids[chunk]))
            chunk_max = np.maximum.reduceat(
                self._embedded(windows[chunk]) @ self.filters, segment_starts
            )
            segments = segment_ids[chunk][segment_starts]
            pooled[segments] = np.maximum(pooled[segments], chunk_max)
        return (
            _add_bias_column(
                np.maximum(_build_dense_inputs(pooled, examples) @ self.hidden, 0)
            )
            @ self.output
        )

    def gradients(
        self, examples: Sequence[Example], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradient of the mean log loss for each layer by backpropagation."""
        windows, offsets = _windows(examples)
        segment_ids = offsets_to_segment_ids(offsets)
        embedded = self._embedded(windows)
        conv_out = embedded @ self.filters
        pooled = np.maximum(np.maximum.reduceat(conv_out, offsets[:-1]), 0)
        dense_inputs = _build_dense_inputs(pooled, examples)
        hidden_out = _add_bias_column(np.maximum(dense_inputs @ self.hidden, 0))

        grad_logits = (
            (sigmoid(hidden_out @ self.output) - labels) / len(labels)
        ).astype(hidden_out.dtype)
        grad_hidden = (np.outer(grad_logits, self.output) * (hidden_out > 0))[:, :-1]
        grad_pooled = (
            grad_hidden @ self.hidden[: NUM_SEGMENTS * NUM_FILTERS].T
        ).reshape(pooled.shape)
        is_max = (conv_out == pooled[segment_ids]).astype(hidden_out.dtype)
        grad_conv = (
            is_max
            * (grad_pooled / np.maximum(np.add.reduceat(is_max, offsets[:-1]), 1))[
                segment_ids
            ]
        )
        grad_embedded = (grad_conv @ self.filters[:-1].T).reshape(-1, EMBEDDING_DIM)
        grad_embedding = np.stack(
            [np.bincount(windows.ravel(), column, 256) for column in grad_embedded.T],
            axis=1,
        )
        return [
            grad_embedding,
            embedded.T @ grad_conv,
            dense_inputs.T @ grad_hidden,
            hidden_out.T @ grad_logits,
        ]

    def _embedded(self, windows: np.ndarray) -> np.ndarray:
        return _add_bias_column(
            self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        )


def _windows(examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
    """Return all sliding byte windows that overlap a segment, and the offsets of each segment's windows."""
    segments = [
        _PADDING + segment.encode() for example in examples for segment in example
    ]
    data = np.frombuffer(b"".join(segments) + _PADDING, np.uint8)
    return sliding_window_view(data, KERNEL_SIZE), lengths_to_offsets(
        [len(segment) for segment in segments]
    )


def _build_dense_inputs(pooled: np.ndarray, examples: Sequence[Example]) -> np.ndarray:
    """Combine each example's pooled features with its candidate's log length, since pooling discards length."""
    log_lengths = np.log1p(
        [len(candidate) for _, candidate, _ in examples], dtype=pooled.dtype
    )
    return _add_bias_column(
        np.column_stack([pooled.reshape(len(examples), -1), log_lengths])
    )


def _add_bias_column(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([matrix, np.ones(len(matrix), matrix.dtype)])

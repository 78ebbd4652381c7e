"""Linear-chain conditional random field (CRF), vectorized over batches of sequences with NumPy."""

from dataclasses import dataclass

import numpy as np

from dosetrail.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

BATCH_SIZE = 64
LEARNING_RATE = 0.3
REG_PARAM = 0.3


class _PackedSequences:
    """Sequences packed in time-major order, longest first, so each timestep is one slice with no padding.

    ``tokens`` maps packed positions to original token indices. ``moves`` holds (previous, current) timestep slices,
    with the previous slice restricted to the sequences that are still active.
    """

    def __init__(self, lengths: np.ndarray):
        starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        offsets = lengths_to_offsets(batch_sizes)
        self.tokens = starts[
            concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ] + offsets_to_segment_ids(offsets)
        self.steps = [
            slice(*bounds)
            for bounds in zip(offsets[:-1].tolist(), offsets[1:].tolist())
        ]
        self.moves = [
            (slice(prev.start, prev.start + curr.stop - curr.start), curr)
            for prev, curr in zip(self.steps, self.steps[1:])
        ]

    def restore(self, values: np.ndarray) -> np.ndarray:
        restored = np.empty_like(values)
        restored[self.tokens] = values
        return restored


@dataclass(frozen=True)
class Crf:
    """CRF model with emission weights per (feature, tag) and transition weights per (tag, next tag).

    Sequences are passed as ``features`` (one row per template, one column per token) and their positive ``lengths``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        lengths: np.ndarray,
        tags: np.ndarray,
        shape: tuple,
        epochs: int,
    ) -> "Crf":
        """Maximize the L2-regularized log-likelihood of ``tags`` with AdaGrad. ``shape`` is (n_features, n_tags)."""
        model = cls(
            np.zeros(shape, np.float32), np.zeros((shape[1], shape[1]), np.float32)
        )
        params = (model.weights, model.transitions)
        sq_grad_sums = [np.full_like(param, 1e-3) for param in params]
        rng = np.random.default_rng(0)
        starts = lengths_to_offsets(lengths)
        for _ in range(epochs if len(lengths) else 0):
            for batch in np.array_split(
                rng.permutation(len(lengths)), -(-len(lengths) // BATCH_SIZE)
            ):
                token_indices = concat_ranges(starts[batch], lengths[batch])
                gradients = model.gradients(
                    features[:, token_indices], lengths[batch], tags[token_indices]
                )
                for param, gradient, sq_grad_sum in zip(
                    params, gradients, sq_grad_sums
                ):
                    gradient += REG_PARAM * len(batch) / len(lengths) * param
                    sq_grad_sum += gradient**2
                    param -= LEARNING_RATE * gradient / np.sqrt(sq_grad_sum)
        return model

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely tag sequences using Viterbi decoding."""
        packed = _PackedSequences(lengths)
        scores = np.ascontiguousarray(self._emissions(features[:, packed.tokens]).T)
        for prev, curr in packed.moves:
            scores[:, curr] += (
                scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
        tags = scores.argmax(axis=0)
        for prev, curr in reversed(packed.moves):
            tags[prev] = (scores[:, prev] + self.transitions[:, tags[curr]]).argmax(
                axis=0
            )
        return packed.restore(tags)

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the negative log-likelihood gradient (expected minus observed counts) using forward-backward."""
        packed = _PackedSequences(lengths)
        features, tags = features[:, packed.tokens], tags[packed.tokens]
        scores = self._emissions(features).astype(np.float64)
        exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions, dtype=np.float64)

        forward = _normalize_rows(exp_emissions)
        backward = np.ones_like(exp_emissions)
        for prev, curr in packed.moves:
            forward[curr] = _normalize_rows(
                forward[prev] @ exp_transitions * exp_emissions[curr]
            )
        grad_transitions = np.zeros_like(exp_transitions)
        for prev, curr in reversed(packed.moves):
            weighted_backward = _normalize_rows(exp_emissions[curr] * backward[curr])
            backward[prev] = weighted_backward @ exp_transitions.T
            normalizer = (forward[prev] * backward[prev]).sum(axis=1, keepdims=True)
            grad_transitions += (
                (forward[prev] / normalizer).T @ weighted_backward * exp_transitions
            )
            np.subtract.at(grad_transitions, (tags[prev], tags[curr]), 1)

        errors = _normalize_rows(forward * backward)
        errors[np.arange(len(tags)), tags] -= 1
        grad_weights = [
            np.bincount(
                features.ravel(), np.tile(error, len(features)), len(self.weights)
            )
            for error in errors.T
        ]
        return np.stack(grad_weights, axis=1), grad_transitions

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        scores = self.weights.take(features[0], axis=0)
        for template in features[1:]:
            scores += self.weights.take(template, axis=0)
        return scores


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)

"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017) for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dosetrail.llm.arrays import byte_class, distinct, split_words

WORD_BYTES = byte_class(rb"[^\x20\x09-\x0D]")

BIN_BITS = 8
NUM_BINS = 1 << BIN_BITS

_VALUE_BITS = 62 - BIN_BITS
_EMPTY_BIN = np.iinfo(np.uint64).max
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts), WORD_BYTES)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
    shingle_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        shingle_hashes = (
            shingle_hashes * _GOLDEN_GAMMA
            + padded[offset : offset + len(shingle_hashes)]
        )
    shingle_hashes = _mix64(shingle_hashes)
    word_counts = np.diff(words.bounds)
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    stops = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        distinct(shingle_hashes[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


def compute_minhash(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute a MinHash sketch of ``NUM_BINS`` values for each set.

    Two sketches match in a given bin with probability equal to the Jaccard similarity of their sets.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from the earliest round.
    After ``NUM_BINS`` rounds, each further round assigns all elements to the next bin, so even a single element fills
    every bin. A set is skipped once its sketch is full, which takes about ``NUM_BINS * log(NUM_BINS)`` insertions.
    """
    sketches = np.full((len(shingle_sets), NUM_BINS), _EMPTY_BIN)
    elements = np.concatenate(shingle_sets)
    set_ids = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    num_rounds = 0
    while len(elements):
        # Later rounds never overwrite a filled bin, so rounds can be batched.
        rounds = np.arange(
            num_rounds,
            min(num_rounds + num_rounds // 2 + 1, 2 * NUM_BINS),
            dtype=np.uint64,
        )[:, None]
        hashes = _mix64(elements + rounds * _GOLDEN_GAMMA)
        bins = np.where(rounds < NUM_BINS, hashes % NUM_BINS, rounds % NUM_BINS).astype(
            np.int64
        )
        values = rounds << _VALUE_BITS | hashes >> (64 - _VALUE_BITS)
        np.minimum.at(
            sketches.ravel(), (set_ids * NUM_BINS + bins).ravel(), values.ravel()
        )
        has_empty_bin = (sketches.max(axis=1) == _EMPTY_BIN)[set_ids]
        elements = elements[has_empty_bin]
        set_ids = set_ids[has_empty_bin]
        num_rounds = num_rounds + len(rounds)
    return sketches


def compute_band_keys(sketches: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Compute one LSH key for each band of ``rows_per_band`` consecutive sketch values."""
    num_bands = NUM_BINS // rows_per_band
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in range(rows_per_band):
        keys = _mix64(
            keys + sketches[:, row : num_bands * rows_per_band : rows_per_band]
        )
    return keys.view(np.int64)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31

"""Flat NumPy views of text batches for vectorized processing, avoiding Python loops over words or characters."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import xxhash

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 2048


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On hashes, this is several times faster than ``np.unique``."""
    values = np.sort(values)
    return values.compress(run_start_mask(values))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list array into values and offsets. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets into that buffer."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_blocks(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES, max_rows: int = BLOCK_ROWS
) -> Iterator[pa.Array]:
    """Yield consecutive slices limited by ``max_bytes`` and ``max_rows``. An oversized text gets its own slice."""
    offsets, start = to_utf8_buffers(texts)[1], 0
    while start < len(texts):
        byte_limit_stop = (
            np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield texts[start:stop]
        start = stop


def byte_class(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table with 1 for bytes that match the pattern and 0 otherwise."""
    return bytes(bool(regex.fullmatch(pattern, bytes([value]))) for value in range(256))


class TokenizedTexts(NamedTuple):
    """A tokenized batch, holding each word's ``vocabulary`` index and start byte, and each text's word offsets."""

    ids: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike word ids, hashes are stable across batches."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[
            self.ids
        ]


def split_words(texts: pa.Array, word_bytes: bytes) -> TokenizedTexts:
    """Split texts into words, defined as maximal runs of bytes matching a ``byte_class`` lookup table."""
    data, offsets = to_utf8_buffers(texts)
    in_word = np.frombuffer(data.tobytes().translate(word_bytes), bool)
    is_run_start = run_start_mask(in_word)
    is_run_start[offsets[offsets < len(data)]] = True
    run_offsets = np.append(np.flatnonzero(is_run_start), len(data))
    word_runs = np.flatnonzero(in_word[run_offsets[:-1]])
    starts = run_offsets[word_runs]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(run_offsets[word_runs + 1] - starts)),
        pa.py_buffer(data.compress(in_word)),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    return TokenizedTexts(
        words.indices.to_numpy(),
        words.dictionary,
        starts,
        np.searchsorted(starts, offsets),
    )

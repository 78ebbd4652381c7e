"""Byte-level BPE as a tree reduction over a monoid.

Encodings form a monoid: the product of two is the encoding of their concatenated bytes. Each piece (one match of the
split pattern) is therefore encoded by recursively encoding its halves and joining the results. Merges never cross
piece boundaries, so combining pieces is plain concatenation, as is all of decoding.

A join re-encodes only a window around the boundary, and the result is still exact. Until a merge first crosses the
boundary between two adjacent tokens, their bytes merge as they would in isolation. A token sequence is therefore the
encoding of its bytes if and only if each adjacent pair is the encoding of that pair's bytes. Pairs within the
re-encoded window or within either side already satisfy this, so only the two at the window's edges need checking.
"""

import base64
import heapq
from array import array
from collections.abc import Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from dosetrail.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    concat_ranges,
)
from dosetrail.llm.frames import limit_arrow_batch_size, apply_text_udf, expand_struct

# Standard pre-tokenization pattern for byte-level BPE: contractions, words, numbers, other symbols and whitespace.
# Whether a recently added character counts as a letter depends on the Unicode version of the installed regex package.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_CACHE_BYTES = 32 << 20
DECODE_FAN_IN = 64

Tokens = tuple[int, ...]


class _BoundedCache(dict):
    """Memoization cache that evicts all entries once its estimated size exceeds ``MAX_CACHE_BYTES``."""

    size = 0

    def keep(self, key: Sequence, value: Sequence) -> Sequence:
        if self.size > MAX_CACHE_BYTES:
            self.clear()
            self.size = 0
        self.size += 150 + 6 * len(key)
        self[key] = value
        return value


class Vocabulary:
    """A BPE vocabulary, in which a token's id is also its rank: lower ranks merge first."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary must have a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)
        self.spellings = {rank: token for token, rank in ranks.items()}
        self._pieces = _BoundedCache()
        self._subtrees = _BoundedCache()
        self._windows = _BoundedCache()

    def __reduce__(self):
        return type(self), (self.ranks, self.pattern.pattern)

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a file with one base64-encoded token and its rank per line. Executors do not need access to it."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        get_cached = self._pieces.get
        packed = [
            b"".join(
                [
                    get_cached(piece) or self._encode_piece(piece)
                    for piece in self.pattern.findall(text)
                ]
            )
            for text in texts.to_pylist()
        ]
        return to_list_array(
            np.frombuffer(b"".join(packed), np.int32),
            lengths_to_offsets([len(ids) // 4 for ids in packed]),
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes. A null list gives empty bytes; any null or unknown id gives null."""
        ids = token_ids.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._by_id)))
        token_bytes = self._by_id.take(pc.if_else(in_range, ids, None))
        return _tree_concat(
            token_bytes, token_ids.value_lengths().fill_null(0).to_numpy()
        )

    def reduce(self, data: bytes) -> Tokens:
        """Recursively encode both halves of ``data`` and join the results."""
        if len(data) <= 2:
            return self.merge(data)
        middle = len(data) // 2
        return self.join(
            self._encode_half(data[:middle]), self._encode_half(data[middle:])
        )

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings by re-encoding a boundary window, doubling each side until its edge pair is stable."""
        if not left or not right:
            return left + right
        n_left = n_right = 1
        while True:
            prefix = left[:-n_left]
            merged = self._encode_again(left[-n_left:] + right[:n_right])
            suffix = right[n_right:]
            left_stable = (
                not prefix
                or self._encode_again(edge_pair := (prefix[-1], merged[0])) == edge_pair
            )
            right_stable = (
                not suffix
                or self._encode_again(edge_pair := (merged[-1], suffix[0])) == edge_pair
            )
            if left_stable and right_stable:
                return prefix + merged + suffix
            n_left = n_left * (1 if left_stable else 2)
            n_right = n_right * (1 if right_stable else 2)

    def merge(self, data: bytes) -> Tokens:
        """Apply BPE starting from single bytes, merging the lowest-ranked pair first and the leftmost on ties."""
        ranks, size = self.ranks, len(data)
        end_of = list(range(1, size + 1))
        start_of = list(range(-1, size))
        heap = sorted(
            (ranks[pair], pos, pos + 2)
            for pos in range(size - 1)
            if (pair := data[pos : pos + 2]) in ranks
        )
        while heap:
            _, start, end = heapq.heappop(heap)
            boundary = end_of[start]
            if 0 < boundary < end and end_of[boundary] == end:
                end_of[start], end_of[boundary], start_of[end] = end, 0, start
                if start and (pair := data[start_of[start] : end]) in ranks:
                    heapq.heappush(heap, (ranks[pair], start_of[start], end))
                if end < size and (pair := data[start : end_of[end]]) in ranks:
                    heapq.heappush(heap, (ranks[pair], start, end_of[end]))
        return tuple(
            [ranks[data[start:end]] for start, end in enumerate(end_of) if end]
        )

    def _encode_piece(self, piece: str) -> bytes:
        """Encode and cache a piece. A vocabulary match is one token, even if no merge sequence would produce it."""
        data = piece.encode()
        tokens = (self.ranks[data],) if data in self.ranks else self.reduce(data)
        return self._pieces.keep(piece, array("i", tokens).tobytes())

    def _encode_half(self, data: bytes) -> Tokens:
        return self._subtrees.get(data) or self._subtrees.keep(data, self.reduce(data))

    def _encode_again(self, window: Tokens) -> Tokens:
        if cached := self._windows.get(window):
            return cached
        return self._windows.keep(
            window, self.merge(b"".join(map(self.spellings.__getitem__, window)))
        )

    @cached_property
    def _by_id(self) -> pa.Array:
        return pa.array(
            map(self.spellings.get, range(max(self.spellings) + 1)), pa.binary()
        )


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column, which is empty for null or empty text. No special tokens are added.

    Rows are encoded independently and without truncation, regardless of id, so empty input produces empty output.
    Pairs of equal rank merge leftmost first. An existing ``token_ids`` column is overwritten.
    """
    return docs.withColumn("token_ids", apply_text_udf(vocabulary.encode, "array<int>"))


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    A null list gives empty bytes; any null or unknown id gives null.
    """

    def decode(token_ids: pa.Array) -> pa.Array:
        return vocabulary.decode(token_ids)

    limit_arrow_batch_size(encoded_df.sparkSession)
    return encoded_df.withColumn("decoded", arrow_udf(decode, "binary")("token_ids"))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single UDF, using one Python worker per task instead of the two that chaining needs.

    Also adds ``packed_ids``, the token ids as little-endian uint32 values that trainers can memory-map.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        token_ids = vocabulary.encode(texts)
        ids, offsets = flatten_lists(token_ids)
        packed = pa.array(
            [part.tobytes() for part in np.split(ids.astype("<u4"), offsets[1:-1])],
            pa.binary(),
        )
        fields = {
            "token_ids": token_ids,
            "packed_ids": packed,
            "decoded": vocabulary.decode(token_ids),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return_type = "struct<token_ids: array<int>, packed_ids: binary, decoded: binary>"
    return expand_struct(docs, apply_text_udf(round_trip, return_type))


def _tree_concat(nodes: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate each consecutive group of nodes by tree reduction. ``counts`` holds the group sizes."""
    while (counts != 1).any():
        parent_counts = np.maximum(-(-counts // DECODE_FAN_IN), 1)
        starts = np.repeat(
            lengths_to_offsets(counts)[:-1], parent_counts
        ) + DECODE_FAN_IN * concat_ranges(np.zeros_like(parent_counts), parent_counts)
        nodes = pc.binary_join(to_list_array(nodes, np.append(starts, len(nodes))), b"")
        counts = parent_counts
    return nodes

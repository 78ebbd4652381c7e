"""Prefix filtering, which splits an oversized bucket of shingle sets without losing any similar pairs.

Given a global shingle ordering, two sets with similarity >= t share a shingle within the first 1 - t fraction of each,
and their overlap is bounded by the suffixes starting at their first common shingle. Any ordering works, but rarest
first prunes the most. Frequencies are estimated with a fixed number of hashed counters, which can only overcount.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from dosetrail.llm.arrays import to_list_array, iter_blocks, lengths_to_offsets
from dosetrail.llm.frames import apply_text_udf
from dosetrail.llm.shingles import build_shingle_sets

NUM_COUNTERS = 1 << 22
NUM_COUNTER_PARTITIONS = 256

COUNTS_SCHEMA = "part bigint, counters array<int>, counts array<bigint>"
PREFIX_TYPE = (
    "array<struct<bucket: bigint, rest: bigint, size: bigint, typicality: double>>"
)


def find_rare_shingles(texts_df: DataFrame, width: int, percent: int) -> DataFrame:
    """Return one row per ``node`` and prefix shingle (``bucket``) that may also occur in another text.

    ``rest`` is the length of the suffix starting at this shingle, ``size`` is the size of the whole set, and
    ``typicality`` is the set's mean shingle frequency, which is highest for the original among its near-duplicates.
    """
    partial_counts_df = texts_df.select("text").mapInArrow(
        partial(_count_shingles, width=width), COUNTS_SCHEMA
    )
    totals = (
        partial_counts_df.repartition("part")
        .mapInArrow(_merge_counts, COUNTS_SCHEMA)
        .toArrow()
    )
    counts = np.ones(NUM_COUNTERS, np.float32)
    for batch in totals.to_batches():
        counts[batch["counters"].flatten().to_numpy()] = (
            batch["counts"].flatten().to_numpy()
        )
    counts_bc = texts_df.sparkSession.sparkContext.broadcast(counts)
    prefixes = apply_text_udf(
        lambda block: _extract_prefixes(block, counts_bc.value, width, percent),
        PREFIX_TYPE,
    )
    return texts_df.select("node", prefixes.alias("prefix")).select(
        "node", inline("prefix")
    )


def _count_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_COUNTERS, np.int64)
    for batch in batches:
        for block in iter_blocks(batch["text"]):
            np.add.at(
                counts,
                np.concatenate(build_shingle_sets(block, width)) % NUM_COUNTERS,
                1,
            )
    yield _counts_to_batch(counts, above=0)


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_COUNTERS, np.int64)
    for batch in batches:
        np.add.at(
            counts,
            batch["counters"].flatten().to_numpy(),
            batch["counts"].flatten().to_numpy(),
        )
    yield _counts_to_batch(counts, above=1)


def _counts_to_batch(counts: np.ndarray, above: int) -> pa.RecordBatch:
    """Pack the counts greater than ``above`` into a batch with one row per non-empty counter partition."""
    counter_ids = np.flatnonzero(counts > above).astype(np.int32)
    partitions, starts = np.unique(
        counter_ids // (NUM_COUNTERS // NUM_COUNTER_PARTITIONS), return_index=True
    )
    offsets = np.append(starts, len(counter_ids))
    columns = [
        partitions.astype(np.int64),
        to_list_array(counter_ids, offsets),
        to_list_array(counts[counter_ids], offsets),
    ]
    return pa.record_batch(columns, ["part", "counters", "counts"])


def _extract_prefixes(
    texts: pa.Array, counts: np.ndarray, width: int, percent: int
) -> pa.Array:
    buckets = []
    suffix_sizes = []
    sizes = []
    mean_freqs = []
    for shingles in build_shingle_sets(texts, width):
        size = len(shingles)
        freqs = counts[shingles % NUM_COUNTERS]
        prefix = np.argsort(freqs, kind="stable")[: size * (100 - percent) // 100 + 1]
        positions = np.flatnonzero(freqs[prefix] > 1)
        buckets.append(shingles[prefix[positions]].view(np.int64))
        suffix_sizes.append(size - positions)
        sizes.append(size)
        mean_freqs.append(freqs.mean(dtype=np.float64))
    lengths = [len(values) for values in suffix_sizes]
    fields = [
        *map(np.concatenate, (buckets, suffix_sizes)),
        np.repeat(sizes, lengths),
        np.repeat(mean_freqs, lengths),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["bucket", "rest", "size", "typicality"]),
        lengths_to_offsets(lengths),
    )

"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Two documents match if the Jaccard similarity of their shingle sets meets a threshold, and a cluster is a connected
component of the match graph. Clustering only requires a spanning set of edges, not all of them:

1. Collapse documents with identical sets into one node. Nodes whose sketches agree in a band share a bucket.
2. Verify each node against its bucket's pivot. This resolves buckets of two, and those where all nodes match the pivot.
3. Re-bucket the nodes of unresolved buckets, which a shared passage can make very large, by their rarest shingles
   (prefix filtering). Matching sets always share one of these, while sets that only share a passage do not. Verify
   each node against a pivot again.
4. Verify the remaining cross-cluster pairs that share a rare shingle early enough to meet the threshold.

Bucket sizes are not capped. A match can only be missed if the two sketches agree in no band; see
``SimilaritySettings.max_miss``. Null texts and texts without words have empty sets and never match. Null ids sort last.
Texts are shingled in full regardless of length, other columns are ignored whatever their names, and empty input
produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    least,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from dosetrail.llm.arrays import to_list_array, iter_blocks
from dosetrail.llm.components import connected_components
from dosetrail.llm.frames import (
    Materializer,
    valid_utf8_text,
    scratch_tables,
    apply_text_udf,
    temp_column_name,
    expand_struct,
)
from dosetrail.llm.rare_shingles import find_rare_shingles
from dosetrail.llm.shingles import (
    NUM_BINS,
    compute_band_keys,
    build_shingle_sets,
    compute_minhash,
)
from dosetrail.llm.skew import (
    broadcast_if_small,
    find_hot_keys,
    salted_join,
    compute_salt_count,
    with_group_aggregates,
)
from dosetrail.workspace import materialize

# Approximate number of pairs per salt from each bucket. A node can be the pivot of dozens of buckets.
PAIRS_PER_SALT = 8


@dataclass(frozen=True)
class SimilaritySettings:
    """Match criteria: sets of ``width``-word shingles match if their Jaccard similarity is at least ``percent`` / 100.

    LSH uses the longest bands for which a pair exactly at the threshold is missed with probability at most ``max_miss``.
    """

    percent: int = 80
    width: int = 5
    max_miss: float = 1e-5

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and self.width > 0):
            raise ValueError(
                "The similarity must be from 1 to 100 percent, and a shingle at least one word"
            )

    @property
    def band_rows(self) -> int:
        miss_probs = {
            rows: (1 - (self.percent / 100) ** rows) ** (NUM_BINS // rows)
            for rows in range(1, NUM_BINS + 1)
        }
        return max(
            (rows for rows, prob in miss_probs.items() if prob <= self.max_miss),
            default=1,
        )

    def reached(
        self, overlap: int | Column, size: int | Column, other_size: int | Column
    ) -> bool | Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept``.

    A row is marked ``kept`` if its id equals ``component_id``, so all rows tied for the smallest id are marked.
    """
    clusters_df = _cluster_documents(docs, similarity).selectExpr(
        "row.doc_id", "size AS n_shingles", "keeper.doc_id AS component_id"
    )
    return clusters_df.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return exactly one unchanged row per cluster, keeping the smallest id and breaking ties by text hash."""
    key_col = temp_column_name()
    key_counts_df = (
        _cluster_documents(docs, similarity)
        .groupBy(col("row").alias(key_col), expr("row = keeper AS stays"))
        .count()
    )
    duplicates_df = materialize(key_counts_df.filter("NOT stays OR count > 1"))
    unique_df = docs.join(
        broadcast_if_small(duplicates_df.select(key_col)),
        _row_key() == col(key_col),
        "left_anti",
    )
    tied_keys_df = duplicates_df.filter("stays").select(key_col)
    if not tied_keys_df.count():
        return unique_df
    return unique_df.union(
        docs.join(tied_keys_df, _row_key() == col(key_col), "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _row_key() -> Column:
    """Build a key that sorts by id, nulls last, and uses a text hash to distinguish rows with null or duplicate ids."""
    return struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("text_hash")
    )


def _cluster_documents(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each document's ``row`` key, shingle set ``size`` and ``keeper`` (the smallest key in its cluster)."""
    with scratch_tables(docs.sparkSession) as checkpoint:
        signature = apply_text_udf(
            partial(_compute_signatures, similarity=similarity),
            "struct<size: bigint, digest: binary, bands: array<bigint>>",
        )
        indexed_df = docs.select(
            _row_key().alias("row"),
            monotonically_increasing_id().alias("number"),
            "text",
        )
        signatures_df = checkpoint(expand_struct(indexed_df, signature).drop("text"))
        doc_nodes_df = checkpoint(
            with_group_aggregates(
                signatures_df.filter("size > 0"), "digest", node=F.min("number")
            ).drop("digest")
        )
        roots_df = _find_similar_components(
            docs, doc_nodes_df.filter("node = number"), similarity, checkpoint
        )

        members_df = salted_join(
            doc_nodes_df.drop("bands"),
            roots_df,
            ["node"],
            find_hot_keys(doc_nodes_df, "node"),
            F.hash("row"),
        )
        members_df = checkpoint(
            members_df.selectExpr("row", "size", "coalesce(root, node) AS root")
        )
        clusters_df = with_group_aggregates(
            members_df, "root", keeper=F.min("row")
        ).drop("root")
        return materialize(
            clusters_df.unionByName(
                signatures_df.filter("size = 0").selectExpr(
                    "row", "size", "row AS keeper"
                )
            )
        )


def _find_similar_components(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: SimilaritySettings,
    checkpoint: Materializer,
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is directly or transitively connected to a smaller node."""
    bands_df = nodes.select("node", explode("bands").alias("bucket"))
    pairs = checkpoint(
        _deduplicate_pairs(
            with_group_aggregates(
                bands_df, "bucket", pivot=F.min("node"), crowd=count("*")
            )
        )
    )
    candidates_df = checkpoint(
        nodes.select("node", "row").join(_get_pair_nodes(pairs), "node", "left_semi")
    )
    texts = docs.select(_row_key().alias("row"), valid_utf8_text().alias("text")).join(
        broadcast_if_small(candidates_df), "row"
    )
    texts = checkpoint(texts.select("node", "text").distinct())
    compared_df = checkpoint(_verified(pairs, texts, similarity))

    large_buckets_df = with_group_aggregates(
        compared_df.filter("crowd > 2"), "pivot", settled=F.min("linked")
    )
    texts = checkpoint(
        texts.join(
            _get_pair_nodes(large_buckets_df.filter("NOT settled")), "node", "left_semi"
        )
    )
    rare_shingles_df = checkpoint(
        find_rare_shingles(texts, similarity.width, similarity.percent)
    )
    pairs = _generate_pivot_pairs(rare_shingles_df, similarity)
    compared_df = compared_df.union(
        checkpoint(
            _verified(_exclude_compared_pairs(pairs, compared_df), texts, similarity)
        )
    )
    roots_df = connected_components(
        compared_df.filter("linked").select("node", "pivot"), checkpoint
    )

    pairs = _generate_remaining_pairs(
        rare_shingles_df, roots_df, similarity, checkpoint
    )
    edges_df = checkpoint(
        _verified(
            _exclude_compared_pairs(pairs, compared_df), texts, similarity
        ).filter("linked")
    )
    return (
        connected_components(
            roots_df.union(edges_df.select("node", "pivot")), checkpoint
        )
        if edges_df.count()
        else roots_df
    )


def _generate_pivot_pairs(
    rare_shingles_df: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Pair each node with the highest-``typicality`` node of each of its buckets, subject to the positional filter."""
    pivot_expr = F.max(struct("typicality", "node", "size", "rest"))
    buckets_df = with_group_aggregates(
        rare_shingles_df, "bucket", other=pivot_expr, crowd=count("*")
    )
    return _deduplicate_pairs(
        buckets_df.filter(_passes_positional_filter(similarity)).withColumn(
            "pivot", col("other.node")
        )
    )


def _generate_remaining_pairs(
    rare_shingles_df: DataFrame,
    roots_df: DataFrame,
    similarity: SimilaritySettings,
    checkpoint: Materializer,
) -> DataFrame:
    """Generate cross-cluster candidate pairs that pass the positional filter.

    Within each bucket, nodes outside the largest cluster are paired with nodes from the other clusters.
    """
    members_df = checkpoint(
        rare_shingles_df.drop("typicality")
        .join(roots_df, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    cluster_stats_df = members_df.groupBy("bucket", "root").agg(
        count("*").alias("nodes"), F.min("size").alias("size")
    )
    bucket_stats_df = cluster_stats_df.groupBy("bucket").agg(
        F.max(struct("nodes", "root"))["root"].alias("largest"),
        F.sum("nodes").alias("crowd"),
        F.min("size").alias("least_size"),
        count("*").alias("groups"),
    )
    hot_keys_df = checkpoint(find_hot_keys(members_df, "bucket"))
    salt_hash = F.hash("node")
    # Before generating pairs, prune nodes that cannot meet the threshold even against the bucket's smallest set.
    can_match = similarity.reached(col("rest"), col("size"), col("least_size"))
    members_df = checkpoint(
        salted_join(
            members_df,
            bucket_stats_df.filter("groups > 1"),
            ["bucket"],
            hot_keys_df,
            salt_hash,
        ).filter(can_match)
    )

    minority_df = members_df.filter("root != largest").selectExpr(
        "bucket", "struct(node, root, size, rest) AS other"
    )
    candidates_df = salted_join(
        members_df, minority_df, ["bucket"], hot_keys_df, salt_hash
    ).filter("root = largest OR root < other.root")
    return _deduplicate_pairs(
        candidates_df.filter(_passes_positional_filter(similarity)).withColumn(
            "pivot", col("other.node")
        )
    )


def _passes_positional_filter(similarity: SimilaritySettings) -> Column:
    """Check whether a node and ``other`` would meet the threshold if all shingles after their common one matched."""
    return similarity.reached(
        least("rest", "other.rest"), col("size"), col("other.size")
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Drop self-pairs and deduplicate by ``pivot`` and ``node``, keeping the largest bucket size as ``crowd``."""
    return (
        pairs.filter("pivot != node")
        .groupBy("pivot", "node")
        .agg(F.max("crowd").alias("crowd"))
    )


def _exclude_compared_pairs(pairs: DataFrame, compared_df: DataFrame) -> DataFrame:
    symmetric_df = compared_df.selectExpr(
        "stack(2, pivot, node, node, pivot) AS (pivot, node)"
    )
    return pairs.join(symmetric_df, ["pivot", "node"], "left_anti")


def _get_pair_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(pivot, node)) AS node").distinct()


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Verify each pair and add a ``linked`` flag. A pivot's text is shuffled once per salt, ahead of its candidates."""
    salted_df = pairs.withColumn(
        "salt", pmod(F.hash("node"), compute_salt_count(col("crowd"), PAIRS_PER_SALT))
    )
    # Set crowd to 0 on the pivot's own row so that it sorts first.
    stacked_df = salted_df.selectExpr(
        "pivot", "salt", "stack(2, node, crowd, pivot, 0L) AS (node, crowd)"
    ).distinct()
    partitioned_df = stacked_df.join(texts, "node").repartition("pivot", "salt")
    return partitioned_df.sortWithinPartitions("pivot", "salt", "crowd").mapInArrow(
        partial(_verify_pairs, similarity=similarity),
        "pivot bigint, node bigint, crowd bigint, linked boolean",
    )


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], similarity: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    """Compare each candidate's full shingle set with that of the most recent pivot row."""
    pivot_shingles = None
    for batch in batches:
        pivot_mask = batch["crowd"].to_numpy() == 0
        match_flags = []
        shingle_sets = chain.from_iterable(
            build_shingle_sets(block, similarity.width)
            for block in iter_blocks(batch["text"])
        )
        for is_pivot, shingles in zip(pivot_mask, shingle_sets):
            if is_pivot:
                pivot_shingles = shingles
            else:
                overlap = len(
                    np.intersect1d(pivot_shingles, shingles, assume_unique=True)
                )
                match_flags.append(
                    similarity.reached(overlap, len(pivot_shingles), len(shingles))
                )
        candidates = batch.select(["pivot", "node", "crowd"]).filter(~pivot_mask)
        yield candidates.append_column("linked", pa.array(match_flags, pa.bool_()))


def _compute_signatures(texts: pa.Array, similarity: SimilaritySettings) -> pa.Array:
    """Compute the size, 128-bit digest and LSH band keys of each text's shingle set."""
    shingle_sets = build_shingle_sets(texts, similarity.width)
    band_keys = compute_band_keys(compute_minhash(shingle_sets), similarity.band_rows)
    digests = pa.array(
        [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
    )
    bands = to_list_array(
        band_keys.ravel(), band_keys.shape[1] * np.arange(len(shingle_sets) + 1)
    )
    return pa.StructArray.from_arrays(
        [list(map(len, shingle_sets)), digests, bands], ["size", "digest", "bands"]
    )

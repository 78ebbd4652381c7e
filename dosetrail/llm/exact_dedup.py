"""Exact deduplication with skew-safe aggregation, using only DataFrame operations.

Duplicates are aggregated in three stages: within each input partition, within salted groups of each digest, and
finally across salts. Every stage also groups by the full text, so hash collisions never merge different texts.
A digest with too few duplicates to cause skew gets a single salt, and its text is shuffled only once.

Texts must be identical to match, with null treated as empty. The largest ``doc_id`` is kept, and null ids sort lowest.
Texts are compared in full regardless of length, other columns do not affect matching whatever their names, and empty
input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    max_by,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from dosetrail.llm.frames import text_or_empty
from dosetrail.llm.skew import find_hot_keys, salted_join
from dosetrail.workspace import materialize

NUM_SALTS = 256

Digest = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    return sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Digest = sha256
) -> DataFrame:
    """Return each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, a ``kept`` flag and its ``digest``.

    Duplicate rows all count towards ``group_size``, and all are marked ``kept`` if their id equals ``keep_id``.
    """
    hashed_df = docs.select(
        "doc_id",
        digest(text_or_empty()).alias("digest"),
        text_or_empty().alias("content"),
    )
    digests_df = materialize(hashed_df.drop("content"))
    hot_keys_df = materialize(find_hot_keys(digests_df, "digest", above=1))
    aggregated_df = _salted_aggregate(
        hashed_df.withColumns({"keep_id": col("doc_id"), "group_size": lit(1)}),
        hot_keys_df,
        salts,
        F.max("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
    )
    groups_df = materialize(aggregated_df.drop("content"))
    salt_hash = xxhash64("doc_id")

    # If there are no hash collisions, the digest alone is a sufficient join key.
    if groups_df.groupBy("digest").count().filter("count > 1").isEmpty():
        joined_df = salted_join(
            digests_df, groups_df, ["digest"], hot_keys_df, salt_hash
        )
    else:
        joined_df = salted_join(
            hashed_df, aggregated_df, ["digest", "content"], hot_keys_df, salt_hash
        )
    return joined_df.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Digest = sha256
) -> DataFrame:
    """Return exactly one unchanged row per distinct text. Ties on id are broken by a hash of the other columns."""
    # The text is already shuffled as the content column, so the row struct only tracks whether it was null.
    row_struct = struct("*").withField("text", col("text").isNotNull())
    hashed_df = docs.select(
        digest(text_or_empty()).alias("digest"),
        text_or_empty().alias("content"),
        struct(
            struct("doc_id", xxhash64(to_json(row_struct))).alias("rank"),
            row_struct.alias("row"),
        ).alias("best"),
    )
    hot_keys_df = materialize(
        find_hot_keys(materialize(hashed_df.select("digest")), "digest", above=1)
    )
    deduplicated_df = _salted_aggregate(
        hashed_df, hot_keys_df, salts, max_by("best", "best.rank").alias("best")
    )
    restored_row = col("best.row").withField(
        "text", when(col("best.row.text"), col("content"))
    )
    return deduplicated_df.select(restored_row.alias("row")).select("row.*")


def _salted_aggregate(
    df: DataFrame, hot_keys_df: DataFrame, salts: int, *agg_exprs: Column
) -> DataFrame:
    """Aggregate by ``digest`` and ``content``. Each of ``agg_exprs`` must accept its own output as input."""
    # Duplicates within a partition share a salt, so Spark's map-side partial aggregation serves as the first stage.
    salt = when(col("_rows").isNotNull(), spark_partition_id() % salts)
    salted_df = df.join(broadcast(hot_keys_df), "digest", "left").withColumn(
        "salt", salt
    )
    per_salt_df = (
        salted_df.groupBy("digest", "salt", "content")
        .agg(*agg_exprs, count("salt").alias("salted"))
        .drop("salt")
    )
    # Both branches reuse the same shuffle, as long as the caller uses all of the aggregated columns.
    hot_groups_df = (
        per_salt_df.filter("salted > 0").groupBy("digest", "content").agg(*agg_exprs)
    )
    return per_salt_df.filter("salted = 0").drop("salted").unionByName(hot_groups_df)

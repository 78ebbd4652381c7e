"""Joins and group aggregations that handle data skew.

Keys must not be null. A key is hot if it accounts for more than 1 / ``MAX_HOT_KEYS`` of the rows. This bounds the
size of the hot-key table so it can be broadcast, and no remaining key is large enough to overload a task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

MAX_HOT_KEYS = 50_000
ROWS_PER_SALT = 64
MAX_SALTS = 16_384
MAX_BROADCAST_ROWS = 1_000_000


def find_hot_keys(
    df: DataFrame, key: str, *aggregates: Column, above: int = ROWS_PER_SALT
) -> DataFrame:
    """Return hot keys that have more than ``above`` rows, with their row count as ``_rows`` and any ``aggregates``."""
    hot_threshold = df.select(count("*")).scalar() / MAX_HOT_KEYS
    key_counts = df.groupBy(key).agg(count("*").alias("_rows"), *aggregates)
    return key_counts.filter(col("_rows") > greatest(hot_threshold, lit(above)))


def compute_salt_count(row_count: Column, rows_per_salt: int = ROWS_PER_SALT) -> Column:
    """Return the number of salt buckets for a group of ``row_count`` rows, or 1 if the count is null."""
    return least(ceil(coalesce(row_count, lit(1)) / rows_per_salt), lit(MAX_SALTS))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    salt_hash: Column,
) -> DataFrame:
    """Left join ``df`` to ``lookup``, which must have one row per join key.

    Values of the first join key listed in ``hot_keys`` (see ``find_hot_keys``) are salted using ``salt_hash``.
    """
    key = keys[0]
    salt = f"{key}_salt"
    key_counts = broadcast(hot_keys.select(key, col("_rows").alias(salt)))
    left = df.join(key_counts, key, "left").withColumn(
        salt, pmod(salt_hash, compute_salt_count(col(salt)))
    )
    right = lookup.join(key_counts, key, "left").withColumn(
        salt, explode(sequence(lit(0), compute_salt_count(col(salt)) - 1))
    )
    return left.join(right, [*keys, salt], "left").drop(salt)


def with_group_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add per-group aggregates to each row.

    Aggregates for hot keys are broadcast, so a hot group is never shuffled into a single partition. Its rows are
    distributed by a hash of all columns, so rows should be distinct.
    """
    agg_struct = struct(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    hot_aggregates = broadcast(
        find_hot_keys(df, key, agg_struct.alias("_known")).drop("_rows")
    )
    is_hot = col("_known").isNotNull()
    window = Window.partitionBy(key, when(is_hot, xxhash64(*df.columns)))
    columns = {
        name: when(is_hot, col("_known")[name]).otherwise(aggregate.over(window))
        for name, aggregate in aggregates.items()
    }
    return df.join(hot_aggregates, key, "left").withColumns(columns).drop("_known")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows; otherwise leave it to be shuffled.

    Size is estimated with a count, so ``df`` should be materialized and have fixed-width rows.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df

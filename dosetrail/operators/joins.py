"""Skew-resistant joins and deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dosetrail.functions.sql import sql_literals, quoted
from dosetrail.workspace import get_shuffle_partitions

HOT_KEY_THRESHOLD = 0.01

# Salted keys are hash-partitioned, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 32
MAX_SALTS = 8192


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the keys whose estimated share of the rows is at least ``HOT_KEY_THRESHOLD``.

    At most 1 / ``HOT_KEY_THRESHOLD`` keys are returned. A streaming DataFrame cannot be profiled in advance, so it
    yields an empty list.
    """
    if df.isStreaming:
        return []
    max_keys = round(1 / HOT_KEY_THRESHOLD)
    top_k_expr = f"approx_top_k({quoted(key)}, {max_keys}, {10 * max_keys})"
    num_rows, key_counts = df.selectExpr("count(*)", top_k_expr).collect()[0]
    return sorted(
        item
        for item, count in key_counts
        if item is not None and count >= HOT_KEY_THRESHOLD * num_rows
    )


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    hot_keys: Sequence,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join to a table with one row per key, salting ``hot_keys`` and null keys across all partitions.

    Only the hot-key rows of ``dim_df`` are replicated. The salt is a hash of the row, so it is stable on task retries.
    """
    num_salts = min(
        SALTS_PER_PARTITION * get_shuffle_partitions(fact_df.sparkSession), MAX_SALTS
    )
    is_hot = f"{quoted(key)} IN ({sql_literals(hot_keys)})" if hot_keys else "false"
    left_df = fact_df.selectExpr(
        "*",
        f"IF({quoted(key)} IS NULL OR {is_hot}, pmod(hash(*), {num_salts}), 0) AS _salt",
    )
    right_df = dim_df.selectExpr(
        "*", f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0))) AS _salt"
    )
    return left_df.join(right_df, [key, "_salt"], how).drop("_salt")


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per group, sorted by the SQL clause ``order_by`` and ranked from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task shuffles only a few rows even for a skewed group.
    """
    window = f"PARTITION BY {', '.join(map(quoted, group_cols))} ORDER BY {order_by}"
    ranked_df = df.selectExpr(
        "*", f"row_number() OVER ({window}) AS {quoted(rank_col)}"
    )
    return ranked_df.filter(f"{quoted(rank_col)} <= {n}")


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key_cols``, keeping the row that sorts highest by ``version_cols``."""
    order_by = ", ".join(f"{quoted(name)} DESC" for name in version_cols)
    return get_top_n_per_group(df, key_cols, order_by, 1, "_age").drop("_age")

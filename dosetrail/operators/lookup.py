"""Lookups that map categories to numeric values, such as one-hot indices or model weights."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from dosetrail.functions.sql import (
    literal,
    sql_literals,
    map_lookup,
    quoted,
    with_expressions,
)
from dosetrail.operators.joins import find_hot_keys, salted_join

INLINE_LIMIT = 1000

LookupEntries = Sequence[Sequence] | DataFrame


def collect_if_small(df: DataFrame, limit: int = INLINE_LIMIT) -> LookupEntries:
    """Collect ``df`` to a list if it has at most ``limit`` rows; otherwise return it unchanged."""
    rows = df.limit(limit + 1).collect()
    return [list(row) for row in rows] if len(rows) <= limit else df


def apply_lookup(
    df: DataFrame, entries: LookupEntries, output_cols: Mapping[str, str], dtype: str
) -> DataFrame:
    """For each feature in ``output_cols``, look up the row's category and write the value to its output column.

    ``entries`` are unique ``(feature, category, value)`` rows. Matching is null-safe, and unmatched categories
    yield null. A list of entries is inlined into the projection, as are the low-cardinality features of a
    lookup DataFrame. The remaining features are joined one at a time.
    """
    if not isinstance(entries, DataFrame):
        exprs = {}
        for feature, output in output_cols.items():
            mapping = {
                category: value for name, category, value in entries if name == feature
            }
            exprs[output] = f"CAST({map_lookup(quoted(feature), mapping)} AS {dtype})"
        return with_expressions(df, exprs)

    counts = dict(entries.groupBy("feature").count().collect())
    inlined = {
        feature: output
        for feature, output in output_cols.items()
        if counts.get(feature, 0) <= INLINE_LIMIT
    }
    if inlined:
        df = apply_lookup(
            df,
            entries.filter(f"feature IN ({sql_literals(inlined)})").collect(),
            inlined,
            dtype,
        )
    output_cols = {
        feature: output
        for feature, output in output_cols.items()
        if feature not in inlined
    }
    hot_keys = {
        feature: find_hot_keys(
            df.selectExpr(f"{_null_safe_join_key(quoted(feature))} AS _category"),
            "_category",
        )
        for feature in output_cols
    }
    for feature, output in output_cols.items():
        keyed_df = df.selectExpr(
            "*", f"{_null_safe_join_key(quoted(feature))} AS _category"
        )
        lookup_df = entries.filter(f"feature = {literal(feature)}").selectExpr(
            f"{_null_safe_join_key('category')} AS _category",
            f"CAST(value AS {dtype}) AS _value",
        )
        joined_df = salted_join(
            keyed_df, lookup_df, "_category", hot_keys[feature], "left"
        )
        df = with_expressions(joined_df, {output: "_value"}).drop("_category", "_value")
    return df


def _null_safe_join_key(category_expr: str) -> str:
    """Build a SQL expression for a non-null join key that distinguishes null from the empty string."""
    return f"coalesce(concat('=', {category_expr}), '')"

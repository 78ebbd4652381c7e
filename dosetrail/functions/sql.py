"""Helpers for escaping Spark SQL identifiers and literals and building projections from SQL expressions."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

# The dollar sign is escaped because Spark would otherwise expand ${...} inside a literal.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Format a Python value as a SQL literal of the matching Spark type."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.translate(_ESCAPES) + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def sql_literals(values: Iterable) -> str:
    """Format values as comma-separated literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def map_lookup(key: str, mapping: Mapping) -> str:
    """Look up ``key`` in a constant mapping, returning null if absent. A null key matches the ``None`` entry."""
    map_args = [
        item for pair in mapping.items() if pair[0] is not None for item in pair
    ]
    lookup_expr = (
        f"try_element_at(map({sql_literals(map_args)}), {key})" if map_args else "NULL"
    )
    return (
        f"IF({key} IS NULL, {literal(mapping[None])}, {lookup_expr})"
        if None in mapping
        else lookup_expr
    )


def prevent_pushdown(value: str) -> str:
    """Wrap ``value`` to block predicate pushdown, which would repeat an expensive parse in every predicate on it."""
    return f"explode(array({value}))"


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on many derived columns without pushing the predicate below the projection that computes them.

    Pushdown would compute each column twice, and Spark would propagate a copy of the constraint for every
    combination of aliases, which takes minutes of query planning.
    """
    return (
        df.selectExpr("*", f"{prevent_pushdown(condition)} AS _kept")
        .filter("_kept")
        .drop("_kept")
    )


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Apply SQL expressions like ``withColumns``, replacing existing columns in place and appending new ones."""
    columns = {name: quoted(name) for name in df.columns}
    columns |= {name: f"{expr} AS {quoted(name)}" for name, expr in expressions.items()}
    return df.selectExpr(*columns.values())

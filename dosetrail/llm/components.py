"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never grows, long paths halve with every step, and high-degree nodes are split to handle skew.
Each step is materialized, so losing an executor only requires recomputing its partitions of the current step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from dosetrail.llm.frames import Materializer
from dosetrail.llm.skew import with_group_aggregates


def connected_components(pairs: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each ``node`` to the ``root`` of its component, given a materialized DataFrame of distinct integer pairs.

    The root is the smallest node in its component and has no output row of its own.
    """
    non_self_pairs = pairs.toDF("a", "b").filter("a != b")
    edges = non_self_pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour must have degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("links"))
    )
    return node_stats.filter("least < node AND links > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), "node", least=F.min("other")
    )
    return (
        neighbours.filter("other > node")
        .selectExpr("other AS node", "least(node, least) AS other")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    neighbours = with_group_aggregates(edges, "node", least=F.min("other"))
    return neighbours.selectExpr(
        "IF(other = least, node, other) AS node", "least AS other"
    ).distinct()

"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and a path of n nodes converges in about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr

from chartsift.operators.joins import join_lookup, with_group_aggregates
from chartsift.runtime import checkpoint, materialize_to_storage


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges),
        "node",
        expr("min(other) AS smallest"),
        spread_by="other",
    )
    return neighbours.where("other > node").selectExpr(
        "other AS high", "least(node, smallest) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smaller_neighbours = with_group_aggregates(
        edges, "high", expr("min(low) AS smallest"), spread_by="low"
    )
    return smaller_neighbours.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("bool_or(other < node) AND count(*) > 1 AS unsettled"))
    )
    return nodes.where("unsettled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in ``edges``. Every edge must have ``high > low``.

    A component's ID is its smallest node.
    """
    edges = materialize_to_storage(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = materialize_to_storage(_small_star(_large_star(edges)))
    return edges.select(
        explode(array("high", "low")).alias("node"), col("low").alias("component")
    ).distinct()


def components_by_shared_key(node_keys: DataFrame, node: str, key: str) -> DataFrame:
    """Return ``(node, component)`` for nodes connected by shared keys, directly or transitively.

    Nodes with the same key are connected to the smallest of them rather than pairwise, so a key
    with n nodes needs O(n) edges. Isolated nodes and nulls are excluded.
    """
    node_keys = node_keys.select(node, key).dropna()
    shared_keys = checkpoint(
        node_keys.groupBy(key)
        .agg(F.min(node).alias("low"), F.max(node).alias("high"))
        .where(col("high") > col("low"))
        .drop("high")
    )
    edges = join_lookup(
        node_keys, shared_keys, key, "inner", spread_by=node
    ).withColumnRenamed(node, "high")
    return connected_components(
        edges.where(col("high") > col("low"))
    ).withColumnRenamed("node", node)

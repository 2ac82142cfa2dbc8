"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a per-node
min aggregation and a join, so adjacency lists are never collected, and the number of steps grows
only logarithmically with the length of the longest path.
"""

from pyspark.sql import DataFrame

from hearthledger.operators.joins import lookup_join
from hearthledger.operators.rows import aggregate
from hearthledger.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node ``id`` in edges ``(a, b)`` to its ``component``, the minimum reachable id.

    The root (minimum id) of each component is omitted from the output.
    """
    edges = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = edges.distinct()
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.selectExpr("high AS id", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum id in its neighbourhood."""
    min_neighbours = aggregate(edges, ["high"], lowest="min(low)").withColumnRenamed(
        "high", "low"
    )
    joined = lookup_join(edges, min_neighbours, ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum id among them."""
    joined = lookup_join(edges, aggregate(edges, ["high"], lowest="min(low)"), ["high"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    nodes = aggregate(
        endpoints, ["node"], unsettled="bool_or(points_down) AND count(*) > 1"
    )
    return nodes.filter("unsettled").isEmpty()

"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter. Each
step is a partially aggregated minimum and a join, so no task has to collect a node's neighbours.
"""

from pyspark.sql import DataFrame

from candlemill.functions.formulas import aggregate_by
from candlemill.operators.lookup import join_lookup
from candlemill.sources.workspace import checkpoint_result


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each node to ``root``, the smallest node in its connected component.

    Input edges are undirected ``(node, other)`` pairs. Root nodes have no row in the output.
    """
    edges = raw_edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = checkpoint_result(edges.filter("node != other").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_result(_small_star(checkpoint_result(_large_star(edges))))
    return edges.withColumnRenamed("other", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    ascending_edges = symmetric_edges.filter("other > node")
    larger_neighbours = join_lookup(
        ascending_edges, _min_neighbour(symmetric_edges), ["node"], spread_by="other"
    )
    return larger_neighbours.selectExpr("other AS node", "least AS other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller_neighbours = join_lookup(
        edges, _min_neighbour(edges), ["node"], spread_by="other"
    )
    return smaller_neighbours.selectExpr(
        "IF(other = least, node, other) AS node", "least AS other"
    ).distinct()


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return aggregate_by(edges, ["node"], least="least(node, min(other))")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (node, points)")
    nodes = aggregate_by(
        endpoints, ["node"], unsettled="bool_or(points) AND count(*) > 1"
    )
    return nodes.filter("unsettled").isEmpty()

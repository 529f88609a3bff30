"""Connected components of a graph represented as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.operators.joins import Lookup
from staycast.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` with its ``component``, given undirected edges between ``a`` and ``b``.

    A component is identified by its minimum node. That node and isolated nodes are omitted from the result.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and each iteration halves the length of a path.
    """
    normalized_edges = (
        edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS lower")
        .distinct()
    )
    graph = Lookup.stored(normalized_edges)
    while not _is_star_forest(graph.rows):
        graph = _small_star(_large_star(graph))
    return graph.rows.withColumnRenamed("lower", "component")


def _find_min_neighbors(graph: Lookup) -> Lookup:
    return Lookup(
        graph.rows.groupBy("node").agg(F.min("lower").alias("lowest")), graph.size
    )


def _large_star(graph: Lookup) -> Lookup:
    """Replace each edge's lower endpoint with that node's minimum neighbor, if it has a lower one."""
    reversed_edges = graph.rows.selectExpr("lower AS node", "node AS higher")
    joined = _find_min_neighbors(graph).attach(reversed_edges, ["node"], "left")
    return Lookup(
        joined.selectExpr("higher AS node", "coalesce(lowest, node) AS lower"),
        graph.size,
    )


def _small_star(graph: Lookup) -> Lookup:
    """Connect each node and all its lower neighbors to its minimum neighbor."""
    joined = _find_min_neighbors(graph).attach(graph.rows, ["node"])
    edges = joined.selectExpr(
        "IF(lower = lowest, node, lower) AS node", "lowest AS lower"
    ).distinct()
    return Lookup(materialize(edges), graph.size)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbor has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, lower, false) AS (node, looks_down)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(looks_down) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )

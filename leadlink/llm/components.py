"""Connected components using only DataFrame operations.

Each iteration links every node to its smallest neighbour, applies path halving to the resulting trees
and relinks all other edges to the parents of their endpoints (Liu and Tarjan, "Simple Concurrent Labeling
Algorithms for Connected Components", 2019). The edge count never grows, chains converge in about
O(log n) iterations, and the neighbours of a high-degree node are only ever aggregated to their minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlink.operators.skew import lookup
from leadlink.session import materialize, materialize_with_metrics, release_materialized


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest node reachable from it.

    ``raw_edges`` must have two columns of the same orderable type. Edge direction, duplicates, self-loops
    and edges with a null endpoint are ignored. The smallest node of each component is omitted from the result.
    """
    edges = materialize(_canonicalize_edges(raw_edges), "edges")
    while True:
        parents, n_unconverged = materialize_with_metrics(
            _find_parents(edges), "parents", F.count_if(F.col("degree") > 1)
        )
        if not n_unconverged:
            release_materialized(edges)
            return parents.select("node", F.col("parent").alias("component"))
        next_edges = materialize(_relink_to_parents(edges, parents), "edges")
        release_materialized(edges, parents)
        edges = next_edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    oriented_edges = edges.toDF("one", "other").selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    return oriented_edges.filter("high != low").distinct()


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return the parent and degree of each node with a smaller neighbour. The edges form stars once all have degree 1."""
    endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, lower)")
    nodes = endpoints.groupBy("node").agg(
        F.min("lower").alias("parent"), F.count("*").alias("degree")
    )
    return nodes.filter(F.col("parent").isNotNull())


def _relink_to_parents(edges: DataFrame, parents: DataFrame) -> DataFrame:
    for endpoint in ("high", "low"):
        edges = lookup(
            edges,
            parents.selectExpr(f"node AS {endpoint}", f"parent AS above_{endpoint}"),
            [endpoint],
        )
    return _canonicalize_edges(
        edges.selectExpr(
            "if(low = above_high, high, above_high)", "coalesce(above_low, low)"
        )
    )

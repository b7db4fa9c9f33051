"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain of n nodes takes about log n
iterations, and no step increases the edge count or collects a node's adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starloom.operators.joins import lookup_join
from starloom.sources.scratch import IterationCheckpoint


def connected_components(memberships: DataFrame) -> DataFrame:
    """Find connected components from rows of ``node`` and ``label``, where nodes sharing a label are connected.

    Returns ``node``, its ``component`` (the smallest node in it) and the component's ``size``. Isolated nodes are
    omitted.
    """
    checkpoint = IterationCheckpoint()
    memberships = checkpoint.store(memberships)
    # Link each node to the smallest node with the same label instead of generating all pairs.
    label_stats = memberships.groupBy("label").agg(
        F.min("node").alias("low"), count("*").alias("holders")
    )
    initial_edges = lookup_join(
        memberships, label_stats.where("holders > 1"), "label", "inner"
    ).selectExpr("node AS high", "low")
    edges = checkpoint.store(initial_edges.where("high > low").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint.store(_small_star(_large_star(edges)))

    sizes = edges.groupBy("low").agg((count("*") + 1).alias("size"))
    leaves = lookup_join(edges, sizes, "low").selectExpr(
        "high AS node", "low AS component", "size"
    )
    return leaves.unionByName(
        sizes.selectExpr("low AS node", "low AS component", "size")
    )


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", node_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return lookup_join(edges, _min_neighbours(edges, "low"), "low").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = lookup_join(edges, _min_neighbours(edges, "high"), "high")
    return edges_with_min.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS is_link")
    )
    return nodes.where("is_link").isEmpty()

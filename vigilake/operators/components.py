"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each iteration links nodes to their minimum neighbour, which never increases the edge count and
shortens long paths quickly. Neighbourhoods are aggregated rather than collected, so high-degree
nodes don't exhaust memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.frames import skew_aware_join, materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("neighbour"), "node").alias("least")
    )
    return skew_aware_join(edges, min_neighbours, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        F.col("neighbour") > F.col("node")
    )
    return (
        larger_neighbours.select("neighbour", "least")
        .toDF("node", "neighbour")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    neighbour = F.col("neighbour")
    source_node = F.when(neighbour == F.col("least"), F.col("node")).otherwise(
        neighbour
    )
    return (
        _with_min_neighbour(edges)
        .select(source_node, "least")
        .toDF("node", "neighbour")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.count("*").alias("edges"),
            F.bool_or(F.col("neighbour") < F.col("node")).alias("is_leaf"),
        )
    )
    return degrees.where(F.col("is_leaf") & (F.col("edges") > 1)).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked ``node`` with its ``component``, identified by its minimum node.

    ``links`` is an undirected edge list with two string columns. Self-loops are ignored.
    """
    edges = links.select(F.greatest(*links.columns), F.least(*links.columns))
    edges = edges.toDF("node", "neighbour").where(F.col("node") != F.col("neighbour"))
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.select("neighbour", "neighbour").distinct()
    return edges.union(roots).toDF("node", "component")

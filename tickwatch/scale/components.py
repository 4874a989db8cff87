"""Connected components of a graph stored as an edge DataFrame.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations grows with the logarithm of a component's size rather than with
its diameter, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.scale.joins import skew_safe_join
from tickwatch.scale.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph by component, given a two-column edge DataFrame.

    Returns (node, root), where the root is the minimum node of the component. Roots have no row of their own.
    """
    src_col, dst_col = edges.columns
    oriented_edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materialize(oriented_edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    def build_directed_edge(src_col: str, dst_col: str) -> Column:
        return F.struct(F.col(src_col).alias("node"), F.col(dst_col).alias("neighbour"))

    return edges.select(
        F.inline(
            F.array(
                build_directed_edge("high", "low"), build_directed_edge("low", "high")
            )
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.least("node", F.min("neighbour")).alias("least"))
    )
    joined_edges = skew_safe_join(
        edges, min_neighbours.withColumnRenamed("node", "low"), "low"
    )
    return joined_edges.select("high", F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    new_edges = skew_safe_join(edges, min_neighbours, "high").select(
        new_high.alias("high"), F.col("least").alias("low")
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("n"))
    )
    return node_stats.filter(
        (F.col("least") < F.col("node")) & (F.col("n") > 1)
    ).isEmpty()

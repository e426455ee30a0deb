"""Distributed connected components for graphs that are too large for one task.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). It rewires edges until every component is a star around
its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.staging import Store
from meterlake.operators.skew import salt, salted_join, collect_salts


def connected_components(input_edges: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to the ``root`` of its component.

    The root is the smallest node in the component and has no row of its own.
    """
    edges = store(
        input_edges.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
        )
        .filter("node != other")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("smallest"), F.count("*").alias("degree"))
        .filter("smallest < node AND degree > 1")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_smallest_neighbour(_symmetrize_edges(edges))
        .filter("other > node")
        .select(
            F.col("other").alias("node"), F.least("node", "smallest").alias("other")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    source_node = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        _with_smallest_neighbour(edges)
        .select(source_node.alias("node"), F.col("smallest").alias("other"))
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    salted_edges = edges.select("node", "other", salt("other"))
    min_neighbours = salted_edges.groupBy("node").agg(
        F.min("other").alias("smallest"), collect_salts()
    )
    return salted_join(salted_edges, min_neighbours, "node")

"""Connected components by alternating large-star and small-star steps (Kiveris et al.)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemere.llm.frames import salted_lookup
from telemere.reuse import truncate_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (`node`, `root`) edges, map each `node` to the minimum node of its component as `root`.

    The minimum node itself gets no row. The edge count never grows, and to limit skew, the neighbours of a
    high-degree node are only combined in an aggregation or a salted join.
    """
    oriented_edges = edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges = truncate_lineage(
        oriented_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = truncate_lineage(_small_star(truncate_lineage(_large_star(edges))))
    return edges


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node of each node's component, for a graph that fits in a single task's memory."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    joined = salted_lookup(min_neighbours, "root").join_to(edges, "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = salted_lookup(
        edges.groupBy("node").agg(F.min("root").alias("least")), "node"
    ).join_to(edges)
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        relinked_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg((F.max("is_larger") * F.count("*")).alias("edges"))
        .filter("edges > 1")
        .count()
        == 0
    )

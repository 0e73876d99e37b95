"""Spanning forests using Boruvka's algorithm.

Each iteration merges every tree with a neighbour along its best edge, which at least halves the
number of trees. Every step is materialized to truncate lineage, so losing an executor means
recomputing at most one step.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least, min_by, struct

from candlewick.operators.components import connected_components
from candlewick.operators.lookups import Lookup
from candlewick.workspace import materialize

_EDGE_COLUMNS = ("source", "target", "link")


class SpanningForest(NamedTuple):
    """Indices of the selected edges (``links``) and the root of each node's tree (``roots``)."""

    links: np.ndarray
    roots: np.ndarray


def maximum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the maximum spanning forest of an edge list of ``source``, ``target`` and ``weight``.

    Ties in weight are broken by the lowest source, then the lowest target.
    """
    edge = struct((-col("weight")).alias("cost"), "source", "target").alias("link")
    remaining_df = _best_edge_per_tree_pair(edges.select("source", "target", edge))
    forest_df = remaining_df.select("link").limit(0)
    while not remaining_df.isEmpty():
        best_edges_df = materialize(_best_edge_per_tree(remaining_df), "picks")
        forest_df = forest_df.union(best_edges_df.select("link"))
        tree_lookup = Lookup(
            connected_components(best_edges_df), col("node"), col("component")
        )
        for endpoint in ("source", "target"):
            remaining_df = tree_lookup.attach(
                remaining_df, endpoint, col(endpoint), spread=col("link")
            )
        remaining_df = _best_edge_per_tree_pair(remaining_df)
    return forest_df.select(
        "link.source", "link.target", (-col("link.cost")).alias("weight")
    )


def build_local_forest(
    sources: np.ndarray, targets: np.ndarray, node_count: int
) -> SpanningForest:
    """Build a spanning forest within one task from edges between node indices, sorted best first."""
    nodes = np.arange(node_count)
    roots = nodes
    is_selected = np.zeros(len(sources), bool)
    cross_edges = np.flatnonzero(sources != targets)
    while len(cross_edges):
        best_edge_by_root = np.full(node_count, len(sources))
        np.minimum.at(best_edge_by_root, roots[sources[cross_edges]], cross_edges)
        np.minimum.at(best_edge_by_root, roots[targets[cross_edges]], cross_edges)
        merging_roots = np.flatnonzero(best_edge_by_root < len(sources))
        best_edges = best_edge_by_root[merging_roots]
        is_selected[best_edges] = True

        parents = nodes.copy()
        parents[merging_roots] = (
            roots[sources[best_edges]] + roots[targets[best_edges]] - merging_roots
        )
        parents = np.where(
            parents[parents] == nodes, np.minimum(parents, nodes), parents
        )
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
        roots = parents[roots]
        cross_edges = cross_edges[
            roots[sources[cross_edges]] != roots[targets[cross_edges]]
        ]
    return SpanningForest(np.flatnonzero(is_selected), roots)


def _best_edge_per_tree_pair(edges: DataFrame) -> DataFrame:
    """Keep the lowest-cost edge between each pair of trees, identified by ``source`` and ``target``."""
    endpoints = least("source", "target"), greatest("source", "target")
    cross_edges_df = edges.filter(col("source") != col("target"))
    return materialize(
        cross_edges_df.groupBy(*endpoints).agg(F.min("link")).toDF(*_EDGE_COLUMNS),
        "links",
    )


def _best_edge_per_tree(edges: DataFrame) -> DataFrame:
    endpoints_df = edges.withColumn("tree", explode(array("source", "target")))
    best_edges_df = endpoints_df.groupBy("tree").agg(
        min_by(struct(*_EDGE_COLUMNS), "link").alias("best")
    )
    return best_edges_df.select("best.*").distinct()

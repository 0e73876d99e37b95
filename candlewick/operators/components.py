"""Find connected components by randomised graph contraction, iterating until no edges remain.

Each iteration orders the nodes randomly and relabels every node with its leader, the first among
itself and its neighbours. This removes a constant fraction of the nodes regardless of topology, so
few iterations are needed. Each one is materialised, which truncates lineage and limits the cost of
losing an executor to one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from candlewick.operators.lookups import Lookup
from candlewick.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another with a representative node of its ``component``.

    ``edges`` has ``source`` and ``target`` columns. Edges are undirected and may be duplicated.
    """
    source, target = col("source"), col("target")
    edges = _deduplicate_edges(edges)
    leader_lookups = [_elect_leaders(edges, seed=0)]
    while not leader_lookups[-1].is_empty:
        edges = leader_lookups[-1].attach(edges, "source", source, spread=target)
        edges = _deduplicate_edges(
            leader_lookups[-1].attach(edges, "target", target, spread=source)
        )
        if edges.isEmpty():
            break
        leader_lookups.append(_elect_leaders(edges, seed=len(leader_lookups)))

    nodes = leader_lookups[0].table.toDF("node", "component")
    for lookup in leader_lookups[1:]:
        nodes = lookup.attach(nodes, "leader", col("component"), spread=col("node"))
        nodes = nodes.select("node", coalesce("leader", "component").alias("component"))
    return nodes


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    sorted_endpoints = [least("source", "target"), greatest("source", "target")]
    canonical_edges = edges.filter(col("source") != col("target")).select(
        sorted_endpoints
    )
    return materialize(canonical_edges.toDF("source", "target").distinct(), "links")


def _elect_leaders(edges: DataFrame, seed: int) -> Lookup:
    def random_sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("place"), col(endpoint).alias("node")
        )

    min_endpoint = least(random_sort_key("source"), random_sort_key("target")).alias(
        "first"
    )
    candidates = edges.select(
        explode(array("source", "target")).alias("node"), min_endpoint
    )
    leaders = candidates.groupBy("node").agg(F.min("first").alias("first"))
    return Lookup(leaders, col("node"), col("first.node"))

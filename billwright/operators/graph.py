"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from billwright.operators.aggregates import aggregate
from billwright.operators.joins import lookup_join
from billwright.storage.scratch import checkpoint, checkpoint_to_parquet

Node = str | int


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's minimum node.

    ``edge_list`` has two string or integer columns; self-loops and edges with a null endpoint are
    ignored. This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). A node's neighbours are only ever aggregated to their minimum, so
    high-degree nodes need no special handling.
    """
    valid_edges = edge_list.toDF("high", "low").filter("high != low")
    edges = checkpoint_to_parquet(
        valid_edges.mapInArrow(
            _contract_batches, valid_edges.schema.toNullable()
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_to_parquet(
            _small_star(checkpoint_to_parquet(_large_star(edges)))
        )
    roots = edges.selectExpr("low AS node", "low AS component").distinct()
    return roots.unionByName(edges.selectExpr("high AS node", "low AS component"))


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find within each batch to shorten paths before the first shuffle."""
    for batch in batches:
        parent: dict[Node, Node] = {}
        for edge in zip(*batch.to_pydict().values()):
            low, high = sorted(_find_root(parent, node) for node in edge)
            if low != high:
                parent[high] = low
        nodes = list(parent)
        roots = [_find_root(parent, node) for node in nodes]
        node_type = batch.column(0).type
        yield pa.record_batch(
            {"high": pa.array(nodes, node_type), "low": pa.array(roots, node_type)}
        )


def _find_root(parent: dict[Node, Node], node: Node) -> Node:
    while node in parent:
        parent[node] = parent.get(parent[node], parent[node])
        node = parent[node]
    return node


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = aggregate(
        endpoints, ["node"], degree="count(*)", is_high="bool_or(is_high)"
    )
    return degrees.filter("is_high AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = aggregate(edges, ["high"], lowest="min(low)").withColumnRenamed(
        "high", "low"
    )
    joined = lookup_join(edges, min_neighbours, ["low"])
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = aggregate(edges, ["high"], lowest="min(low)")
    joined = lookup_join(edges, min_neighbours, ["high"], "inner")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``next`` pointers from each ``node`` until the path terminates or enters a cycle.

    ``edges`` must be unique on ``node``. A node is terminal if its ``next`` is null or itself, or
    if it has no row. Returns each node's ``final`` node (for a cycle, its minimum node), the
    minimum number of ``hops`` to reach it, and a ``loops`` flag for paths that enter a cycle.
    """
    paths = _run_pointer_jumping(edges)
    terminated = paths.filter("ended").selectExpr(
        "node", "reached AS final", "hops", "false AS loops"
    )
    # Break each cycle at its minimum node so it can be resolved as an ordinary chain.
    acyclic_edges = paths.filter("NOT ended").selectExpr(
        "node", "if(node = loop, NULL, next) AS next"
    )
    cyclic = _run_pointer_jumping(acyclic_edges).selectExpr(
        "node", "reached AS final", "hops", "true AS loops"
    )
    return terminated.unionByName(cyclic)


def _run_pointer_jumping(edges: DataFrame) -> DataFrame:
    """Double each active path's length until it has ``ended`` or its cycle (``loop``) is found.

    Each iteration appends the path starting at the current endpoint. If both segments have the
    same minimum node, that node was visited twice, so it is the minimum node of a cycle.
    """
    is_active = "NOT ended AND loop IS NULL"
    paths = checkpoint(
        edges.selectExpr(
            "node",
            "next",
            "coalesce(next, node) AS reached",
            "if(next != node, 1L, 0L) AS hops",
            "node AS lowest",
            "(next != node) IS NOT TRUE AS ended",
            "CAST(NULL AS STRING) AS loop",
        )
    )
    while not paths.filter(is_active).isEmpty():
        next_segments = paths.selectExpr(
            "node AS reached", "struct(reached, hops, lowest, ended, loop) AS onward"
        )
        extended = lookup_join(
            paths.filter(is_active), next_segments, ["reached"]
        ).selectExpr(
            "node",
            "next",
            "coalesce(onward.reached, reached) AS reached",
            "hops + coalesce(onward.hops, 0) AS hops",
            "least(lowest, onward.lowest) AS lowest",
            "coalesce(onward.ended, true) AS ended",
            "if(lowest = onward.lowest, lowest, onward.loop) AS loop",
        )
        resolved = paths.filter(f"NOT ({is_active})")
        paths = checkpoint_to_parquet(extended.unionByName(resolved).hint("rebalance"))
    return paths

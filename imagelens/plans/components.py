"""Connected components of a graph with bigint node IDs.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Long chains shrink geometrically, and adjacency lists are never collected
into a single task. Between steps, each task also contracts its local edges to reduce the number of shuffles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize_parquet

_EDGE_BATCH_SIZE = 1 << 20
_NODES_PER_TASK = 1 << 18


def connected_components(
    edges_df: DataFrame, src_col: str, dst_col: str, n_nodes: int | None = None
) -> DataFrame:
    """Return (node, root) for every non-root node, where root is the smallest node ID in its component.

    Larger partitions allow more local contraction and so need fewer iterations. If `n_nodes`, an upper bound on
    the node count, is given, the edges are coalesced to avoid undersized partitions.
    """

    def contract_edges(edges: DataFrame) -> DataFrame:
        edges = (
            edges.distinct()
            if n_nodes is None
            else edges.distinct().coalesce(n_nodes // _NODES_PER_TASK + 1)
        )
        return materialize_parquet(
            edges.mapInArrow(_contract_edge_batches, "node bigint, root bigint")
        )

    edges = edges_df.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = contract_edges(edges.filter("node != root"))
    while not _is_star_forest(edges):
        edges = contract_edges(_small_star(contract_edges(_large_star(edges))))
    return edges


def build_star_forest(
    src: np.ndarray | pa.Array, dst: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Contract edges in memory into (node, root) pairs, where root is the smallest node ID in each component."""
    node_ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(node_ids))
    while (src != dst).any():
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        src, dst = root[src], root[dst]
    is_non_root = node_ids != node_ids[root]
    return pa.record_batch(
        {"node": node_ids[is_non_root], "root": node_ids[root][is_non_root]}
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    return lookup(edges, min_neighbours, ["root"], "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    return lookup(edges, min_neighbours, ["node"]).selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    return (
        endpoints.groupBy("id")
        .agg(expr("bool_or(has_root) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGE_BATCH_SIZE:
            yield build_star_forest(*pa.concat_batches(buffer).columns)
            buffer = []
    if buffer:
        yield build_star_forest(*pa.concat_batches(buffer).columns)

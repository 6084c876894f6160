"""Find the connected components of a graph by randomised contraction.

Each iteration merges every node into the node with the lowest hash among itself and its neighbours.
This removes a constant fraction of the nodes for any graph, so even a long chain takes a
logarithmic number of iterations over a shrinking edge set (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). High-degree nodes are only aggregated or joined; their
adjacency lists are never collected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, struct, xxhash64

from statpanel.storage.parquet import materialize


def connected_components(edge_list: DataFrame, finish_at: int = 0) -> DataFrame:
    """Label each ``node`` with a ``component`` ID: an arbitrary but deterministic member node.

    ``edge_list`` holds undirected edges as two columns of the same type. Nodes with no edge to
    another node are omitted. Once at most ``finish_at`` edges remain, a single task resolves them,
    which skips the remaining iterations.
    """
    pairs = edge_list.toDF("node", "other").filter("node != other")
    edges = materialize(
        pairs.selectExpr("stack(2, node, other, other, node) AS (node, other)")
    )

    mappings = []
    while (n_edges := edges.count() // 2) > finish_at:
        mappings.append(materialize(_choose_representatives(edges, turn=len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))
    if n_edges:
        labelled = edges.coalesce(1).mapInArrow(_label_local_components, edges.schema)
        mappings.append(materialize(labelled.toDF("node", "leader")))

    labels = mappings.pop() if mappings else edges.toDF("node", "leader")
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("leader", "final"), "leader", "left")
        labels = joined.selectExpr("node", "coalesce(final, leader) AS leader")
    return labels.toDF("node", "component")


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Find the components of a small graph with zero-based nodes and edges ``src[i]``-``dst[i]``.

    Returns the smallest node ID in each node's component.
    """
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        src, dst = labels[src], labels[dst]
        src, dst = src[src != dst], dst[src != dst]
    return labels


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(list(batches))
    nodes = edges["node"].unique().sort()
    endpoints = (pc.index_in(col, nodes).to_numpy() for col in edges.columns)
    yield pa.record_batch(
        [nodes, nodes.take(local_connected_components(len(nodes), *endpoints))],
        edges.schema,
    )


def _choose_representatives(edges: DataFrame, turn: int) -> DataFrame:
    """Map each node to the node with the lowest sort key among itself and its neighbours.

    The first iteration sorts by node ID, so a star centred on its smallest node contracts at once.
    """

    def sort_key(node_col: str) -> Column:
        node_hash = xxhash64(lit(turn), node_col) if turn else lit(0)
        return struct(node_hash.alias("draw"), F.col(node_col).alias("candidate"))

    min_key = F.min(least(sort_key("node"), sort_key("other")))
    return edges.groupBy("node").agg(min_key["candidate"].alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace both endpoints with their representatives, then drop self-loops and duplicates."""
    for _ in range(2):
        edges = edges.join(representatives, "node").selectExpr(
            "other AS node", "leader AS other"
        )
    return edges.filter("node != other").distinct()
